"""Feed sync jobs over landed pages and detail files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.columns import feed_run_folder, feed_run_time, utc_wall_clock
from paceline.operators import sync
from paceline.session import cut_lineage, new_work_dir
from paceline.sinks.warehouse import Warehouse
from paceline.sources import feed
from paceline.sources.landed import read_landed

DEFAULT_NOW = "2025-01-01T00:00:00Z"


def sync_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's overlap cutoff for the next feed sync."""
    stored = feed.feed_page_scan(read_landed(spark, root, "feed_pages"))
    return sync.sync_cutoff(stored)


def stored_activities(spark: SparkSession, root: str) -> DataFrame:
    """The activities stored before each athlete's newest sync run."""
    return sync.scan_items(sync.split_last_run(read_landed(spark, root, "feed_pages"))[0])


def sync_new_activities(spark: SparkSession, root: str) -> DataFrame:
    """Merge each athlete's newest sync run into the activities stored from its earlier runs."""
    earlier, newest = sync.split_last_run(read_landed(spark, root, "feed_pages"))
    return sync.merge_new_activities(sync.scan_items(earlier), sync.scan_items(newest))


def upsert_recent(spark: SparkSession, root: str, now: str = DEFAULT_NOW, recent_days: int = 30) -> DataFrame:
    """Apply each athlete's newest run in recent mode: recent activities replace or add rows."""
    earlier, newest = sync.split_last_run(read_landed(spark, root, "feed_pages"))
    return sync.upsert_recent(sync.scan_items(earlier), sync.scan_items(newest), now, recent_days)


def pending_lap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs whose laps have not been fetched yet, newest first."""
    stored = feed.feed_page_scan(read_landed(spark, root, "feed_pages"))
    return sync.pending_lap_runs(stored, read_landed(spark, root, "feed_details"))


def sync_laps(spark: SparkSession, root: str) -> DataFrame:
    """Lap ledger of processed runs: latest landing time and lap count, runs without laps included."""
    stored = feed.feed_page_scan(read_landed(spark, root, "feed_pages"))
    return sync.lap_ledger(stored, read_landed(spark, root, "feed_details"))


def sync_laps_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The lap table (latest landing of each processed run) and the ledger, for publishing."""
    stored = feed.feed_page_scan(read_landed(spark, root, "feed_pages"))
    details = read_landed(spark, root, "feed_details")
    laps = sync.laps_of_processed_runs(stored, feed.feed_lap_scan(details))
    return laps, sync.lap_ledger(stored, details)


def feed_in_run_order(spark: SparkSession, root: str) -> DataFrame:
    """The feed table after applying every landed run in order, starting empty."""
    return sync.apply_runs_in_order(None, feed.feed_items(read_landed(spark, root, "feed_pages")))


def store_activities(wh: Warehouse, activities: DataFrame, details: DataFrame) -> None:
    """Put activities into the one feed table, in place of those with their ids, with their laps and ledger rows.

    Both sync modes store through here. Laps and ledger rows of other activities
    stay, and so do the files of athletes in buckets without any of these activities.
    """
    activities = cut_lineage(activities)
    landings = cut_lineage(sync.latest_run_landings(activities, details))
    ids = activities.select("athlete_id", "id")
    workouts = ids.withColumnRenamed("id", "workout_id")
    wh.merge({
        "strava_activities": (ids, activities),
        "strava_laps": (workouts, feed.laps_of_landings(landings)),
        "strava_lap_fetch_status": (workouts, sync.ledger_of_landings(landings)),
    })


def refresh_stored_feed(wh: Warehouse, pages: DataFrame, details: DataFrame, recent_days: int = 30) -> None:
    """Apply each athlete's last sync run among ``pages`` to the stored feed in recent mode.

    Activities that start within ``recent_days`` before the run replace or add
    rows; an athlete's only run is taken whole. Doing it again changes nothing.
    """
    run = feed_run_folder("source_path")
    first_runs = pages.groupBy("athlete_id").agg(F.min(run).alias("first_run"))
    last_runs = pages.groupBy("athlete_id").agg(F.max(run).alias("run"))
    _, newest = sync.split_last_run(pages)
    store_activities(wh, sync.recent_items(newest, recent_days, first_runs).join(last_runs, "athlete_id"), details)


def refresh_feed(spark: SparkSession, root: str, out: str | None = None, recent_days: int = 30) -> DataFrame:
    """The stored feed after ordinary syncs and a refresh of recent activities by each athlete's last run.

    One row per stored activity, with the ids of its stored laps and whether the last run brought it.
    """
    wh = Warehouse(spark, out or new_work_dir(spark, "feed"))
    pages, details = read_landed(spark, root, "feed_pages"), read_landed(spark, root, "feed_details")
    last_runs = pages.groupBy("athlete_id").agg(F.max(feed_run_folder("source_path")).alias("last_run"))
    fetched = utc_wall_clock(F.col("fetched_at").try_cast("timestamp"))
    before = details.join(last_runs, "athlete_id").where(fetched < feed_run_time("last_run")).select(*details.columns)
    earlier, _ = sync.split_last_run(pages)
    store_activities(wh, sync.apply_runs_in_order(None, earlier, only_new=True), before)
    refresh_stored_feed(wh, pages, details, recent_days)
    laps = wh.read("strava_laps").groupBy("athlete_id", F.col("workout_id").alias("id")).agg(
        F.sort_array(F.collect_list("lap_id")).alias("lap_ids")
    )
    stored = wh.read("strava_activities").join(last_runs, "athlete_id").join(laps, ["athlete_id", "id"], "left")
    return stored.select(
        "athlete_id", "id", "name", "start_date_local", "type", "distance", "moving_time",
        (F.col("run") == F.col("last_run")).alias("refreshed"),
        F.coalesce("lap_ids", F.array().cast("array<bigint>")).alias("lap_ids"),
    )
