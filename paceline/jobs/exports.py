"""Export, catalog and warehouse jobs.

Jobs that write take an output folder; when none is given they write under a
fresh folder below the session's ``spark.checkpoint.dir`` (a shared folder on
a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.jobs import activities, feed_sync, plans, wellness
from paceline.functions.columns import WALL_CLOCK, utc_wall_clock, wall_clock_digits
from paceline.operators import catalog, sync, unify
from paceline.session import cut_lineage, new_work_dir
from paceline.sinks.tables import export_athlete_years, export_partitioned, write_json_arrays
from paceline.sinks.warehouse import Warehouse
from paceline.sources import feed
from paceline.sources import wellness as wellness_src
from paceline.sources.landed import read_landed


def export_wellness_by_year(spark: SparkSession, root: str, out: str | None = None,
                            partition_by: tuple[str, ...] = ("year",)) -> DataFrame:
    """Export the wellness tables as Parquet partitioned by the year of each row's date."""
    out = out or new_work_dir(spark, "wellness-export")
    daily_landed = read_landed(spark, root, "daily_summary_export")
    tables = {
        "sleep_records": (wellness.sleep_records(spark, root), "calendarDate"),
        "hydration_records": (wellness.hydration_records(spark, root), "calendarDate"),
        "vo2_max_records": (wellness.vo2_max_records(spark, root), "calendarDate"),
        "daily_summaries": (
            wellness_src.drop_stress_columns(wellness_src.ingest_daily_summaries(daily_landed)),
            "calendarDate",
        ),
        "daily_stress_aggregators": (wellness_src.ingest_stress(daily_landed), "calendar_date"),
    }
    parts = list(partition_by)
    results = []
    for name, (df, date_col) in tables.items():
        dated = df.withColumn("year", F.year(date_col).cast("int")) if parts else df
        counts = export_partitioned(dated, f"{out}/{name}", parts)
        year = F.col("year").cast("int") if parts else F.lit(None).cast("int")
        results.append(counts.select(F.lit(name).alias("table_name"), year.alias("year"), "row_count"))
    result = results[0]
    for r in results[1:]:
        result = result.unionByName(r)
    return result


def export_sessions(spark: SparkSession, root: str, out: str | None = None, drop_undated: bool = False,
                    partition_column: str = "sport_part") -> DataFrame:
    """Export device sessions partitioned by lower-case sport and UTC start year.

    The sport partition goes to its own ``sport_part`` column, keeping ``sport``
    unchanged; ``partition_column="sport"`` overwrites ``sport`` instead.
    """
    out = out or new_work_dir(spark, "sessions-export")
    sessions = activities.session_rows(spark, root)
    utc_start = utc_wall_clock("start_time")
    df = sessions.withColumns(
        {
            partition_column: F.coalesce(F.lower("sport"), F.lit("unknown")),
            "year": F.year(utc_start).cast("int"),
        }
    )
    if drop_undated:
        df = df.where(F.col("start_time").isNotNull())
    counts = export_partitioned(df, out, [partition_column, "year"])
    return counts.select(F.col(partition_column).alias("sport_part"), F.col("year").cast("int"), "row_count")


def export_samples(spark: SparkSession, root: str, out: str | None = None, drop_undated: bool = False) -> DataFrame:
    """Export samples partitioned by UTC year and month, sorted within files by activity and time.

    Rows are rebalanced by (year, month, activity) so that a heavy athlete's
    month is spread over several tasks and files, while each activity stays
    contiguous and sorted inside its file.
    """
    out = out or new_work_dir(spark, "samples-export")
    samples = activities.sample_rows(spark, root)
    utc = utc_wall_clock("timestamp")
    df = samples.withColumns({"year": F.year(utc).cast("int"), "month": F.month(utc).cast("int")})
    if drop_undated:
        df = df.where(F.col("timestamp").isNotNull())
    laid_out = df.hint("rebalance", "year", "month", "activity_id").sortWithinPartitions(
        "year", "month", "activity_id", "timestamp"
    )
    counts = export_partitioned(laid_out, out, ["year", "month"])
    return counts.select(F.col("year").cast("int"), F.col("month").cast("int"), "row_count")


def export_feed_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the feed's activities and laps as Parquet by athlete and year; a lap has the year of its activity.

    Undated rows are kept under a NULL year. An export into an earlier one's
    folder replaces whole the athletes' years that it writes, and no others.
    """
    out = out or new_work_dir(spark, "feed-export")
    year = F.year(wall_clock_digits("start_date_local")).cast("int")
    synced = cut_lineage(feed.feed_page_scan(read_landed(spark, root, "feed_pages")).withColumn("year", year))
    years = synced.select("athlete_id", F.col("id").alias("workout_id"), "year")
    laps = feed.feed_lap_scan(read_landed(spark, root, "feed_details")).join(years, ["athlete_id", "workout_id"], "left")
    tables = {"strava_activities": synced, "strava_laps": cut_lineage(laps)}
    first, second = (
        export_athlete_years(rows, f"{out}/{name}").select(F.lit(name).alias("table_name"), "*") for name, rows in tables.items()
    )
    return first.unionByName(second)


def export_records_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each source file's extracted records as one JSON array file per file."""
    out = out or new_work_dir(spark, "records-json")
    tables = {
        "sleep_records": (wellness.sleep_records(spark, root), ["calendarDate", "sleepStartTimestampGMT"]),
        "hydration_records": (wellness.hydration_records(spark, root), ["calendarDate", "timestampLocal"]),
        "vo2_max_records": (wellness.vo2_max_records(spark, root), ["calendarDate", "timestampGmt"]),
        "daily_summaries": (wellness.daily_summaries(spark, root), ["calendarDate", "wellnessStartTimeGmt"]),
    }
    results = []
    for name, (df, order) in tables.items():
        counts = write_json_arrays(df, f"{out}/{name}", order)
        results.append(counts.select(F.lit(name).alias("table_name"), "source_path", "record_count"))
    result = results[0]
    for r in results[1:]:
        result = result.unionByName(r)
    return result


def _datasets(spark: SparkSession, root: str) -> list[catalog.Dataset]:
    return [
        catalog.Dataset("sleep", "Sleep", "Nightly sleep stages, scores and SpO2 with file lineage.",
                        lambda: wellness.sleep_records(spark, root)),
        catalog.Dataset("hydration", "Hydration", "Logged water intake and sweat-loss estimates.",
                        lambda: wellness.hydration_records(spark, root)),
        catalog.Dataset("vo2max", "VO2 max", "VO2 max readings per sport over time.",
                        lambda: wellness.vo2_max_records(spark, root)),
        catalog.Dataset("daily-summaries", "Daily summaries", "Steps, heart rate and energy per day.",
                        lambda: wellness.daily_summaries(spark, root)),
        catalog.Dataset("daily-stress", "Daily stress", "All-day stress aggregates per day and stress type.",
                        lambda: wellness.daily_stress(spark, root)),
        catalog.Dataset("activity-sessions", "Activity sessions", "One row per recorded device activity.",
                        lambda: activities.session_rows(spark, root)),
        catalog.Dataset("strava-activities", "Feed activities", "Activities synced from the activity feed.",
                        lambda: activities.feed_page_scan(spark, root)),
        catalog.Dataset("strava-laps", "Feed laps", "Laps of feed activities.",
                        lambda: activities.feed_lap_scan(spark, root)),
    ]


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The eight browsable datasets with row and column counts and their first columns."""
    return catalog.catalog(_datasets(spark, root))


def dataset_preview(spark: SparkSession, root: str, slug: str = "sleep", limit: int = 100) -> DataFrame:
    """Up to ``limit`` rows of one dataset, with its counts."""
    return catalog.preview(_datasets(spark, root), slug, limit)


WAREHOUSE_TABLES = (
    "sleep_records",
    "hydration_records",
    "vo2_max_records",
    "daily_summaries",
    "daily_stress_aggregators",
    "activity_sessions",
    "activity_records",
    "quarantine",
    "strava_activities",
    "strava_laps",
    "strava_lap_fetch_status",
    "unified_activities",
    "training_plans",
    "training_plan_weeks",
    "training_plan_workouts",
)


def _warehouse_builders(spark: SparkSession, root: str) -> dict:
    daily_landed = read_landed(spark, root, "daily_summary_export")
    pages = read_landed(spark, root, "feed_pages")
    details = read_landed(spark, root, "feed_details")
    state: dict = {}

    def plan_state():
        if "plans" not in state:
            state["plans"] = plans.PlanState(spark, root)
        return state["plans"]

    def feed_scan():
        return feed.feed_page_scan(pages)

    return {
        "sleep_records": lambda: wellness.sleep_records(spark, root),
        "hydration_records": lambda: wellness.hydration_records(spark, root),
        "vo2_max_records": lambda: wellness.vo2_max_records(spark, root),
        "daily_summaries": lambda: wellness_src.ingest_daily_summaries(daily_landed),
        "daily_stress_aggregators": lambda: wellness_src.ingest_stress(daily_landed),
        "activity_sessions": lambda: activities.session_rows(spark, root),
        "activity_records": lambda: activities.sample_rows(spark, root),
        "quarantine": lambda: activities.quarantine_bad_files(spark, root),
        "strava_activities": lambda: sync.apply_runs_in_order(None, feed.feed_items(pages)),
        "strava_laps": lambda: sync.laps_of_processed_runs(feed_scan(), feed.feed_lap_scan(details)),
        "strava_lap_fetch_status": lambda: sync.lap_ledger(feed_scan(), details),
        "unified_activities": lambda: unify.build_unified_activities(activities.session_rows(spark, root), feed_scan()),
        "training_plans": lambda: plan_state().headers,
        "training_plan_weeks": lambda: plan_state().weeks,
        "training_plan_workouts": lambda: plan_state().final_workouts,
    }


def build_warehouse(spark: SparkSession, root: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Build and publish every table at once (or one table plus the unified activities).

    Every rebuilt table goes to a new version folder; one manifest entry then
    publishes them together. If any build fails nothing is published and the
    previous version stays current. Returns the row count of every table.
    """
    out = out or new_work_dir(spark, "warehouse")
    builders = _warehouse_builders(spark, root)
    if table is not None and table not in builders:
        raise ValueError(f"unknown table {table!r}")
    names = list(WAREHOUSE_TABLES) if table is None else sorted({table, "unified_activities"})
    wh = Warehouse(spark, out)
    counts = wh.publish({name: builders[name]() for name in names}, keep_others=True)
    rows = [(name, int(counts[name])) for name in WAREHOUSE_TABLES if name in counts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def sync_laps_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the lap table and ledger of processed runs together; returns the ledger."""
    out = out or new_work_dir(spark, "lap-sync")
    laps, ledger = feed_sync.sync_laps_tables(spark, root)
    Warehouse(spark, out).publish({"strava_laps": laps, "strava_lap_fetch_status": ledger})
    return Warehouse(spark, out).read("strava_lap_fetch_status")


# How many activities of each sport started on or after a date, and how far they went; undated ones are left out.
ACTIVITIES_SINCE = r"""
SELECT athlete_id, lower(type) AS sport, count(*) AS activity_count, sum(distance) AS total_distance_m
FROM strava_activities
WHERE to_date(try_cast(regexp_extract(start_date_local, :wall_clock, 1) AS timestamp_ntz)) >= CAST(:date_from AS date)
GROUP BY athlete_id, lower(type)
"""


def sql_over_tables(spark: SparkSession, root: str, date_from: str = "2022-01-01", out: str | None = None) -> DataFrame:
    """The same question asked of two published versions of the feed table: before and after its newest sync run.

    The first version answers as it did before the second was published.
    """
    wh = Warehouse(spark, out or new_work_dir(spark, "feed-versions"))
    answers = []
    for table in (feed_sync.stored_activities(spark, root), feed_sync.sync_new_activities(spark, root)):
        wh.publish({"strava_activities": table})
        answers.append(wh.latest_entry()["version"])
    first, second = (
        wh.sql(ACTIVITIES_SINCE, {"date_from": date_from, "wall_clock": WALL_CLOCK}, version).select(F.lit(i).alias("version"), "*")
        for i, version in enumerate(answers, 1)
    )
    return first.unionByName(second)
