"""Incremental feed sync: overlap cutoffs, merges of new runs, recent-mode upserts and lap ledgers.

A sync run is one landed ``sync-<time>-<run>`` folder. The stored feed table
only grows by anti joins against it; recent mode replaces rows by id. When
many runs of many athletes arrive together, they are applied "in order"
without looping over runs: the cutoff of a run depends only on the latest
stored start before it, which is a running maximum over earlier runs (a
window over the few runs of each athlete), checked to a fixed point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import (
    detail_file_activity_id,
    feed_run_folder,
    feed_run_time,
    iso_instant_epoch,
    wall_clock_digits,
    wall_epoch_seconds,
)
from paceline.operators.ranking import row_numbers
from paceline.session import cut_lineage
from paceline.sources.feed import FEED_ACTIVITY_COLUMNS, feed_items, first_occurrence, latest_detail_landings

OVERLAP_DAYS = 30
_DAY = 86400


def sync_cutoff(stored: DataFrame, overlap_days: int = OVERLAP_DAYS) -> DataFrame:
    """Per athlete with a parseable stored start: latest wall-clock start and the next cutoff in epoch seconds."""
    latest = (
        stored.select("athlete_id", wall_clock_digits("start_date_local").alias("_wall"))
        .where(F.col("_wall").isNotNull())
        .groupBy("athlete_id")
        .agg(F.max("_wall").alias("latest_start"))
    )
    return latest.select(
        "athlete_id",
        "latest_start",
        (wall_epoch_seconds("latest_start") - F.lit(overlap_days * _DAY)).alias("cutoff_epoch_s"),
    )


def merge_new_activities(stored: DataFrame, incoming: DataFrame, overlap_days: int = OVERLAP_DAYS) -> DataFrame:
    """Stored rows unchanged, plus incoming rows newer than the cutoff whose id is not stored."""
    cut = sync_cutoff(stored, overlap_days).select("athlete_id", "cutoff_epoch_s")
    passing = incoming.join(cut, "athlete_id", "left").where(
        F.col("cutoff_epoch_s").isNull() | (iso_instant_epoch("start_date_local") > F.col("cutoff_epoch_s"))
    )
    new = passing.join(stored.select("athlete_id", "id"), ["athlete_id", "id"], "left_anti")
    return stored.select(*FEED_ACTIVITY_COLUMNS).unionByName(new.select(*FEED_ACTIVITY_COLUMNS))


def upsert_recent(stored: DataFrame, incoming: DataFrame, now: str, recent_days: int = 30) -> DataFrame:
    """Recent incoming rows replace or add rows by id; every other stored row stays."""
    now_epoch = wall_epoch_seconds(wall_clock_digits(F.lit(now))) - F.lit(recent_days * _DAY)
    recent = incoming.where(iso_instant_epoch("start_date_local") > now_epoch).select(*FEED_ACTIVITY_COLUMNS)
    kept = stored.join(recent.select("athlete_id", "id"), ["athlete_id", "id"], "left_anti").select(*FEED_ACTIVITY_COLUMNS)
    return kept.unionByName(recent)


def split_last_run(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed items of each athlete's runs except the last, and of the last run alone, which may have brought nothing."""
    items = feed_items(pages)
    last = pages.groupBy("athlete_id").agg(F.max(feed_run_folder("source_path")).alias("_last"))
    tagged = items.join(last, "athlete_id")
    earlier = tagged.where(F.col("run") < F.col("_last")).drop("_last")
    newest = tagged.where(F.col("run") == F.col("_last")).drop("_last")
    return earlier, newest


def scan_items(items: DataFrame) -> DataFrame:
    """First occurrence of each id among feed items, by page path then position."""
    return first_occurrence(items, ["athlete_id", "id"], ["source_path", "pos"]).select(*FEED_ACTIVITY_COLUMNS)


def run_firsts(items: DataFrame) -> DataFrame:
    """First occurrence of each id within each run (path, then position)."""
    return first_occurrence(items, ["athlete_id", "run", "id"], ["source_path", "pos"])


def _running_max_before(per_run: DataFrame, store_max: DataFrame) -> DataFrame:
    """Latest stored wall-clock start before each run: stored rows, then earlier runs' additions."""
    w = Window.partitionBy("athlete_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    with_store = per_run.join(store_max, "athlete_id", "left")
    return with_store.select(
        "athlete_id",
        "run",
        F.greatest(F.max("_run_max").over(w), F.col("_store_max")).alias("_before"),
    )


def apply_runs_in_order(
    store: DataFrame | None,
    items: DataFrame,
    overlap_days: int = OVERLAP_DAYS,
    only_new: bool = False,
) -> DataFrame:
    """The stored table after applying every run of ``items`` in ascending run order.

    With ``only_new`` just the rows the runs add are returned, each with its ``run``.

    Each run adds its items (first occurrence within the run) that start
    strictly after (latest stored start - overlap) and whose id is not stored.
    An item that fails its cutoff starts long before the latest stored start,
    so it never raises that maximum; the running maximum of first appearances
    is therefore the exact cutoff except when a repeated id changed its start,
    which the loop corrects: it ends when no run's cutoff changes. A run's cutoff
    depends on earlier runs only, so that takes no more rounds than there are runs.
    """
    store = store.select(*FEED_ACTIVITY_COLUMNS) if store is not None else None
    firsts = run_firsts(items).withColumn("_wall", wall_clock_digits("start_date_local")).withColumn(
        "_inst", iso_instant_epoch("start_date_local")
    )
    if store is not None:
        firsts = firsts.join(store.select("athlete_id", "id"), ["athlete_id", "id"], "left_anti")
        store_max = (
            store.select("athlete_id", wall_clock_digits("start_date_local").alias("_w"))
            .groupBy("athlete_id")
            .agg(F.max("_w").alias("_store_max"))
        )
    else:
        store_max = firsts.select("athlete_id").distinct().withColumn("_store_max", F.lit(None).cast("timestamp_ntz"))
    runs = firsts.select("athlete_id", "run").distinct()
    first_run_of_id = Window.partitionBy("athlete_id", "id").orderBy("run")
    candidates = firsts.withColumn("_first_seen", F.row_number().over(first_run_of_id) == 1)
    contributing = candidates.where("_first_seen")

    previous = None
    while True:
        per_run = runs.join(
            contributing.groupBy("athlete_id", "run").agg(F.max("_wall").alias("_run_max")), ["athlete_id", "run"], "left"
        )
        before = cut_lineage(_running_max_before(per_run, store_max).select("athlete_id", "run", "_before"))
        if previous is not None:
            earlier = previous.withColumnRenamed("_before", "_earlier")
            same = F.col("_before").eqNullSafe(F.col("_earlier"))
            if before.join(earlier, ["athlete_id", "run"]).where(~same).isEmpty():
                break
        cutoff = F.when(F.col("_before").isNotNull(), wall_epoch_seconds("_before") - F.lit(overlap_days * _DAY))
        judged = candidates.join(before, ["athlete_id", "run"]).withColumn("_cutoff", cutoff)
        passing = judged.where(F.col("_cutoff").isNull() | (F.col("_inst") > F.col("_cutoff")))
        kept = cut_lineage(
            first_occurrence(passing.drop("_cutoff"), ["athlete_id", "id"], ["run", "source_path", "pos"])
        )
        # Exact unless a kept repeat of an id (not its first appearance) raised the running maximum.
        if previous is None and kept.where(~F.col("_first_seen") & (F.col("_wall") > F.col("_before"))).isEmpty():
            break
        contributing, previous = kept.drop("_before"), before
    if only_new:
        return kept.select(*FEED_ACTIVITY_COLUMNS, "run")
    added = kept.select(*FEED_ACTIVITY_COLUMNS)
    return added if store is None else store.unionByName(added)


def recent_items(items: DataFrame, recent_days: int = 30, first_runs: DataFrame | None = None) -> DataFrame:
    """The rows that recent-mode upserts of every run of ``items``, in run order, add or replace.

    A run's item qualifies when it starts after the run's folder time minus
    ``recent_days``, and always in an athlete's first run: the first among
    ``items``, or that of ``first_runs`` (athlete_id, first_run). Each id keeps its
    version from the last run in which it qualified. No run depends on another,
    so no loop is needed.
    """
    firsts = run_firsts(items).withColumn("_inst", iso_instant_epoch("start_date_local"))
    if first_runs is None:
        first_runs = firsts.groupBy("athlete_id").agg(F.min("run").alias("first_run"))
    now_epoch = wall_epoch_seconds(feed_run_time("run")) - F.lit(recent_days * _DAY)
    chosen = firsts.join(first_runs, "athlete_id").where((F.col("run") == F.col("first_run")) | (F.col("_inst") > now_epoch))
    latest = chosen.groupBy("athlete_id", "id").agg(
        F.max_by(F.struct(*[c for c in FEED_ACTIVITY_COLUMNS if c not in ("athlete_id", "id")]), F.col("run")).alias("_v")
    )
    return latest.select("athlete_id", "id", "_v.*").select(*FEED_ACTIVITY_COLUMNS)


def is_run(type_col: Column | str = "type") -> Column:
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.lower(c) == "run"


def processed_ids(details: DataFrame) -> DataFrame:
    """Activity ids named by any landed detail file, with or without laps."""
    return details.select("athlete_id", detail_file_activity_id("source_path").alias("id")).where(F.col("id").isNotNull()).distinct()


def processed_run_ids(laps: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL run ids that have laps or a ledger row."""
    ids = laps.select("athlete_id", "workout_id").unionByName(ledger.select("athlete_id", "workout_id"))
    return ids.where(F.col("workout_id").isNotNull()).distinct()


def pending_lap_runs(stored: DataFrame, details: DataFrame) -> DataFrame:
    """Stored runs whose laps have not been fetched, newest first."""
    runs = stored.where(is_run()).join(processed_ids(details), ["athlete_id", "id"], "left_anti")
    runs = runs.select("athlete_id", "id", "start_date_local", wall_clock_digits("start_date_local").alias("_wall"))
    months_back = -(F.year("_wall") * 12 + F.month("_wall"))
    ranked = row_numbers(runs, ["athlete_id"], months_back, [F.col("_wall").desc_nulls_last(), F.col("id").desc()], "rank")
    return ranked.select("athlete_id", "id", "start_date_local", F.col("rank").cast("int"))


def lap_ledger(stored: DataFrame, details: DataFrame) -> DataFrame:
    """One ledger row per processed stored run: latest landing time and its lap count (0 for none)."""
    return ledger_of_landings(latest_run_landings(stored, details))


def latest_run_landings(stored: DataFrame, details: DataFrame) -> DataFrame:
    """The latest landing of details for each stored run that has one: athlete_id, workout_id, fetched_ts and laps."""
    runs = stored.where(is_run()).select("athlete_id", F.col("id").alias("workout_id"))
    landings = latest_detail_landings(details).join(runs, ["athlete_id", "workout_id"], "left_semi")
    per_run = landings.groupBy("athlete_id", "workout_id").agg(
        F.max_by(F.struct("fetched_ts", "laps"), F.struct("fetched_ts", "source_path")).alias("_l")
    )
    return per_run.select("athlete_id", "workout_id", "_l.*")


def ledger_of_landings(landings: DataFrame) -> DataFrame:
    lap_count = F.coalesce(F.size(F.filter("laps", lambda x: x.isNotNull())), F.lit(0))
    return landings.select(
        "athlete_id",
        "workout_id",
        F.col("fetched_ts").alias("fetched_at"),
        F.when(F.col("laps").isNull(), 0).otherwise(lap_count).cast("int").alias("lap_count"),
    )


def laps_of_processed_runs(stored: DataFrame, laps: DataFrame) -> DataFrame:
    """Laps (latest landing per detail file) of stored runs only."""
    runs = stored.where(is_run()).select("athlete_id", F.col("id").alias("workout_id"))
    return laps.join(runs, ["athlete_id", "workout_id"], "left_semi")
