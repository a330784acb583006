"""Unified activities: device sessions and feed activities counted once.

Both sources are conformed to one set of columns and unioned. A workout
recorded by both sources is recognised by (athlete, start date, sport, moving
time in 5-minute buckets); one row per group survives, preferring the feed,
then the earliest start, then the smallest id. The kept row is whole: fields
are never merged. The window is partitioned by the full group key, so one
athlete's history spreads over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import canonical_sport, instant_to_wall_clock, round_half_away, wall_clock_digits

UNIFIED_COLUMNS = [
    "athlete_id",
    "activity_id",
    "data_source",
    "name",
    "sport",
    "start_time",
    "total_distance_m",
    "moving_time_s",
    "elapsed_time_s",
    "total_elevation_gain_m",
    "avg_heart_rate",
    "max_heart_rate",
    "avg_speed_ms",
    "max_speed_ms",
    "total_calories",
    "avg_cadence",
]

DEVICE_SOURCE = "garmin"
FEED_SOURCE = "strava"
BUCKET_SECONDS = 300


def conform_device(sessions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Device sessions in the unified columns; the UTC start becomes wall time in ``tz``."""
    return sessions.select(
        "athlete_id",
        F.col("activity_id").cast("string").alias("activity_id"),
        F.lit(DEVICE_SOURCE).alias("data_source"),
        F.lit(None).cast("string").alias("name"),
        F.lower("sport").alias("sport"),
        instant_to_wall_clock("start_time", tz).alias("start_time"),
        F.col("total_distance").cast("double").alias("total_distance_m"),
        F.col("total_timer_time").cast("double").alias("moving_time_s"),
        F.col("total_elapsed_time").cast("double").alias("elapsed_time_s"),
        F.col("total_ascent").cast("double").alias("total_elevation_gain_m"),
        F.col("avg_heart_rate").cast("double").alias("avg_heart_rate"),
        F.col("max_heart_rate").cast("double").alias("max_heart_rate"),
        F.col("avg_speed").cast("double").alias("avg_speed_ms"),
        F.col("max_speed").cast("double").alias("max_speed_ms"),
        F.col("total_calories").cast("double").alias("total_calories"),
        F.col("avg_cadence").cast("double").alias("avg_cadence"),
    )


def conform_feed(feed: DataFrame) -> DataFrame:
    """Feed activities in the unified columns; the start is the wall clock of ``start_date_local``."""
    return feed.select(
        "athlete_id",
        F.col("id").cast("string").alias("activity_id"),
        F.lit(FEED_SOURCE).alias("data_source"),
        "name",
        F.lower("type").alias("sport"),
        wall_clock_digits("start_date_local").alias("start_time"),
        F.col("distance").cast("double").alias("total_distance_m"),
        F.col("moving_time").cast("double").alias("moving_time_s"),
        F.col("elapsed_time").cast("double").alias("elapsed_time_s"),
        F.col("total_elevation_gain").cast("double").alias("total_elevation_gain_m"),
        F.col("average_heartrate").cast("double").alias("avg_heart_rate"),
        F.col("max_heartrate").cast("double").alias("max_heart_rate"),
        F.col("average_speed").cast("double").alias("avg_speed_ms"),
        F.col("max_speed").cast("double").alias("max_speed_ms"),
        F.lit(None).cast("double").alias("total_calories"),
        F.lit(None).cast("double").alias("avg_cadence"),
    )


def union_sources(sessions: DataFrame | None, feed: DataFrame | None, tz: str = "UTC") -> DataFrame:
    """Union of whichever sources are given, in the unified columns."""
    parts = []
    if sessions is not None:
        parts.append(conform_device(sessions, tz))
    if feed is not None:
        parts.append(conform_feed(feed))
    if not parts:
        raise ValueError("at least one activity source is needed")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _group_key(canonical_sports: bool) -> list[Column]:
    sport_key = canonical_sport("sport") if canonical_sports else F.lower(F.coalesce(F.col("sport"), F.lit("unknown")))
    bucket = round_half_away(F.coalesce(F.col("moving_time_s"), F.lit(0.0)) / F.lit(float(BUCKET_SECONDS)), 0)
    return [
        F.col("athlete_id"),
        F.to_date("start_time").alias("_day"),
        sport_key.alias("_sport_key"),
        bucket.alias("_bucket"),
    ]


def _winner_order() -> list[Column]:
    feed_first = F.when(F.col("data_source") == FEED_SOURCE, 0).otherwise(1)
    return [feed_first, F.col("start_time").asc_nulls_last(), F.col("activity_id").asc_nulls_last(), F.col("data_source")]


def ranked_candidates(candidates: DataFrame, canonical_sports: bool = False) -> DataFrame:
    """Candidates with their de-duplication group and rank (1 = kept)."""
    keyed = candidates.select("*", *_group_key(canonical_sports))
    w = Window.partitionBy("athlete_id", "_day", "_sport_key", "_bucket").orderBy(*_winner_order())
    return keyed.withColumn("_rank", F.row_number().over(w))


def build_unified_activities(
    sessions: DataFrame | None,
    feed: DataFrame | None,
    canonical_sports: bool = False,
    tz: str = "UTC",
) -> DataFrame:
    """One row per workout: the kept row of each de-duplication group, whole."""
    ranked = ranked_candidates(union_sources(sessions, feed, tz), canonical_sports)
    return ranked.where(F.col("_rank") == 1).select(*UNIFIED_COLUMNS)


def dedupe_dropped_rows(
    sessions: DataFrame | None,
    feed: DataFrame | None,
    canonical_sports: bool = True,
    tz: str = "UTC",
) -> DataFrame:
    """Audit of the de-duplication: every dropped row with the row kept in its place.

    The kept row of each group is a ``min_by`` aggregate (combined map-side),
    joined back to the candidates on the group key; a very large group is then
    split by adaptive skew-join handling instead of landing in one task.
    """
    keys = ["athlete_id", "_day", "_sport_key", "_bucket"]
    keyed = union_sources(sessions, feed, tz).select("*", *_group_key(canonical_sports))
    feed_first = F.when(F.col("data_source") == FEED_SOURCE, 0).otherwise(1)
    order = F.struct(
        feed_first.alias("f"),
        F.col("start_time").isNull().alias("tn"),
        F.col("start_time").alias("t"),
        F.col("activity_id").isNull().alias("idn"),
        F.col("activity_id").alias("id"),
        F.col("data_source").alias("src"),
    )
    kept = keyed.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min_by(F.struct("data_source", "activity_id"), order).alias("_kept")
    )
    # The day is NULL for undated rows, so the key is matched NULL-safely.
    same_group = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    joined = keyed.join(kept, same_group)
    is_kept = (F.col("_kept.data_source") == F.col("data_source")) & F.col("_kept.activity_id").eqNullSafe(F.col("activity_id"))
    return (
        joined.where(~is_kept)
        .select(
            "athlete_id",
            "data_source",
            "activity_id",
            "sport",
            "start_time",
            F.col("_kept.data_source").alias("kept_source"),
            F.col("_kept.activity_id").alias("kept_activity_id"),
        )
    )


def source_breakdown(unified: DataFrame) -> DataFrame:
    """Rows per athlete and source after de-duplication, with the athlete's total."""
    counts = unified.groupBy("athlete_id", "data_source").agg(F.count(F.lit(1)).alias("activity_count"))
    totals = counts.groupBy("athlete_id").agg(F.sum("activity_count").alias("total_count"))
    return counts.join(totals, "athlete_id").select("athlete_id", "data_source", "activity_count", "total_count")
