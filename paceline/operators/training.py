"""Training history over unified activities.

Every function here works on unified activity rows that carry an ``as_of``
date column, and groups by ``(athlete_id, as_of)``. The same code therefore
serves one fixed report date for every athlete and a different date per
request (a join of requests to activities). "Since as_of - N days" means a
start at or after midnight of that day, with no upper bound. Distances and
times are summed as exact decimals, so weekly values do not depend on how rows
were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import (
    METERS_PER_MILE,
    canonical_sport,
    round_decimal,
    round_half_away,
    since_midnight,
    week_start,
)

KEYS = ["athlete_id", "as_of"]
_EXACT = "decimal(38,9)"


def anchor(unified: DataFrame, as_of: str) -> DataFrame:
    """Attach one report date to every row."""
    return unified.withColumn("as_of", F.lit(as_of).cast("date"))


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Per-key rank by ``order``, keeping ranks up to ``n`` (Spark limits each partition before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def weekly_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions, miles and hours per Monday-start week of the start date (1 dp)."""
    dist = F.sum(F.coalesce(F.col("total_distance_m"), F.lit(0.0)).cast(_EXACT)).cast("double")
    secs = F.sum(F.coalesce(F.col("moving_time_s"), F.lit(0.0)).cast(_EXACT)).cast("double")
    return (
        rows.where(F.col("start_time").isNotNull())
        .groupBy(*keys, week_start(F.to_date("start_time")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("session_count"),
            round_half_away(dist / F.lit(METERS_PER_MILE), 1).alias("total_miles"),
            round_half_away(secs / F.lit(3600.0), 1).alias("total_hours"),
        )
    )


def athlete_weekly_training(unified: DataFrame) -> DataFrame:
    """Every week of every athlete's history: sessions, miles and hours."""
    return weekly_measures(unified, ["athlete_id"]).select(
        "athlete_id", "week_start", "session_count", "total_miles", "total_hours"
    )


def weekly_volume(anchored: DataFrame, weeks: int = 8) -> DataFrame:
    """Latest ``weeks`` active weeks since as_of - 84 days; rank 1 is the newest."""
    recent = anchored.where(since_midnight("start_time", "as_of", 84))
    weekly = weekly_measures(recent, KEYS)
    return top_n(weekly, KEYS, [F.col("week_start").desc()], weeks).select(
        *KEYS, F.col("rank").cast("int"), "week_start", "session_count", "total_miles", "total_hours"
    )


def sport_mix(anchored: DataFrame, n: int = 5) -> DataFrame:
    """Sessions per canonical discipline since as_of - 90 days, top ``n``."""
    recent = anchored.where(since_midnight("start_time", "as_of", 90))
    counts = recent.groupBy(*KEYS, canonical_sport("sport").alias("discipline")).agg(
        F.count(F.lit(1)).alias("session_count")
    )
    ranked = top_n(counts, KEYS, [F.col("session_count").desc(), F.col("discipline").asc()], n)
    return ranked.select(*KEYS, F.col("rank").cast("int"), "discipline", "session_count")


def weekly_top_sports(anchored: DataFrame, sports: int = 3, rows: int = 18) -> DataFrame:
    """Weekly volume since as_of - 56 days for the athlete's top disciplines."""
    top = sport_mix(anchored).where(F.col("rank") <= sports).select(*KEYS, "discipline")
    recent = anchored.where(since_midnight("start_time", "as_of", 56)).withColumn(
        "discipline", canonical_sport("sport")
    )
    kept = recent.join(top, [*KEYS, "discipline"], "left_semi")
    weekly = weekly_measures(kept, [*KEYS, "discipline"])
    ranked = top_n(weekly, KEYS, [F.col("week_start").desc(), F.col("discipline").asc()], rows)
    return ranked.select(
        *KEYS, F.col("rank").cast("int"), "week_start", "discipline", "session_count", "total_miles", "total_hours"
    )


def consistency_from_weeks(weekly: DataFrame, keys: list[str]) -> DataFrame:
    """Averages and maximum of rounded weekly values, rounded again to 1 dp."""

    def avg1(c: str) -> Column:
        return round_decimal(F.avg(F.col(c).cast("decimal(20,1)")), 1)

    return weekly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("weeks_observed"),
        round_decimal(F.avg(F.col("session_count").cast("decimal(20,0)")), 1).alias("avg_sessions_per_week"),
        round_half_away(F.max("total_miles"), 1).alias("max_weekly_miles"),
        avg1("total_miles").alias("avg_weekly_miles"),
        avg1("total_hours").alias("avg_weekly_hours"),
    )


CONSISTENCY_FIELDS = [
    "weeks_observed",
    "avg_sessions_per_week",
    "max_weekly_miles",
    "avg_weekly_miles",
    "avg_weekly_hours",
]


def zero_filled(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in CONSISTENCY_FIELDS],
        F.coalesce("weeks_observed", F.lit(0).cast("long")).alias("weeks_observed"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in CONSISTENCY_FIELDS[1:]],
    )


def training_consistency(anchored: DataFrame) -> DataFrame:
    """Consistency over all active weeks since as_of - 84 days; zeros when none qualify."""
    recent = anchored.where(since_midnight("start_time", "as_of", 84))
    summary = consistency_from_weeks(weekly_measures(recent, KEYS), KEYS)
    athletes = anchored.select(*KEYS).distinct()
    return zero_filled(athletes.join(summary, KEYS, "left")).select(*KEYS, *CONSISTENCY_FIELDS)


def recent_workouts(anchored: DataFrame, n: int = 6) -> DataFrame:
    """Latest ``n`` dated workouts in plan-ready units; rank 1 is the newest."""
    dated = anchored.where(F.col("start_time").isNotNull())
    ranked = top_n(dated, KEYS, [F.col("start_time").desc(), F.col("activity_id").asc(), F.col("data_source")], n)
    return ranked.select(
        *KEYS,
        F.col("rank").cast("int"),
        F.to_date("start_time").alias("workout_date"),
        canonical_sport("sport").alias("discipline"),
        round_half_away(F.col("total_distance_m") / F.lit(METERS_PER_MILE), 2).alias("distance_miles"),
        round_half_away(F.col("moving_time_s") / F.lit(60.0), 1).alias("duration_minutes"),
        round_half_away(F.coalesce("avg_heart_rate", F.lit(0.0)), 0).alias("avg_heart_rate"),
        round_half_away(F.coalesce("total_elevation_gain_m", F.lit(0.0)), 0).alias("elevation_gain_m"),
    )


def _nested(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Rows per key folded into one array in rank order (arrays are small: top-N parts)."""
    packed = df.groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("rank", *fields))).alias("_items"))
    return packed.select(*KEYS, F.transform("_items", lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name))


def history_summary(anchored: DataFrame) -> DataFrame:
    """One training-history document per athlete and report date."""
    athletes = anchored.select(*KEYS).distinct()
    parts = [
        _nested(
            recent_workouts(anchored),
            ["workout_date", "discipline", "distance_miles", "duration_minutes", "avg_heart_rate", "elevation_gain_m"],
            "recent_workouts",
        ),
        _nested(weekly_volume(anchored), ["week_start", "session_count", "total_miles", "total_hours"], "weekly_volume_overall"),
        _nested(
            weekly_top_sports(anchored),
            ["week_start", "discipline", "session_count", "total_miles", "total_hours"],
            "weekly_volume_by_top_sport",
        ),
        _nested(sport_mix(anchored), ["discipline", "session_count"], "sport_mix"),
    ]
    out = athletes
    for p in parts:
        out = out.join(p, KEYS, "left")
    consistency = training_consistency(anchored).select(
        *KEYS, F.struct(*CONSISTENCY_FIELDS).alias("consistency")
    )
    out = out.join(consistency, KEYS, "left")
    arrays = ["recent_workouts", "weekly_volume_overall", "weekly_volume_by_top_sport", "sport_mix"]
    schema = {f.name: f.dataType for f in out.schema.fields}
    return out.select(
        *KEYS,
        *[F.coalesce(F.col(a), F.array().cast(schema[a])).alias(a) for a in arrays],
        "consistency",
    )


def consistency_backtest(unified: DataFrame) -> DataFrame:
    """Training consistency as it stood at every Monday of each athlete's history.

    For a Monday ``m`` the qualifying weeks are exactly the twelve whole weeks
    before it. Each weekly row is therefore fanned out to the twelve Mondays it
    counts for (a fixed fan-out, never a join of all pairs) and aggregated per
    Monday; a per-athlete spine of Mondays fills weeks without data with zeros.
    """
    weekly = weekly_measures(unified, ["athlete_id"])
    contributions = weekly.withColumn(
        "as_of", F.explode(F.sequence(F.date_add("week_start", 7), F.date_add("week_start", 84), F.expr("INTERVAL 7 DAYS")))
    )
    summary = consistency_from_weeks(contributions, ["athlete_id", "as_of"])
    bounds = weekly.groupBy("athlete_id").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    spine = bounds.select(
        "athlete_id",
        F.explode(F.sequence(F.date_add("first", 7), F.date_add("last", 7), F.expr("INTERVAL 7 DAYS"))).alias("as_of"),
    )
    return zero_filled(spine.join(summary, ["athlete_id", "as_of"], "left")).select(
        "athlete_id", "as_of", *CONSISTENCY_FIELDS
    )
