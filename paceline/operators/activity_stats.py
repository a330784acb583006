"""Activity analytics: sport summaries, feed months, chart downsampling, labels and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.operators.ranking import row_numbers
from paceline.functions.columns import (
    METERS_PER_MILE,
    MPS_TO_MPH,
    duration_label,
    fixed_places,
    pace_per_mile_label,
    round_half_away,
    wall_clock_digits,
)

_EXACT = "decimal(38,9)"


def sport_summary(sessions: DataFrame) -> DataFrame:
    """Device sessions per athlete and lower-cased sport; rank by count, then sport."""
    grouped = (
        sessions.where(F.col("sport").isNotNull())
        .groupBy("athlete_id", F.lower("sport").alias("sport"))
        .agg(
            F.count(F.lit(1)).alias("total_activities"),
            F.sum(F.col("total_distance").cast(_EXACT)).alias("_dist"),
            F.count("total_distance").alias("_dist_n"),
            F.avg("avg_heart_rate").alias("_hr"),
            F.sum("total_calories").alias("_cal"),
            F.sum(F.col("total_elapsed_time").cast(_EXACT)).alias("_elapsed"),
            F.count("total_elapsed_time").alias("_elapsed_n"),
        )
    )
    w = Window.partitionBy("athlete_id").orderBy(F.col("total_activities").desc(), F.col("sport").asc())
    return grouped.select(
        "athlete_id",
        "sport",
        F.row_number().over(w).cast("int").alias("rank"),
        "total_activities",
        round_half_away(F.col("_dist").cast("double") / F.lit(1000.0), 1).alias("total_distance_km"),
        round_half_away(F.col("_dist").cast("double") / F.col("_dist_n") / F.lit(1000.0), 2).alias("avg_distance_km"),
        round_half_away("_hr", 0).alias("avg_heart_rate"),
        round_half_away(F.col("_cal").cast("double"), 0).alias("total_calories"),
        round_half_away(F.col("_elapsed").cast("double") / F.col("_elapsed_n") / F.lit(60.0), 1).alias("avg_duration_min"),
    )


def feed_monthly(feed: DataFrame) -> DataFrame:
    """Feed activities per local calendar month; rank 1 is the newest month."""
    local = wall_clock_digits("start_date_local")
    monthly = (
        feed.withColumn("_local", local)
        .where(F.col("_local").isNotNull())
        .groupBy("athlete_id", F.year("_local").alias("year"), F.month("_local").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("activity_count"),
            F.sum(F.col("distance").cast(_EXACT)).cast("double").alias("_dist"),
            F.sum("moving_time").cast("long").alias("total_moving_time_s"),
        )
    )
    w = Window.partitionBy("athlete_id").orderBy(F.col("year").desc(), F.col("month").desc())
    return monthly.select(
        "athlete_id",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.row_number().over(w).cast("int").alias("rank"),
        "activity_count",
        round_half_away(F.col("_dist") / F.lit(METERS_PER_MILE), 1).alias("total_distance_mi"),
        "total_moving_time_s",
    )


def downsample_samples(samples: DataFrame, target: int = 500) -> DataFrame:
    """Every k-th sample per activity, k = max(1, floor(n / target)), with channel flags.

    Positions come from :func:`paceline.operators.ranking.row_numbers`, so a
    very long (or heavily repeated) activity is numbered across several tasks;
    the channel flags are a grouped ``bool_or`` over the kept rows, joined back.
    """
    order = [
        F.col("timestamp").asc_nulls_last(),
        F.col("distance").asc_nulls_last(),
        F.col("speed").asc_nulls_last(),
        F.col("heart_rate").asc_nulls_last(),
        F.col("cadence").asc_nulls_last(),
        F.col("altitude").asc_nulls_last(),
    ]
    rows = samples.select("athlete_id", "activity_id", "timestamp", "heart_rate", "speed", "cadence", "altitude", "distance")
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    numbered = row_numbers(rows, ["athlete_id", "activity_id"], hour, order, "rn", count_name="_n")
    step = F.greatest(F.lit(1).cast("long"), F.floor(F.col("_n") / F.lit(target)).cast("long"))
    kept = numbered.where(F.pmod(F.col("rn") - 1, step) == 0)
    flags = kept.groupBy("athlete_id", "activity_id").agg(
        F.bool_or(F.col("heart_rate").isNotNull()).alias("has_heart_rate"),
        F.bool_or(F.col("speed").isNotNull()).alias("has_speed"),
        F.bool_or(F.col("cadence").isNotNull()).alias("has_cadence"),
        F.bool_or(F.col("altitude").isNotNull()).alias("has_altitude"),
    )
    return kept.join(flags, ["athlete_id", "activity_id"]).select(
        "athlete_id",
        "activity_id",
        F.col("rn").cast("long"),
        "timestamp",
        "heart_rate",
        "speed",
        "cadence",
        "altitude",
        "has_heart_rate",
        "has_speed",
        "has_cadence",
        "has_altitude",
    )


def activity_display_fields(unified: DataFrame) -> DataFrame:
    """Display units and labels for every unified activity."""
    speed = F.col("avg_speed_ms")
    mph = speed * F.lit(MPS_TO_MPH)
    pace_or_speed = F.when(F.col("sport") == "run", pace_per_mile_label(speed)).otherwise(fixed_places(mph, 1, " mph"))
    miles = F.col("total_distance_m") / F.lit(METERS_PER_MILE)
    return unified.select(
        "athlete_id",
        "data_source",
        "activity_id",
        miles.alias("distance_mi"),
        (F.col("total_distance_m") / F.lit(1000.0)).alias("distance_km"),
        fixed_places(miles, 2, " mi").alias("distance_label"),
        mph.alias("speed_mph"),
        pace_or_speed.alias("pace_or_speed"),
        duration_label("moving_time_s").alias("duration_label"),
    )


def _in_year(year: int):
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col("start_time") >= start) & (F.col("start_time") < end)


def activity_calendar(unified: DataFrame, year: int = 2024, sport: str | None = None) -> DataFrame:
    """Activities per active day of a year, with the day's distinct sports joined by ', '."""
    rows = unified.where(_in_year(year))
    if sport:
        rows = rows.where(F.lower("sport") == F.lower(F.lit(sport)))
    sports = F.array_sort(F.collect_set("sport"))
    return rows.groupBy("athlete_id", F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("activity_count"),
        F.when(F.size(sports) > 0, F.array_join(sports, ", ")).alias("sports"),
    )


def calendar_years(unified: DataFrame) -> DataFrame:
    """Years with activities, newest first."""
    years = unified.where(F.col("start_time").isNotNull()).select("athlete_id", F.year("start_time").alias("year")).distinct()
    w = Window.partitionBy("athlete_id").orderBy(F.col("year").desc())
    return years.select("athlete_id", F.col("year").cast("int"), F.row_number().over(w).cast("int").alias("rank"))


def calendar_sports(unified: DataFrame) -> DataFrame:
    """Distinct non-NULL lower-cased sports, in byte order."""
    sports = unified.where(F.col("sport").isNotNull()).select("athlete_id", F.lower("sport").alias("sport")).distinct()
    w = Window.partitionBy("athlete_id").orderBy("sport")
    return sports.select("athlete_id", "sport", F.row_number().over(w).cast("int").alias("rank"))


def calendar_grid(unified: DataFrame, year: int = 2024) -> DataFrame:
    """Full-year heat-map cells of whole Sunday-first weeks per athlete, empty days filled.

    Cells come from a per-athlete generated date sequence (a generator, not a
    cross join) left-joined to the active days.
    """
    jan1 = F.lit(f"{year:04d}-01-01").cast("date")
    dec31 = F.lit(f"{year:04d}-12-31").cast("date")
    first = F.date_sub(jan1, F.dayofweek(jan1) - 1)
    last = F.date_add(dec31, 7 - F.dayofweek(dec31))
    athletes = unified.select("athlete_id").distinct()
    cells = athletes.select("athlete_id", F.explode(F.sequence(first, last)).alias("date"))
    active = activity_calendar(unified, year)
    joined = cells.join(active, ["athlete_id", "date"], "left")
    count = F.coalesce(F.col("activity_count"), F.lit(0).cast("long"))
    in_year = F.year("date") == year
    label = F.when(in_year & (F.dayofweek("date") == 1) & (F.dayofmonth("date") <= 7), F.date_format("date", "MMM"))
    return joined.select(
        "athlete_id",
        "date",
        (F.datediff("date", first) / 7).cast("int").alias("week_index"),
        count.alias("activity_count"),
        F.coalesce(F.col("sports"), F.lit("")).alias("sports"),
        in_year.alias("in_year"),
        F.least(count, F.lit(4)).cast("int").alias("level"),
        label.alias("month_label"),
    )


def activities_on_date(unified: DataFrame, day: str = "2024-06-01") -> DataFrame:
    """Unified activities of one calendar day in start order."""
    rows = unified.where(F.to_date("start_time") == F.lit(day).cast("date"))
    w = Window.partitionBy("athlete_id").orderBy("start_time", "activity_id", "data_source")
    return rows.select(
        "athlete_id",
        F.row_number().over(w).cast("int").alias("rank"),
        "activity_id",
        "data_source",
        "name",
        "sport",
        "start_time",
        "total_distance_m",
        "moving_time_s",
        "avg_heart_rate",
    )

