"""Wellness analytics: weekly sleep, rolling daily series, VO2 max trends and the daily join.

All per-athlete windows are partitioned by athlete; their inputs are daily
rows (bounded by the days of one person's history), and "latest N" filters
are row-number limits that Spark applies per partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import round_half_away, week_start
from paceline.operators.ranking import row_numbers
from paceline.sources.wellness import LINEAGE_COLUMNS


def _stage_total() -> Column:
    stages = [F.col("deepSleepSeconds"), F.col("lightSleepSeconds"), F.col("remSleepSeconds")]
    complete = stages[0].isNotNull() & stages[1].isNotNull() & stages[2].isNotNull()
    return F.when(complete, stages[0] + stages[1] + stages[2])


def sleep_weekly(sleep: DataFrame, weeks: int = 52) -> DataFrame:
    """Per Monday-start week: mean sleep hours (2 dp), mean score (1 dp) and nights, latest ``weeks`` weeks."""
    weekly = (
        sleep.where(F.col("calendarDate").isNotNull())
        .groupBy("athlete_id", week_start("calendarDate").alias("week_start"))
        .agg(
            round_half_away(F.avg(_stage_total()) / F.lit(3600.0), 2).alias("avg_sleep_hours"),
            round_half_away(F.avg("sleepScores_overallScore"), 1).alias("avg_sleep_score"),
            F.count(F.lit(1)).alias("nights"),
        )
    )
    w = Window.partitionBy("athlete_id").orderBy(F.col("week_start").desc())
    return (
        weekly.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= weeks)
        .select("athlete_id", "week_start", "avg_sleep_hours", "avg_sleep_score", "nights")
    )


def _rolling(rows: DataFrame, value: str, out_name: str, days: int, places: int, tiebreak: list[str]) -> DataFrame:
    latest = Window.partitionBy("athlete_id").orderBy(
        F.col("date").desc(), *[F.col(c).desc_nulls_last() for c in tiebreak]
    )
    kept = rows.withColumn("_latest", F.row_number().over(latest)).where(F.col("_latest") <= days)
    ordered = Window.partitionBy("athlete_id").orderBy(F.col("_latest").desc())
    return kept.select(
        "athlete_id",
        F.row_number().over(ordered).cast("int").alias("seq"),
        "date",
        F.col(value).alias(out_name),
        round_half_away(F.avg(value).over(ordered.rowsBetween(-6, 0)), places).alias("rolling_7d_avg"),
    )


def steps_rolling(daily: DataFrame, days: int = 365) -> DataFrame:
    """Latest ``days`` rows with steps, then a trailing mean over the current and 6 earlier rows (0 dp)."""
    rows = daily.where(F.col("calendarDate").isNotNull() & F.col("totalSteps").isNotNull()).select(
        "athlete_id", F.col("calendarDate").alias("date"), F.col("totalSteps").alias("steps"), "source_path"
    )
    return _rolling(rows, "steps", "steps", days, 0, ["source_path", "steps"])


def resting_hr_rolling(daily: DataFrame, days: int = 365) -> DataFrame:
    """As :func:`steps_rolling` for resting heart rates above 0 (1 dp)."""
    rows = daily.where(F.col("calendarDate").isNotNull() & (F.col("restingHeartRate") > 0)).select(
        "athlete_id", F.col("calendarDate").alias("date"), F.col("restingHeartRate").alias("resting_hr"), "source_path"
    )
    return _rolling(rows, "resting_hr", "resting_hr", days, 1, ["source_path", "resting_hr"])


def vo2max_trend(vo2: DataFrame) -> DataFrame:
    """Readings with a value, oldest first: date, sport as written, value to 1 dp."""
    rows = vo2.where(F.col("vo2MaxValue").isNotNull())
    order = [
        F.col("calendarDate").asc_nulls_last(),
        F.col("timestampGmt").asc_nulls_last(),
        F.col("source_path").asc_nulls_last(),
        F.col("sport").asc_nulls_last(),
        F.col("vo2MaxValue").asc_nulls_last(),
    ]
    month = F.substring(F.col("calendarDate").cast("string"), 1, 7)
    return row_numbers(rows, ["athlete_id"], month, order, "seq").select(
        "athlete_id",
        F.col("seq").cast("int").alias("seq"),
        F.col("calendarDate").alias("date"),
        "sport",
        round_half_away("vo2MaxValue", 1).alias("vo2_max"),
    )


def vo2max_series(trend: DataFrame) -> DataFrame:
    """One date-ordered series of (date, vo2_max) per athlete and sport as written."""
    packed = trend.groupBy("athlete_id", "sport").agg(
        F.sort_array(F.collect_list(F.struct("seq", "date", "vo2_max"))).alias("_points")
    )
    return packed.select(
        "athlete_id",
        "sport",
        F.transform("_points", lambda p: F.struct(p["date"].alias("date"), p["vo2_max"].alias("vo2_max"))).alias("points"),
    )


def _distinct_content(df: DataFrame) -> DataFrame:
    """Rows of one source counted once when equal in every column but lineage."""
    return df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns]).dropDuplicates()


def daily_wellness(sleep: DataFrame, daily: DataFrame, hydration: DataFrame, stress: DataFrame) -> DataFrame:
    """One row per athlete and date: sleep hours, steps, resting rate, stress and water.

    Each source is reduced to one row per athlete and date, the four are
    unioned and folded with one more aggregation (no chain of outer joins).
    """
    d, n = "date", F.lit(None)
    sleep_day = (
        _distinct_content(sleep)
        .where(F.col("calendarDate").isNotNull())
        .groupBy("athlete_id", F.col("calendarDate").alias(d))
        .agg((F.avg(_stage_total()) / F.lit(3600.0)).alias("sleep_hours"))
    )
    daily_day = (
        _distinct_content(daily)
        .where(F.col("calendarDate").isNotNull())
        .groupBy("athlete_id", F.col("calendarDate").alias(d))
        .agg(F.max("totalSteps").alias("total_steps"), F.max("restingHeartRate").alias("resting_hr"))
    )
    stress_day = (
        stress.dropDuplicates()
        .where(F.col("calendar_date").isNotNull() & (F.col("stress_type") == "TOTAL"))
        .groupBy("athlete_id", F.col("calendar_date").alias(d))
        .agg(F.avg("average_stress_level").alias("total_stress_avg"))
    )
    water_day = (
        _distinct_content(hydration)
        .where(F.col("calendarDate").isNotNull())
        .groupBy("athlete_id", F.col("calendarDate").alias(d))
        .agg(F.sum("valueInML").alias("water_ml"))
    )
    cols = {
        "sleep_hours": "double",
        "total_steps": "bigint",
        "resting_hr": "bigint",
        "total_stress_avg": "double",
        "water_ml": "double",
    }

    def widen(df: DataFrame) -> DataFrame:
        return df.select("athlete_id", d, *[(F.col(c) if c in df.columns else n.cast(t)).alias(c) for c, t in cols.items()])

    unioned = widen(sleep_day).unionByName(widen(daily_day)).unionByName(widen(stress_day)).unionByName(widen(water_day))
    return unioned.groupBy("athlete_id", d).agg(*[F.max(c).alias(c) for c in cols])
