"""Wellness jobs: each reads the landed exports under ``root`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import pages, paging, wellness_stats
from paceline.session import cut_lineage, new_work_dir
from paceline.sinks.warehouse import Warehouse
from paceline.sources import wellness
from paceline.sources.landed import read_landed


def sleep_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flat sleep nights with file lineage."""
    return wellness.ingest_sleep(read_landed(spark, root, "sleep_export"))


def hydration_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed hydration log entries with file lineage; corrections (negative values) kept."""
    return wellness.ingest_hydration(read_landed(spark, root, "hydration_export"))


def vo2_max_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed VO2 max readings with file lineage."""
    return wellness.ingest_vo2max(read_landed(spark, root, "vo2max_export"))


def daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily summaries with lineage; the nested stress list is left out."""
    return wellness.ingest_daily_summaries(read_landed(spark, root, "daily_summary_export"))


def daily_stress(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per day and all-day stress type."""
    return wellness.ingest_stress(read_landed(spark, root, "daily_summary_export"))


def _replace(spark: SparkSession, out: str | None, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse(spark, out or new_work_dir(spark, "wellness"))
    wh.publish({name: df})
    return wh.read(name)


def ingest_sleep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load sleep exports into the typed sleep table (replaced as a new version); returns the table."""
    return _replace(spark, out, "sleep_records", sleep_records(spark, root))


def ingest_hydration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load hydration exports into the typed hydration table (replaced as a new version); returns the table."""
    return _replace(spark, out, "hydration_records", hydration_records(spark, root))


def ingest_vo2max(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load VO2 max exports into the typed table (replaced as a new version); returns the table."""
    return _replace(spark, out, "vo2_max_records", vo2_max_records(spark, root))


def ingest_daily(spark: SparkSession, root: str, out: str | None = None) -> Warehouse:
    """Load daily summaries and their stress rows from one read of the landed rows.

    The landed rows are checkpointed once and both tables are derived from the
    checkpoint, then published together (the stress table is replaced even
    when it has no rows).
    """
    landed = cut_lineage(read_landed(spark, root, "daily_summary_export"))
    wh = Warehouse(spark, out or new_work_dir(spark, "daily"))
    wh.publish(
        {
            "daily_summaries": wellness.ingest_daily_summaries(landed),
            "daily_stress_aggregators": wellness.ingest_stress(landed),
        }
    )
    return wh


def ingest_daily_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load daily summaries (and, from the same read, the stress table); returns the daily table."""
    return ingest_daily(spark, root, out).read("daily_summaries")


def ingest_stress(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the stress table (and, from the same read, the daily table); returns the stress table."""
    return ingest_daily(spark, root, out).read("daily_stress_aggregators")


def ingest_pace_bands(spark: SparkSession, root: str) -> DataFrame:
    """Pace bands with the summary flattened and the split list nested."""
    return wellness.ingest_pace_bands(read_landed(spark, root, "paceband_export"))


def sleep_weekly(spark: SparkSession, root: str, weeks: int = 52) -> DataFrame:
    """Weekly sleep hours, score and nights for each athlete's latest weeks."""
    return wellness_stats.sleep_weekly(sleep_records(spark, root), weeks)


def steps_rolling(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Latest daily step counts with a trailing seven-row mean."""
    return wellness_stats.steps_rolling(daily_summaries(spark, root), days)


def resting_hr_rolling(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Latest resting heart rates with a trailing seven-row mean."""
    return wellness_stats.resting_hr_rolling(daily_summaries(spark, root), days)


def vo2max_trend(spark: SparkSession, root: str) -> DataFrame:
    """VO2 max readings over time, oldest first."""
    return wellness_stats.vo2max_trend(vo2_max_records(spark, root))


def vo2max_series(spark: SparkSession, root: str) -> DataFrame:
    """VO2 max trend split into one date-ordered series per sport."""
    return wellness_stats.vo2max_series(vo2max_trend(spark, root))


def daily_wellness(spark: SparkSession, root: str) -> DataFrame:
    """One daily row of sleep, steps, resting rate, stress and water per athlete."""
    daily_landed = read_landed(spark, root, "daily_summary_export")
    return wellness_stats.daily_wellness(
        sleep_records(spark, root),
        wellness.ingest_daily_summaries(daily_landed),
        hydration_records(spark, root),
        wellness.ingest_stress(daily_landed),
    )


def page_sleep(spark: SparkSession, root: str, date_from=None, date_to=None, limit: int = 90, offset: int = 0) -> DataFrame:
    """A page of sleep nights per athlete, newest first."""
    return pages.page_sleep(sleep_records(spark, root), date_from, date_to, limit, offset)


def page_hydration(spark: SparkSession, root: str, date_from=None, date_to=None, limit: int = 90, offset: int = 0) -> DataFrame:
    """A page of hydration entries per athlete, newest first."""
    return pages.page_hydration(hydration_records(spark, root), date_from, date_to, limit, offset)


def page_vo2max(spark: SparkSession, root: str, sport: str | None = None, limit: int = 200, offset: int = 0) -> DataFrame:
    """A page of VO2 max readings per athlete, newest first."""
    return pages.page_vo2max(vo2_max_records(spark, root), sport, limit, offset)


def page_daily_summaries(
    spark: SparkSession, root: str, date_from=None, date_to=None, limit: int = 90, offset: int = 0
) -> DataFrame:
    """A page of daily summaries per athlete, newest first."""
    return pages.page_daily_summaries(daily_summaries(spark, root), date_from, date_to, limit, offset)


def page_stress(
    spark: SparkSession, root: str, date_from=None, date_to=None, stress_type=None, limit: int = 90, offset: int = 0
) -> DataFrame:
    """A page of daily stress rows per athlete, newest first."""
    return pages.page_stress(daily_stress(spark, root), date_from, date_to, stress_type, limit, offset)


def ordered_head(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Each athlete's first ``n`` sleep rows in their order columns, for limited builds."""
    sleep = sleep_records(spark, root)
    order = [
        F.col("calendarDate").asc_nulls_last(),
        F.col("sleepStartTimestampGMT").asc_nulls_last(),
        F.col("source_path").asc_nulls_last(),
    ]
    head = paging.ordered_head(sleep, order, n)
    return head.select(
        "athlete_id",
        "seq",
        "calendarDate",
        "sleepStartTimestampGMT",
        "source_path",
        "deepSleepSeconds",
        "lightSleepSeconds",
        "remSleepSeconds",
    )
