"""The browsable pages: wellness tables, device sessions, feed activities and unified activities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.columns import utc_date, wall_clock_digits
from paceline.operators.paging import date_bounds, paginate, same_text, tie_breakers
from paceline.sources.wellness import STRESS_MEASURES, snake_case

SESSION_SORT_KEYS = ("start_time", "total_distance", "total_calories", "avg_heart_rate", "avg_speed", "total_ascent")
UNIFIED_SORT_KEYS = (
    "start_time",
    "total_distance_m",
    "moving_time_s",
    "avg_heart_rate",
    "avg_speed_ms",
    "total_elevation_gain_m",
)

SESSION_PAGE_COLUMNS = [
    "activity_id",
    "source_file",
    "start_time",
    "sport",
    "sub_sport",
    "total_elapsed_time",
    "total_timer_time",
    "total_distance",
    "avg_speed",
    "max_speed",
    "total_calories",
    "avg_heart_rate",
    "max_heart_rate",
    "total_ascent",
]

FEED_PAGE_COLUMNS = [
    "id",
    "name",
    "start_date_local",
    "type",
    "distance",
    "moving_time",
    "elapsed_time",
    "total_elevation_gain",
    "max_speed",
    "average_speed",
    "average_heartrate",
    "max_heartrate",
]


def _body(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "athlete_id"]


def _newest_first(df: DataFrame, cols: list[str]) -> list:
    order = [F.col(c).desc_nulls_last() for c in cols]
    return order + [F.col("source_path").asc_nulls_last()] + tie_breakers(df, [*cols, "source_path"])


def page_sleep(sleep: DataFrame, date_from=None, date_to=None, limit: int = 90, offset: int = 0) -> DataFrame:
    rows = sleep.where(date_bounds(F.col("calendarDate"), date_from, date_to))
    order = _newest_first(rows, ["calendarDate", "sleepStartTimestampGMT"])
    return paginate(rows, order, limit, offset, columns=_body(sleep))


def page_hydration(hydration: DataFrame, date_from=None, date_to=None, limit: int = 90, offset: int = 0) -> DataFrame:
    rows = hydration.where(date_bounds(F.col("calendarDate"), date_from, date_to))
    order = _newest_first(rows, ["calendarDate", "timestampLocal", "persistedTimestampGMT"])
    return paginate(rows, order, limit, offset, columns=_body(hydration))


def page_vo2max(vo2: DataFrame, sport: str | None = None, limit: int = 200, offset: int = 0) -> DataFrame:
    rows = vo2.where(same_text(F.col("sport"), sport))
    order = _newest_first(rows, ["calendarDate", "timestampGmt"])
    return paginate(rows, order, limit, offset, columns=_body(vo2))


def page_daily_summaries(daily: DataFrame, date_from=None, date_to=None, limit: int = 90, offset: int = 0) -> DataFrame:
    rows = daily.where(date_bounds(F.col("calendarDate"), date_from, date_to))
    order = _newest_first(rows, ["calendarDate", "wellnessStartTimeGmt"])
    return paginate(rows, order, limit, offset, columns=_body(daily))


def page_stress(
    stress: DataFrame, date_from=None, date_to=None, stress_type: str | None = None, limit: int = 90, offset: int = 0
) -> DataFrame:
    rows = stress.where(date_bounds(F.col("calendar_date"), date_from, date_to) & same_text(F.col("stress_type"), stress_type))
    measures = [snake_case(m) for m in STRESS_MEASURES]
    order = [F.col("calendar_date").desc_nulls_last(), F.col("stress_type").asc_nulls_last()] + [
        F.col(m).asc_nulls_last() for m in measures
    ]
    return paginate(rows, order, limit, offset, columns=_body(stress))


def _sort_order(df: DataFrame, sort_by: str, sort_dir: str, allowed: tuple[str, ...], id_col: str) -> list:
    key = sort_by if sort_by in allowed else "start_time"
    c = F.col(key)
    first = c.desc_nulls_last() if sort_dir == "desc" else c.asc_nulls_last()
    return [first, F.col(id_col).asc_nulls_last()] + tie_breakers(df, [key, id_col])


def page_sessions(
    sessions: DataFrame,
    sport: str | None = None,
    date_from=None,
    date_to=None,
    sort_by: str = "start_time",
    sort_dir: str = "desc",
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    rows = sessions.select("athlete_id", *SESSION_PAGE_COLUMNS).where(
        same_text(F.col("sport"), sport) & date_bounds(utc_date("start_time"), date_from, date_to)
    )
    order = _sort_order(rows, sort_by, sort_dir, SESSION_SORT_KEYS, "activity_id")
    return paginate(rows, order, limit, offset, columns=SESSION_PAGE_COLUMNS)


def page_feed(
    feed: DataFrame,
    type_: str | None = None,
    year: int | None = None,
    month: int | None = None,
    date_from=None,
    date_to=None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    local = wall_clock_digits("start_date_local")
    cond = same_text(F.col("type"), type_) & date_bounds(F.to_date(local), date_from, date_to)
    if year is not None:
        cond = cond & (local >= F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")) & (
            local < F.lit(f"{year + 1:04d}-01-01").cast("timestamp_ntz")
        )
    if month is not None:
        cond = cond & (F.month(local) == month)
    rows = feed.select("athlete_id", *FEED_PAGE_COLUMNS, local.alias("_local")).where(cond)
    order = [F.col("_local").desc_nulls_last(), F.col("id").asc_nulls_last()] + tie_breakers(rows, ["_local", "id"])
    return paginate(rows, order, limit, offset, columns=FEED_PAGE_COLUMNS)


def page_unified(
    unified: DataFrame,
    sport: str | None = None,
    data_source: str | None = None,
    date_from=None,
    date_to=None,
    sort_by: str = "start_time",
    sort_dir: str = "desc",
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """Filters apply to the de-duplicated rows, so they never change which row won."""
    cond = same_text(F.col("sport"), sport) & date_bounds(F.to_date("start_time"), date_from, date_to)
    if data_source:
        cond = cond & (F.col("data_source") == F.lower(F.lit(data_source)))
    rows = unified.where(cond)
    order = _sort_order(rows, sort_by, sort_dir, UNIFIED_SORT_KEYS, "activity_id")
    return paginate(rows, order, limit, offset, columns=_body(unified))
