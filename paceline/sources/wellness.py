"""Wellness exports: sleep, hydration, VO2 max, daily summaries, stress and pace bands.

Each export is a set of JSON files, each an array of objects. A landed export
(one row per object, with ``athlete_id`` and ``source_path``) is typed by a
:class:`WellnessSpec`: struct fields are flattened one level into
``parent_child`` columns, listed text columns become dates or wall-clock
timestamps, remaining list or object columns are dropped, and file lineage is
added. All steps are column expressions over the whole table: no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.functions.columns import (
    date_prefix,
    file_name,
    filename_date_range,
    strict_date,
    text_to_wall_clock,
)

LINEAGE_COLUMNS = ["source_file", "source_path", "file_start_date", "file_end_date"]

_SLEEP_SCHEMA = T.StructType(
    [
        T.StructField("calendarDate", T.StringType()),
        T.StructField("sleepStartTimestampGMT", T.StringType()),
        T.StructField("sleepEndTimestampGMT", T.StringType()),
        T.StructField("deepSleepSeconds", T.LongType()),
        T.StructField("lightSleepSeconds", T.LongType()),
        T.StructField("remSleepSeconds", T.LongType()),
        T.StructField("awakeSleepSeconds", T.LongType()),
        T.StructField("sleepWindowConfirmationType", T.StringType()),
        T.StructField(
            "sleepScores",
            T.StructType(
                [
                    T.StructField("overallScore", T.LongType()),
                    T.StructField("qualityScore", T.LongType()),
                    T.StructField("remScore", T.LongType()),
                    T.StructField("deepScore", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "spo2SleepSummary",
            T.StructType(
                [
                    T.StructField("sleepMeasurementStartGMT", T.StringType()),
                    T.StructField("sleepMeasurementEndGMT", T.StringType()),
                    T.StructField("averageSPO2", T.DoubleType()),
                    T.StructField("lowestSPO2", T.LongType()),
                ]
            ),
        ),
        T.StructField("retro", T.BooleanType()),
    ]
)

_HYDRATION_SCHEMA = T.StructType(
    [
        T.StructField("calendarDate", T.StringType()),
        T.StructField("timestampLocal", T.StringType()),
        T.StructField("persistedTimestampGMT", T.StringType()),
        T.StructField("valueInML", T.DoubleType()),
        T.StructField("estimatedSweatLossInML", T.DoubleType()),
        T.StructField("activityId", T.LongType()),
        T.StructField("capped", T.BooleanType()),
        T.StructField("uuid", T.StructType([T.StructField("uuid", T.StringType())])),
    ]
)

_VO2MAX_SCHEMA = T.StructType(
    [
        T.StructField("calendarDate", T.StringType()),
        T.StructField("timestampGmt", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("subSport", T.StringType()),
        T.StructField("vo2MaxValue", T.DoubleType()),
        T.StructField("maxMetCategory", T.LongType()),
        T.StructField("activityUuid", T.StructType([T.StructField("uuid", T.StringType())])),
    ]
)

# The sixteen measures of one all-day stress aggregator, in export order.
STRESS_MEASURES = [
    "averageStressLevel",
    "averageStressLevelIntensity",
    "maxStressLevel",
    "stressIntensityCount",
    "stressDuration",
    "restDuration",
    "lowDuration",
    "mediumDuration",
    "highDuration",
    "activityDuration",
    "totalDuration",
    "totalStressCount",
    "totalStressIntensity",
    "stressOffWristCount",
    "stressTooActiveCount",
    "uncategorizedDuration",
]

_STRESS_ELEMENT = T.StructType(
    [T.StructField("type", T.StringType())] + [T.StructField(m, T.LongType()) for m in STRESS_MEASURES]
)

_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("calendarDate", T.StringType()),
        T.StructField("wellnessStartTimeGmt", T.StringType()),
        T.StructField("wellnessEndTimeGmt", T.StringType()),
        T.StructField("wellnessStartTimeLocal", T.StringType()),
        T.StructField("wellnessEndTimeLocal", T.StringType()),
        T.StructField("totalSteps", T.LongType()),
        T.StructField("dailyStepGoal", T.LongType()),
        T.StructField("totalDistanceMeters", T.LongType()),
        T.StructField("restingHeartRate", T.LongType()),
        T.StructField("minHeartRate", T.LongType()),
        T.StructField("maxHeartRate", T.LongType()),
        T.StructField("totalKilocalories", T.DoubleType()),
        T.StructField("includesWellnessData", T.BooleanType()),
        T.StructField(
            "allDayStress",
            T.StructType([T.StructField("aggregatorList", T.ArrayType(_STRESS_ELEMENT))]),
        ),
    ]
)

_PACEBAND_SCHEMA = T.StructType(
    [
        T.StructField(
            "paceBandSummary",
            T.StructType(
                [
                    T.StructField("paceBandId", T.LongType()),
                    T.StructField("createdDate", T.StringType()),
                    T.StructField("lastUpdatedDate", T.StringType()),
                    T.StructField("eventDate", T.StringType()),
                    T.StructField("courseName", T.StringType()),
                    T.StructField("distanceMeters", T.DoubleType()),
                    T.StructField("goalTimeSeconds", T.LongType()),
                    T.StructField("paceStrategy", T.StringType()),
                    T.StructField("uphillEffort", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "splits",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("splitNumber", T.LongType()),
                        T.StructField("distanceMeters", T.DoubleType()),
                        T.StructField("paceSecondsPerKm", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


@dataclass(frozen=True)
class WellnessSpec:
    """How one wellness export becomes a typed table."""

    table: str
    file_glob: str
    schema: T.StructType
    date_columns: tuple[str, ...] = ()
    timestamp_columns: tuple[str, ...] = ()
    date_prefix_columns: tuple[str, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)
    order_columns: tuple[str, ...] = ()
    drop_nested: bool = True


SLEEP = WellnessSpec(
    table="sleep_records",
    file_glob="*_sleepData.json",
    schema=_SLEEP_SCHEMA,
    date_columns=("calendarDate",),
    timestamp_columns=(
        "sleepStartTimestampGMT",
        "sleepEndTimestampGMT",
        "spo2SleepSummary_sleepMeasurementStartGMT",
        "spo2SleepSummary_sleepMeasurementEndGMT",
    ),
    order_columns=("calendarDate", "sleepStartTimestampGMT"),
)

HYDRATION = WellnessSpec(
    table="hydration_records",
    file_glob="HydrationLogFile_*.json",
    schema=_HYDRATION_SCHEMA,
    date_columns=("calendarDate",),
    timestamp_columns=("timestampLocal", "persistedTimestampGMT"),
    renames={"uuid_uuid": "uuid"},
    order_columns=("calendarDate", "timestampLocal", "persistedTimestampGMT"),
)

VO2MAX = WellnessSpec(
    table="vo2_max_records",
    file_glob="ActivityVo2Max_*.json",
    schema=_VO2MAX_SCHEMA,
    date_columns=("calendarDate",),
    timestamp_columns=("timestampGmt",),
    renames={"activityUuid_uuid": "activity_uuid"},
    order_columns=("calendarDate", "timestampGmt"),
)

DAILY_SUMMARIES = WellnessSpec(
    table="daily_summaries",
    file_glob="UDSFile_*.json",
    schema=_DAILY_SCHEMA,
    date_columns=("calendarDate",),
    timestamp_columns=(
        "wellnessStartTimeGmt",
        "wellnessEndTimeGmt",
        "wellnessStartTimeLocal",
        "wellnessEndTimeLocal",
    ),
    order_columns=("calendarDate", "wellnessStartTimeGmt"),
)

PACE_BANDS = WellnessSpec(
    table="pace_bands",
    file_glob="*_pacebands_*.json",
    schema=_PACEBAND_SCHEMA,
    date_prefix_columns=(
        "paceBandSummary_createdDate",
        "paceBandSummary_lastUpdatedDate",
        "paceBandSummary_eventDate",
    ),
    order_columns=("paceBandSummary_createdDate",),
    drop_nested=False,
)


def files_not_json_arrays(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Paths of landed files whose content is not a top-level JSON array (checked on executors)."""
    text = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .text(path)
    )
    return text.where(~F.ltrim("value").startswith("[")).select(F.col("_metadata.file_path").alias("path"))


def read_wellness_files(spark: SparkSession, path: str, spec: WellnessSpec, athlete_id: int | None = None,
                        strict: bool = False) -> DataFrame:
    """Read landed JSON files (each an array of objects) with the declared schema.

    ``path`` is a folder or glob; only names matching the spec's glob are read,
    and no matching file is an error. A malformed file fails the load; with
    ``strict`` a file holding anything but a top-level array (Spark would
    accept a lone object) fails it too. ``athlete_id`` comes from an
    ``athlete_id=<n>`` folder in the path unless given.
    """
    if strict:
        bad = files_not_json_arrays(spark, path, spec.file_glob).limit(1).collect()
        if bad:
            raise ValueError(f"landed file is not a JSON array: {bad[0].path}")
    raw = (
        spark.read.schema(spec.schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", spec.file_glob)
        .option("recursiveFileLookup", True)
        .json(path)
    )
    # File paths arrive URL-encoded; keep a literal '+' while decoding.
    src = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    src = F.regexp_replace(src, r"^file:(//)?", "")
    athlete = (
        F.lit(athlete_id).cast("long")
        if athlete_id is not None
        else F.regexp_extract(src, r"athlete_id=(\d+)", 1).cast("long")
    )
    return raw.select(athlete.alias("athlete_id"), src.alias("source_path"), *[F.col(f.name) for f in spec.schema.fields])


def flatten_one_level(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn each struct column into ``parent_child`` columns, one level only, in place."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType) and f.name not in keep:
            for child in f.dataType.fields:
                cols.append(F.col(f.name).getField(child.name).alias(f"{f.name}_{child.name}"))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def drop_nested(df: DataFrame) -> DataFrame:
    """Drop every list, object or map column (decided from the schema, no data scan)."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(*[F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, nested)])


def with_lineage(df: DataFrame) -> DataFrame:
    """Append ``source_file``, ``source_path`` and the file-name date range."""
    start, end = filename_date_range("source_path")
    return df.withColumns(
        {
            "source_file": file_name("source_path"),
            "file_start_date": start,
            "file_end_date": end,
        }
    )


def ingest_wellness(landed: DataFrame, spec: WellnessSpec) -> DataFrame:
    """Type a landed wellness export: flatten, parse dates and times, drop nested, add lineage.

    One output row per input row: rows repeated across overlapping files stay.
    """
    body = landed.drop("source_path", "athlete_id")
    keep = tuple(c for c in body.columns if c == "splits") if not spec.drop_nested else ()
    flat = flatten_one_level(landed.select("athlete_id", "source_path", *body.columns), keep)
    for old, new in spec.renames.items():
        if old in flat.columns:
            flat = flat.withColumnRenamed(old, new)
    typed = {}
    for c in spec.date_columns:
        if c in flat.columns:
            typed[c] = strict_date(c)
    for c in spec.timestamp_columns:
        if c in flat.columns:
            typed[c] = text_to_wall_clock(c)
    for c in spec.date_prefix_columns:
        if c in flat.columns:
            typed[c] = date_prefix(c)
    flat = flat.withColumns(typed)
    if spec.drop_nested:
        flat = drop_nested(flat)
    flat = with_lineage(flat)
    fields = [c for c in flat.columns if c not in ("athlete_id", *LINEAGE_COLUMNS)]
    return flat.select("athlete_id", *fields, *LINEAGE_COLUMNS)


def ingest_sleep(landed: DataFrame) -> DataFrame:
    return ingest_wellness(landed, SLEEP)


def ingest_hydration(landed: DataFrame) -> DataFrame:
    return ingest_wellness(landed, HYDRATION)


def ingest_vo2max(landed: DataFrame) -> DataFrame:
    return ingest_wellness(landed, VO2MAX)


def ingest_daily_summaries(landed: DataFrame) -> DataFrame:
    """Daily summaries without the nested stress list (which feeds :func:`ingest_stress`)."""
    return ingest_wellness(landed, DAILY_SUMMARIES)


def ingest_pace_bands(landed: DataFrame) -> DataFrame:
    """Pace bands: the summary flattened one level, the split list kept nested."""
    return ingest_wellness(landed, PACE_BANDS)


def snake_case(name: str) -> str:
    return re.sub(r"([A-Z])", r"_\1", name).lower()


def ingest_stress(landed_daily: DataFrame) -> DataFrame:
    """One row per all-day stress aggregator with a non-empty type, per landed daily row.

    A NULL struct, NULL list or empty list gives no rows; absent measures are NULL.
    """
    stress_type = landed_daily.schema["allDayStress"].dataType
    element = stress_type["aggregatorList"].dataType.elementType
    present = {f.name for f in element.fields}
    exploded = landed_daily.select(
        "athlete_id",
        strict_date("calendarDate").alias("calendar_date"),
        F.explode(F.col("allDayStress.aggregatorList")).alias("agg"),
    ).where(F.col("agg").isNotNull() & F.col("agg.type").isNotNull() & (F.col("agg.type") != ""))
    measures = [
        (F.col("agg").getField(m) if m in present else F.lit(None)).cast("long").alias(snake_case(m))
        for m in STRESS_MEASURES
    ]
    return exploded.select(
        "athlete_id", "calendar_date", F.col("agg.type").alias("stress_type"), *measures
    )


def drop_stress_columns(df: DataFrame) -> DataFrame:
    """Drop columns named like the stress list before an export ('allDayStress', any-case 'aggregator')."""
    return df.drop(*[c for c in df.columns if "allDayStress" in c or "aggregator" in c.lower()])
