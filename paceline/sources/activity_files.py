"""Activity files: sessions, per-second samples and the quarantine of bad files.

``fit_files`` holds one row per file of an athlete's activity folder with its
decoded ``file_id`` and ``sessions`` messages (or the decoder's error), and
``fit_records`` one row per decoded ``record`` message. Sessions are a pure
per-row projection (several session messages merge with higher-order array
functions, so nothing shuffles); samples keep only rows of readable activity
files through a semi join on the file path, whose small side Spark may
broadcast once adaptive execution has measured it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import activity_id_from_path, file_name, semicircles_to_degrees

# Session message fields, in output order.
SESSION_FIELDS = [
    "timestamp",
    "start_time",
    "sport",
    "sub_sport",
    "event",
    "event_type",
    "trigger",
    "total_elapsed_time",
    "total_timer_time",
    "total_distance",
    "avg_speed",
    "max_speed",
    "start_position_lat",
    "start_position_long",
    "total_calories",
    "avg_heart_rate",
    "max_heart_rate",
    "avg_cadence",
    "max_cadence",
    "avg_running_cadence",
    "max_running_cadence",
    "total_strides",
    "total_cycles",
    "total_ascent",
    "total_descent",
    "num_laps",
    "first_lap_index",
    "message_index",
]

# Fields of the message that says what a file is and which device made it.
DEVICE_FIELDS = ["type", "manufacturer", "garmin_product", "serial_number", "time_created", "number"]

_POSITION_FIELDS = {"start_position_lat", "start_position_long"}

SAMPLE_COLUMNS = [
    "athlete_id",
    "activity_id",
    "source_file",
    "timestamp",
    "heart_rate",
    "cadence",
    "speed",
    "distance",
    "altitude",
    "power",
    "temperature",
    "position_lat",
    "position_long",
]

EMPTY_FILE_ERROR = "EmptyFileError: file has no bytes"


def readable_activity_file(files: DataFrame | None = None) -> Column:
    """True for a decodable, non-empty activity file."""
    return (
        (F.col("file_id.type") == "activity")
        & (F.col("size_bytes") > 0)
        & F.col("decode_error").isNull()
    )


def _last_non_null(field: str) -> Column:
    values = F.filter(F.transform(F.col("sessions"), lambda s: s.getField(field)), lambda v: v.isNotNull())
    return F.try_element_at(values, F.lit(-1))


def session_columns() -> dict[str, Column]:
    """A file's device and session values: of each session field the last non-NULL one, in message order."""
    found = {f"device_{name}": F.col(f"file_id.{name}") for name in DEVICE_FIELDS}
    for name in SESSION_FIELDS:
        value = _last_non_null(name)
        found[name] = semicircles_to_degrees(value) if name in _POSITION_FIELDS else value
    return found


def ingest_sessions(fit_files: DataFrame) -> DataFrame:
    """One session row per readable activity file; a file with no session message still gives a row."""
    return fit_files.where(readable_activity_file()).select(
        "athlete_id",
        activity_id_from_path("source_path").alias("activity_id"),
        file_name("source_path").alias("source_file"),
        *(value.alias(name) for name, value in session_columns().items()),
    )


def quarantine_bad_files(fit_files: DataFrame) -> DataFrame:
    """Files that could not be decoded or have no bytes, with the reason."""
    return fit_files.where(F.col("decode_error").isNotNull() | (F.col("size_bytes") == 0)).select(
        "athlete_id",
        "source_path",
        file_name("source_path").alias("source_file"),
        F.coalesce(F.col("decode_error"), F.lit(EMPTY_FILE_ERROR)).alias("_parse_error"),
    )


def readable_activity_paths(fit_files: DataFrame) -> DataFrame:
    return fit_files.where(readable_activity_file()).select("athlete_id", "source_path")


def ingest_samples(fit_records: DataFrame, fit_files: DataFrame) -> DataFrame:
    """Typed samples of readable activity files; repeated messages stay repeated."""
    kept = fit_records.join(readable_activity_paths(fit_files), ["athlete_id", "source_path"], "left_semi")
    return kept.select(
        "athlete_id",
        activity_id_from_path("source_path").alias("activity_id"),
        file_name("source_path").alias("source_file"),
        "timestamp",
        "heart_rate",
        "cadence",
        "speed",
        "distance",
        "altitude",
        "power",
        "temperature",
        semicircles_to_degrees("position_lat").alias("position_lat"),
        semicircles_to_degrees("position_long").alias("position_long"),
    )


def first_n_activity_files(fit_files: DataFrame, fit_records: DataFrame, n: int = 5) -> DataFrame:
    """Each athlete's first ``n`` qualifying files in path order, per build kind.

    Sessions count readable activity files; samples count those that also have
    at least one record. ``n = 0`` keeps all. Only file paths are ranked, so
    file contents never shuffle; the result restricts a build with a semi join.
    """
    readable = readable_activity_paths(fit_files)
    with_records = readable.join(
        fit_records.select("athlete_id", "source_path").distinct(), ["athlete_id", "source_path"], "left_semi"
    )
    w = Window.partitionBy("athlete_id").orderBy("source_path")

    def ranked(paths: DataFrame, kind: str) -> DataFrame:
        out = paths.withColumn("rank", F.row_number().over(w))
        if n > 0:
            out = out.where(F.col("rank") <= n)
        return out.select("athlete_id", F.lit(kind).alias("kind"), F.col("rank").cast("int"), "source_path")

    return ranked(readable, "sessions").unionByName(ranked(with_records, "samples"))


FILE_DDL = (
    "source_path string, athlete_id bigint, size_bytes bigint, modified_at timestamp, decode_error string, "
    "file_id struct<type:string,manufacturer:string,garmin_product:string,serial_number:bigint,"
    "time_created:timestamp,number:bigint>, "
    "sessions array<struct<message_index:bigint,timestamp:timestamp,start_time:timestamp,sport:string,"
    "sub_sport:string,event:string,event_type:string,trigger:string,total_elapsed_time:double,"
    "total_timer_time:double,total_distance:double,avg_speed:double,max_speed:double,start_position_lat:bigint,"
    "start_position_long:bigint,total_calories:bigint,avg_heart_rate:bigint,max_heart_rate:bigint,"
    "avg_cadence:bigint,max_cadence:bigint,avg_running_cadence:bigint,max_running_cadence:bigint,"
    "total_strides:bigint,total_cycles:bigint,total_ascent:bigint,total_descent:bigint,num_laps:bigint,"
    "first_lap_index:bigint>>, record_count bigint"
)
RECORD_DDL = (
    "source_path string, athlete_id bigint, message_no bigint, timestamp timestamp, heart_rate bigint, cadence bigint, "
    "speed double, distance double, altitude double, power bigint, temperature bigint, position_lat bigint, position_long bigint"
)
_TIMES = ("timestamp", "start_time", "time_created")


def _microseconds(message: dict) -> dict:
    return {k: v * 1_000_000 if k in _TIMES and v is not None else v for k, v in message.items()}


def decode_files(raw: DataFrame) -> DataFrame:
    """Files of (athlete_id, path, modificationTime, length, content) decoded into one row each, shaped as FILE_DDL.

    A file that is empty, cut short, changed or of another format has a
    ``decode_error`` and nothing else of its content.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(raw.sparkSession.createDataFrame([], FILE_DDL).schema)

    def decode(batches):
        import pyarrow as pa

        from paceline.sources.fit_decode import FitError, read_summary

        for batch in batches:
            for path, athlete, modified, length, content in zip(*batch.columns, strict=True):
                row = {"source_path": path.as_py(), "athlete_id": athlete.as_py(), "size_bytes": length.as_py(), "modified_at": modified.as_py(),
                       "record_count": 0}
                try:
                    file_id, sessions, row["record_count"] = read_summary(content.as_py() or b"")
                    row |= {"file_id": _microseconds(file_id), "sessions": [_microseconds(s) for s in sessions]}
                except FitError as error:
                    row["decode_error"] = str(error)
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    return raw.select("path", "athlete_id", "modificationTime", "length", "content").mapInArrow(decode, FILE_DDL)


def decode_records(raw: DataFrame) -> DataFrame:
    """Every record message of the readable activity files in (athlete_id, path, content), shaped as RECORD_DDL.

    message_no counts a file's record messages from 1. Long files come out in pieces of a bounded size.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(raw.sparkSession.createDataFrame([], RECORD_DDL).schema)

    def decode(batches):
        import numpy as np
        import pyarrow as pa

        from paceline.sources.fit_decode import FitError, read_records, read_summary

        for batch in batches:
            for path, athlete, content in zip(*batch.columns, strict=True):
                data = content.as_py() or b""
                try:
                    if read_summary(data)[0]["type"] != "activity":
                        continue
                except FitError:
                    continue
                for first, columns in read_records(data):
                    n = len(columns["timestamp"][0])
                    arrays = {"source_path": pa.repeat(path, n), "athlete_id": pa.repeat(athlete, n), "message_no": pa.array(np.arange(first, first + n))}
                    for name, (values, missing) in columns.items():
                        arrays[name] = pa.array(values * 1_000_000 if name in _TIMES else values, mask=missing)
                    yield pa.RecordBatch.from_arrays([arrays[f.name].cast(f.type) for f in schema], schema=schema)

    return raw.select("path", "athlete_id", "content").mapInArrow(decode, RECORD_DDL)


def decoded_file_rows(files: DataFrame) -> DataFrame:
    """Every decoded file with its status (activity, other or unreadable), number of records and, for activities, session values."""
    status = F.when(F.col("decode_error").isNotNull(), "unreadable").when(F.col("file_id.type") == "activity", "activity").otherwise("other")
    return files.select(
        "athlete_id", "source_path", file_name("source_path").alias("source_file"), activity_id_from_path("source_path").alias("activity_id"),
        status.alias("status"), "record_count", *(F.when(status == "activity", value).alias(name) for name, value in session_columns().items()),
    )


def _plain_path(c: Column) -> Column:
    return F.regexp_replace(c, r"^file:/+", "/")


def cap_files(paths: DataFrame, max_files: int, most_recent: bool = False) -> DataFrame:
    """Each athlete's first (or, with ``most_recent``, last) ``max_files`` listed paths in path order."""
    athlete = F.regexp_extract("path", r"athlete_id=(\d+)", 1)
    order = _plain_path(F.col("path")).desc() if most_recent else _plain_path(F.col("path")).asc()
    w = Window.partitionBy(athlete).orderBy(order)
    return paths.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max_files).drop("_rank")


def read_activity_files(spark, path: str, glob: str = "*.fit", max_files: int = 0, most_recent: bool = False):
    """Decode every activity file under ``path``; returns (files, records) shaped like the landed tables.

    Files are read with the ``binaryFile`` source (each task gets at most
    ``spark.sql.files.maxPartitionBytes`` of files) and decoded on executors.
    Zero-byte files, which the file source skips, are added back from the listing with size 0.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    # The listing includes zero-byte files, which the file source skips; caps apply to the listing.
    listed = spark.createDataFrame([(p,) for p in raw.inputFiles()], "path string")
    if max_files > 0:
        listed = cap_files(listed, max_files, most_recent)
        chosen = listed.select(_plain_path(F.col("path")).alias("_p"))
        raw = raw.join(chosen, _plain_path(F.col("path")) == F.col("_p"), "left_semi")
    src = F.regexp_replace(F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B")), r"^file:(//)?", "")
    with_athlete = lambda df: df.withColumn("path", src).withColumn("athlete_id", F.regexp_extract("path", r"athlete_id=(\d+)", 1).cast("long"))
    raw, listed = with_athlete(raw), with_athlete(listed)
    empty = listed.join(raw.select("path"), "path", "left_anti").select(
        "path", "athlete_id", F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(0).cast("long").alias("length"),
        F.lit(None).cast("binary").alias("content"),
    )
    return decode_files(raw.unionByName(empty)), decode_records(raw)
