"""Activity jobs: sessions, samples, unified activities and their analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators import best_efforts as efforts
from paceline.operators import activity_stats, pages, paging, training, unify
from paceline.operators.ranking import row_numbers
from paceline.sources import activity_files, feed
from paceline.functions.columns import activity_id_from_path, instant_to_wall_clock, semicircles_to_degrees
from paceline.session import cut_lineage, new_work_dir
from paceline.sinks.tables import append_aligned
from paceline.sinks.warehouse import Warehouse
from paceline.sources.landed import if_landed, read_landed

DEFAULT_AS_OF = "2024-12-31"

# Declared schema of the sample table; loads are aligned to it by column name.
SAMPLE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("activity_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("heart_rate", T.LongType()),
        T.StructField("cadence", T.LongType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("power", T.LongType()),
        T.StructField("temperature", T.LongType()),
        T.StructField("position_lat", T.DoubleType()),
        T.StructField("position_long", T.DoubleType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def session_rows(spark: SparkSession, root: str) -> DataFrame:
    """One session row per readable activity file, session messages merged."""
    return activity_files.ingest_sessions(read_landed(spark, root, "fit_files"))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per-second samples of readable activity files."""
    return activity_files.ingest_samples(read_landed(spark, root, "fit_records"), read_landed(spark, root, "fit_files"))


def ingest_activity_files(spark: SparkSession, root: str, out: str | None = None) -> Warehouse:
    """Read the decoded activity files once; publish sessions and the quarantine together."""
    files = cut_lineage(read_landed(spark, root, "fit_files"))
    wh = Warehouse(spark, out or new_work_dir(spark, "activity-files"))
    wh.publish(
        {
            "activity_sessions": activity_files.ingest_sessions(files),
            "quarantine": activity_files.quarantine_bad_files(files),
        }
    )
    return wh


def ingest_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the session table (and the quarantine, from the same read); returns the sessions."""
    return ingest_activity_files(spark, root, out).read("activity_sessions")


def quarantine_bad_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the quarantine (and the session table, from the same read); returns the quarantine."""
    return ingest_activity_files(spark, root, out).read("quarantine")


def ingest_samples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append samples, aligned by name to the declared sample schema, partitioned by UTC year and month.

    Each load stamps its rows with a load id, so the rows appended by this load
    can be read back (files of other loads are skipped by their Parquet
    statistics) even when the table holds earlier loads.
    """
    out = out or new_work_dir(spark, "activity-records")
    samples = sample_rows(spark, root)
    utc = instant_to_wall_clock("timestamp", "UTC")
    dated = samples.withColumns({"year": F.year(utc).cast("int"), "month": F.month(utc).cast("int")})
    load_id = new_work_dir(spark, "load").rsplit("-", 1)[-1]
    tagged = dated.withColumn("load_id", F.lit(load_id))
    append_aligned(tagged, out, SAMPLE_TABLE_SCHEMA, ["year", "month"])
    stored = spark.read.parquet(out).where(F.col("load_id") == load_id)
    return stored.select(*activity_files.SAMPLE_COLUMNS)


def decode_activity_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the landed binary files; publish their sessions and a quarantine of unreadable ones; returns a row per file."""
    files = cut_lineage(activity_files.decode_files(read_landed(spark, root, "activity_file_bytes")))
    wh = Warehouse(spark, out or new_work_dir(spark, "decoded-files"))
    wh.publish(
        {
            "decoded_files": activity_files.decoded_file_rows(files),
            "activity_sessions": activity_files.ingest_sessions(files),
            "quarantine": activity_files.quarantine_bad_files(files),
        }
    )
    return wh.read("decoded_files")


def decode_activity_samples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode all samples of the landed binary files into ``out``, partitioned by UTC year and month; returns them.

    Equal files under several names are decoded each. A month's samples are gathered
    into files of a good size before the write.
    """
    out = out or new_work_dir(spark, "decoded-samples")
    records = activity_files.decode_records(read_landed(spark, root, "activity_file_bytes"))
    samples = records.select(
        "athlete_id", "source_path", activity_id_from_path("source_path").alias("activity_id"), "message_no", "timestamp", "heart_rate",
        "cadence", "speed", "distance", "altitude", "power", "temperature",
        *(semicircles_to_degrees(c).alias(c) for c in ("position_lat", "position_long")),
    )
    utc = instant_to_wall_clock("timestamp", "UTC")
    dated = samples.withColumns({"year": F.year(utc), "month": F.month(utc)})
    dated.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(out)
    return spark.read.parquet(out).select(*samples.columns)


def best_efforts(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's fastest running time over standard distances, anywhere within an activity."""
    files = read_landed(spark, root, "fit_files").where(activity_files.readable_activity_file())
    running = files.where(F.lower(activity_files.session_columns()["sport"]) == "running").select("athlete_id", "source_path")
    return efforts.best_efforts(read_landed(spark, root, "fit_records"), running)


def first_n_activities(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each athlete's first ``n`` qualifying activity files in path order, per build kind."""
    return activity_files.first_n_activity_files(read_landed(spark, root, "fit_files"), read_landed(spark, root, "fit_records"), n)


def feed_page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Feed activities parsed from landed pages, first occurrence of each id."""
    return feed.feed_page_scan(read_landed(spark, root, "feed_pages"))


def feed_lap_scan(spark: SparkSession, root: str) -> DataFrame:
    """Laps from the latest landing of each activity detail file."""
    return feed.feed_lap_scan(read_landed(spark, root, "feed_details"))


def activity_sources(spark: SparkSession, root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Sessions of activity files and feed activities; one of them may be absent (None), both absent is an error."""
    feed_rows = if_landed(lambda: feed_page_scan(spark, root))
    if feed_rows is None:
        return session_rows(spark, root), None
    return if_landed(lambda: session_rows(spark, root)), feed_rows


def unified_activities(spark: SparkSession, root: str, canonical_sports: bool = False, tz: str = "UTC") -> DataFrame:
    """Unified activities computed from the landed activity files and feed pages."""
    return unify.build_unified_activities(*activity_sources(spark, root), canonical_sports=canonical_sports, tz=tz)


def build_unified_activities(
    spark: SparkSession, root: str, out: str | None = None, canonical_sports: bool = False, tz: str = "UTC"
) -> DataFrame:
    """Build the unified activity table and store it; returns the stored table.

    Winners are chosen over both whole sources before any filter, then the
    table is published as a new version in the warehouse at ``out`` (a fresh
    folder under the session's checkpoint folder by default), so every reader
    sees the same de-duplicated rows.
    """
    wh = Warehouse(spark, out or new_work_dir(spark, "unified-activities"))
    wh.publish({"unified_activities": unified_activities(spark, root, canonical_sports=canonical_sports, tz=tz)})
    return wh.read("unified_activities")


def source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Unified activities per athlete and source, with the athlete's total."""
    return unify.source_breakdown(unified_activities(spark, root))


def dedupe_dropped_rows(spark: SparkSession, root: str, canonical_sports: bool = True) -> DataFrame:
    """Every activity the de-duplication dropped, with the activity kept in its place."""
    return unify.dedupe_dropped_rows(*activity_sources(spark, root), canonical_sports)


def sport_summary(spark: SparkSession, root: str) -> DataFrame:
    """Device sessions summarised per athlete and sport."""
    return activity_stats.sport_summary(session_rows(spark, root))


def feed_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Feed activities totalled per local calendar month."""
    return activity_stats.feed_monthly(feed_page_scan(spark, root))


def downsample_samples(spark: SparkSession, root: str, target: int = 500) -> DataFrame:
    """Samples thinned to about ``target`` per activity for charts, with channel flags."""
    return activity_stats.downsample_samples(sample_rows(spark, root), target)


def activity_display_fields(spark: SparkSession, root: str) -> DataFrame:
    """Display units and labels for every unified activity."""
    return activity_stats.activity_display_fields(unified_activities(spark, root))


def activity_calendar(spark: SparkSession, root: str, year: int = 2024, sport: str | None = None) -> DataFrame:
    """Activities per active day of a year, with the day's sports."""
    return activity_stats.activity_calendar(unified_activities(spark, root), year, sport)


def calendar_years(spark: SparkSession, root: str) -> DataFrame:
    """Years with activities, newest first."""
    return activity_stats.calendar_years(unified_activities(spark, root))


def calendar_sports(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sports of each athlete's activities."""
    return activity_stats.calendar_sports(unified_activities(spark, root))


def calendar_grid(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Full-year heat-map grid of whole Sunday-first weeks per athlete."""
    return activity_stats.calendar_grid(shared_unified(spark, root), year)


def activities_on_date(spark: SparkSession, root: str, day: str = "2024-06-01") -> DataFrame:
    """Unified activities of one day in start order."""
    return activity_stats.activities_on_date(unified_activities(spark, root), day)


def page_sessions(spark: SparkSession, root: str, **params) -> DataFrame:
    """A page of device sessions per athlete with filters and a chosen sort."""
    return pages.page_sessions(session_rows(spark, root), **params)


def page_feed(spark: SparkSession, root: str, **params) -> DataFrame:
    """A page of feed activities per athlete, newest local start first."""
    return pages.page_feed(feed_page_scan(spark, root), **params)


def page_unified(spark: SparkSession, root: str, **params) -> DataFrame:
    """A page of unified activities per athlete with filters and a chosen sort."""
    return pages.page_unified(unified_activities(spark, root), **params)


def session_by_id(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """Sessions for a table of requested (athlete_id, activity_id); by default ids ending in '3'."""
    sessions = session_rows(spark, root)
    if requests is None:
        requests = sessions.where(F.col("activity_id").endswith("3")).select("athlete_id", "activity_id")
    found = paging.select_requested(sessions, requests, ["athlete_id", "activity_id"])
    return found.select("athlete_id", *pages.SESSION_PAGE_COLUMNS)


def samples_for_activity(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """All samples of requested activities in time order; by default ids ending in '7'."""
    samples = sample_rows(spark, root)
    if requests is None:
        sessions = session_rows(spark, root)
        requests = sessions.where(F.col("activity_id").endswith("7")).select("athlete_id", "activity_id")
    found = paging.select_requested(samples, requests, ["athlete_id", "activity_id"])
    order = [F.col("timestamp").asc_nulls_last()] + paging.tie_breakers(found, ["timestamp", "athlete_id", "activity_id"])
    out = row_numbers(found, ["athlete_id", "activity_id"], F.floor(F.unix_seconds("timestamp") / 3600), order, "seq")
    return out.select(
        "athlete_id",
        "activity_id",
        F.col("seq").cast("long"),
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
    )


def laps_for_activity(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """Laps of requested feed activities in lap order; by default workout ids ending in '1'."""
    laps = feed_lap_scan(spark, root)
    if requests is None:
        requests = laps.where(F.col("workout_id").cast("string").endswith("1")).select("workout_id")
    found = paging.select_requested(laps, requests, ["workout_id"])
    order = [F.col("lap_index").asc_nulls_last(), F.col("lap_id").asc_nulls_last()] + paging.tie_breakers(
        found, ["lap_index", "lap_id", "workout_id"]
    )
    out = paging.ordered_within(found, ["workout_id"], order)
    return out.select(
        "athlete_id", "workout_id", F.col("seq").cast("int"), *[c for c in feed.LAP_COLUMNS if c not in ("athlete_id", "workout_id")]
    )


def _anchored(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return training.anchor(unified_activities(spark, root), as_of)


def shared_unified(spark: SparkSession, root: str, canonical_sports: bool = False) -> DataFrame:
    """Unified activities materialised once, for jobs that read them several times."""
    return cut_lineage(unified_activities(spark, root, canonical_sports=canonical_sports))


def weekly_volume(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent weekly sessions, miles and hours for each athlete's latest active weeks."""
    return training.weekly_volume(_anchored(spark, root, as_of)).drop("as_of")


def sport_mix(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent sessions per canonical discipline, top five."""
    return training.sport_mix(_anchored(spark, root, as_of)).drop("as_of")


def weekly_top_sports(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent weekly volume for each athlete's three most frequent disciplines."""
    anchored = training.anchor(shared_unified(spark, root), as_of)
    return training.weekly_top_sports(anchored).drop("as_of")


def training_consistency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How consistently each athlete trained over the last twelve weeks."""
    anchored = training.anchor(shared_unified(spark, root), as_of)
    return training.training_consistency(anchored).drop("as_of")


def recent_workouts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each athlete's six most recent workouts in plan-ready units."""
    return training.recent_workouts(_anchored(spark, root, as_of)).drop("as_of")


def history_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One training-history document per athlete."""
    anchored = training.anchor(shared_unified(spark, root), as_of)
    return training.history_summary(anchored).drop("as_of")


def athlete_weekly_training(spark: SparkSession, root: str) -> DataFrame:
    """Weekly training of every athlete, a workout recorded by both sources counted once."""
    return training.athlete_weekly_training(unified_activities(spark, root, canonical_sports=True))


def consistency_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Training consistency replayed at every Monday of each athlete's history."""
    return training.consistency_backtest(unified_activities(spark, root))
