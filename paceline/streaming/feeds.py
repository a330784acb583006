"""Structured Streaming jobs over landed feed pages, detail files and decoded activity files.

Every stream reads a folder of landed Parquet files with a declared schema,
bounds each micro-batch with ``maxFilesPerTrigger``, and applies the batch
merge of :mod:`paceline.operators.sync` in ``foreachBatch``. State lives in
tables, not in a shared watermark: the overlap cutoff is per athlete, so one
athlete's fresh data must never make another athlete's backfill late. A sync run may
land over several batches, so the feed stream logs what has landed, and a batch
applies its runs again from their first page on. Batches of the new-activity
sync append their rows to folders of their own; elsewhere a batch publishes new
table versions with one manifest entry that names the stream and its batch, and a
batch replayed after a restart is found there and skipped. Either way no batch is
applied twice and none is lost, and the result does not depend on how files
fall into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paceline.operators import sync
from paceline.session import path_exists
from paceline.sinks.warehouse import Warehouse
from paceline.sources import activity_files, feed

STORE = "strava_activities"
LAPS = "strava_laps"
LEDGER = "strava_lap_fetch_status"
PARKED_DETAILS = "parked_details"


def _already_applied(wh: Warehouse, stream: str, batch_id: int) -> bool:
    """Whether the stream, named by its checkpoint, has published this batch."""
    last = wh.last_batch(stream)
    return last is not None and last >= batch_id


def _run_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, handler,
                max_files_per_trigger: int | None) -> None:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_feed_runs(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    warehouse_root: str,
    checkpoint: str,
    recent_days: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply landed sync runs to the stored feed table as they arrive; returns the final store.

    Without ``recent_days`` each run appends unseen activities newer than the
    athlete's overlap cutoff; with it, recent activities of each run replace
    stored ones (recent mode) and their laps and ledger rows are removed so
    the runs are fetched again. Pages may land in any order and in any number of
    batches: those of one athlete's run, or of an earlier run, have that run and
    the later ones applied again.
    """
    wh = Warehouse(spark, warehouse_root)
    appended, landed = f"{warehouse_root}/{STORE}_appended", f"{warehouse_root}/{STORE}_landed"

    def stored_rows(before: int) -> DataFrame:
        """Rows appended by earlier batches, but for runs that a later one of them applied again."""
        rows = spark.read.parquet(appended).where(F.col("batch") < before)
        starts = spark.read.parquet(landed).where(F.col("batch") < before).groupBy("athlete_id", "batch").agg(F.min("run").alias("_from"))
        later = Window.partitionBy("athlete_id").orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
        starts = starts.withColumn("_again", F.min("_from").over(later)).drop("_from")
        return rows.join(starts, ["athlete_id", "batch"]).where(F.col("_again").isNull() | (F.col("run") < F.col("_again"))).drop("batch", "_again")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if recent_days is not None and _already_applied(wh, checkpoint, batch_id):
            return
        part = f"batch={batch_id:09d}"  # written anew when the batch is replayed
        feed.feed_items(batch).write.mode("overwrite").parquet(f"{landed}/{part}")
        items = spark.read.parquet(f"{landed}/{part}")
        log = spark.read.parquet(landed).where(F.col("batch") <= batch_id).drop("batch")
        if recent_days is None:
            starts = items.groupBy("athlete_id").agg(F.min("run").alias("_from"))
            store = None
            if path_exists(spark, appended):
                store = stored_rows(batch_id).join(starts, "athlete_id").where("run < _from")
            again = log.join(starts, "athlete_id").where("run >= _from").drop("_from")
            added = sync.apply_runs_in_order(store, again, only_new=True)
            added.write.mode("overwrite").parquet(f"{appended}/{part}")
            return
        updated = sync.recent_items(log.join(items.select("athlete_id").distinct(), "athlete_id", "left_semi"), recent_days)
        tables = {STORE: updated}
        if wh.has(STORE):
            kept = wh.read(STORE).join(items.select("athlete_id").distinct(), "athlete_id", "left_anti")
            tables[STORE] = kept.select(*feed.FEED_ACTIVITY_COLUMNS).unionByName(updated)
            first_runs = log.groupBy("athlete_id").agg(F.min("run").alias("first_run"))
            refreshed = sync.recent_items(items, recent_days, first_runs).select("athlete_id", F.col("id").alias("workout_id"))
            for name in (LAPS, LEDGER):
                if wh.has(name):
                    tables[name] = wh.read(name).join(refreshed, ["athlete_id", "workout_id"], "left_anti")
        wh.publish(tables, batch=(checkpoint, batch_id))

    _run_stream(spark, source, schema, checkpoint, apply_batch, max_files_per_trigger)
    if recent_days is not None:
        return wh.read(STORE)
    if not path_exists(spark, appended):
        return spark.createDataFrame([], schema_of_feed_table())
    return stored_rows(1 << 62).select(*feed.FEED_ACTIVITY_COLUMNS)


def schema_of_feed_table() -> str:
    return (
        "athlete_id bigint, id bigint, name string, start_date_local string, type string, distance double, "
        "moving_time bigint, elapsed_time bigint, total_elevation_gain double, end_latlng array<double>, "
        "max_speed double, average_speed double, average_heartrate double, max_heartrate double, summary_polyline string"
    )


def stream_lap_details(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    stored: DataFrame,
    warehouse_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 80,
) -> DataFrame:
    """Ingest landed detail files batch by batch; returns the final lap table.

    A detail file counts once its activity is a stored run; until then it is
    parked, and retried with later batches and at the end of every call, also one
    to which no new file has landed. A run's laps are replaced when a
    newer landing of its detail file arrives, and the ledger records every
    processed run (with zero laps when the landing has none).
    """
    wh = Warehouse(spark, warehouse_root)
    runs = stored.where(sync.is_run()).select("athlete_id", F.col("id").alias("workout_id"))
    detail_cols = [f.name for f in schema.fields]

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not _already_applied(wh, checkpoint, batch_id):
            apply_details(batch.select(*detail_cols), (checkpoint, batch_id))

    def apply_details(candidates: DataFrame, batch: tuple[str, int] | None) -> None:
        if wh.has(PARKED_DETAILS):
            candidates = candidates.unionByName(wh.read(PARKED_DETAILS).select(*detail_cols))
        keyed = candidates.withColumn("workout_id", feed.detail_file_activity_id("source_path"))
        matched = keyed.join(runs, ["athlete_id", "workout_id"], "left_semi").drop("workout_id")
        parked = keyed.join(runs, ["athlete_id", "workout_id"], "left_anti").drop("workout_id")
        latest = feed.latest_detail_landings(matched)
        if wh.has(LEDGER):
            old_ledger = wh.read(LEDGER)
            newer = latest.join(
                old_ledger.select("athlete_id", "workout_id", F.col("fetched_at").alias("_old")),
                ["athlete_id", "workout_id"],
                "left",
            ).where(F.col("_old").isNull() | (F.col("fetched_ts") > F.col("_old"))).drop("_old")
        else:
            old_ledger = None
            newer = latest
        new_ledger = newer.select(
            "athlete_id",
            "workout_id",
            F.col("fetched_ts").alias("fetched_at"),
            F.coalesce(F.size(F.filter("laps", lambda x: x.isNotNull())), F.lit(0)).cast("int").alias("lap_count"),
        )
        new_laps = feed.laps_of_landings(newer).select(*feed.LAP_COLUMNS)
        replaced = newer.select("athlete_id", "workout_id")
        if wh.has(LAPS):
            laps = wh.read(LAPS).join(replaced, ["athlete_id", "workout_id"], "left_anti").unionByName(new_laps)
        else:
            laps = new_laps
        ledger = new_ledger if old_ledger is None else old_ledger.join(
            replaced, ["athlete_id", "workout_id"], "left_anti"
        ).unionByName(new_ledger)
        wh.publish({LAPS: laps, LEDGER: ledger, PARKED_DETAILS: parked}, batch=batch)

    _run_stream(spark, source, schema, checkpoint, apply_batch, max_files_per_trigger)
    if wh.has(PARKED_DETAILS):
        waiting = wh.read(PARKED_DETAILS).select("athlete_id", feed.detail_file_activity_id("source_path").alias("workout_id"))
        if not waiting.join(runs, ["athlete_id", "workout_id"], "left_semi").isEmpty():
            apply_details(spark.createDataFrame([], schema), None)
    if not wh.has(LAPS):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in feed.LAP_TABLE_TYPES.items()))
    return wh.read(LAPS)


SESSIONS = "activity_sessions"
SAMPLES = "activity_records"
QUARANTINE = "quarantine"
FILE_STATUS = "activity_file_status"
PARKED_RECORDS = "parked_records"


def stream_activity_files(
    spark: SparkSession,
    files_source: str,
    files_schema: T.StructType,
    records_source: str,
    records_schema: T.StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest newly landed activity files continuously; returns the session table.

    The file stream appends session and quarantine rows per batch and records
    every file's readability; the record stream appends samples of readable
    activity files and parks records whose file has not been seen yet. Each
    batch writes its own folder (overwritten if the batch is replayed), so a
    file's rows are written once even across restarts.
    """

    def files_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id:09d}"
        activity_files.ingest_sessions(batch).write.mode("overwrite").parquet(f"{out}/{SESSIONS}/{part}")
        activity_files.quarantine_bad_files(batch).write.mode("overwrite").parquet(f"{out}/{QUARANTINE}/{part}")
        batch.select(
            "athlete_id", "source_path", activity_files.readable_activity_file().alias("readable")
        ).write.mode("overwrite").parquet(f"{out}/{FILE_STATUS}/{part}")

    _run_stream(spark, files_source, files_schema, f"{checkpoint}/files", files_batch, max_files_per_trigger)

    wh = Warehouse(spark, f"{out}/_records_state")
    record_cols = [f.name for f in records_schema.fields]

    def records_batch(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(wh, checkpoint, batch_id):
            return
        candidates = batch.select(*record_cols)
        if wh.has(PARKED_RECORDS):
            candidates = candidates.unionByName(wh.read(PARKED_RECORDS).select(*record_cols))
        status = spark.read.parquet(f"{out}/{FILE_STATUS}")
        known = candidates.join(status, ["athlete_id", "source_path"], "left")
        readable_files = status.where("readable").drop("readable")
        samples = activity_files.ingest_samples(known.where(F.col("readable")).drop("readable"), _as_files(readable_files))
        samples.write.mode("overwrite").parquet(f"{out}/{SAMPLES}/batch={batch_id:09d}")
        parked = known.where(F.col("readable").isNull()).drop("readable")
        wh.publish({PARKED_RECORDS: parked}, batch=(checkpoint, batch_id))

    _run_stream(spark, records_source, records_schema, f"{checkpoint}/records", records_batch, max_files_per_trigger)
    return spark.read.parquet(f"{out}/{SESSIONS}")


def _as_files(readable: DataFrame) -> DataFrame:
    """Readable file paths shaped like decoded file rows, for the sample semi join."""
    return readable.select(
        "athlete_id",
        "source_path",
        F.lit(1).cast("long").alias("size_bytes"),
        F.lit(None).cast("string").alias("decode_error"),
        F.struct(F.lit("activity").alias("type")).alias("file_id"),
    )
