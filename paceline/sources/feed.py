"""Activity-feed landings: activity pages and per-activity lap details.

A sync run lands ``sync-<time>-<run>/activities/page-NNNN.json`` files holding
``raw_activities`` and ``activity_details/<id>.json`` files holding ``laps``.
The scans below turn landed rows into feed activities (first occurrence of an
id wins) and laps (latest landing of a detail file wins). Both pick their
winner with ``min_by``/``max_by`` aggregates, which Spark combines map-side
before the shuffle, so repeated ids cost no more than one row each per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.columns import detail_file_activity_id, feed_run_folder

FEED_ACTIVITY_COLUMNS = [
    "athlete_id",
    "id",
    "name",
    "start_date_local",
    "type",
    "distance",
    "moving_time",
    "elapsed_time",
    "total_elevation_gain",
    "end_latlng",
    "max_speed",
    "average_speed",
    "average_heartrate",
    "max_heartrate",
    "summary_polyline",
]

LAP_COLUMNS = [
    "athlete_id",
    "workout_id",
    "lap_id",
    "lap_index",
    "split",
    "distance",
    "moving_time",
    "average_speed",
    "max_speed",
    "average_heartrate",
    "max_heartrate",
    "average_cadence",
]

LAP_TABLE_TYPES = {
    "athlete_id": "bigint",
    "workout_id": "bigint",
    "lap_id": "bigint",
    "lap_index": "int",
    "split": "int",
    "distance": "double",
    "moving_time": "bigint",
    "average_speed": "double",
    "max_speed": "double",
    "average_heartrate": "double",
    "max_heartrate": "double",
    "average_cadence": "double",
}


def feed_items(pages: DataFrame) -> DataFrame:
    """One row per non-NULL item with an id: page path, run folder, array position and fields."""
    exploded = pages.select(
        "athlete_id",
        "source_path",
        feed_run_folder("source_path").alias("run"),
        F.posexplode("raw_activities").alias("pos", "a"),
    ).where(F.col("a").isNotNull() & F.col("a.id").isNotNull())
    hr_ok = F.col("a.has_heartrate") == F.lit(True)
    return exploded.select(
        "athlete_id",
        "source_path",
        "run",
        "pos",
        F.col("a.id").alias("id"),
        F.col("a.name").alias("name"),
        F.col("a.start_date_local").alias("start_date_local"),
        F.col("a.type").alias("type"),
        F.col("a.distance").alias("distance"),
        F.col("a.moving_time").alias("moving_time"),
        F.col("a.elapsed_time").alias("elapsed_time"),
        F.col("a.total_elevation_gain").alias("total_elevation_gain"),
        F.col("a.end_latlng").alias("end_latlng"),
        F.col("a.max_speed").alias("max_speed"),
        F.col("a.average_speed").alias("average_speed"),
        F.when(hr_ok, F.col("a.average_heartrate")).alias("average_heartrate"),
        F.when(hr_ok, F.col("a.max_heartrate")).alias("max_heartrate"),
        F.col("a.map.summary_polyline").alias("summary_polyline"),
    )


def first_occurrence(items: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the item that comes first in ``order`` (a partial aggregate, no window)."""
    payload = [c for c in items.columns if c not in keys]
    picked = items.groupBy(*keys).agg(
        F.min_by(F.struct(*payload), F.struct(*order)).alias("_first")
    )
    return picked.select(*keys, "_first.*")


def feed_page_scan(pages: DataFrame) -> DataFrame:
    """Feed activities: one row per athlete and id, the first occurrence by page path then position."""
    firsts = first_occurrence(feed_items(pages), ["athlete_id", "id"], ["source_path", "pos"])
    return firsts.select(*FEED_ACTIVITY_COLUMNS)


def latest_detail_landings(details: DataFrame) -> DataFrame:
    """Per detail file path, the landing with the greatest ``fetched_at`` instant."""
    fetched = F.col("fetched_at").try_cast("timestamp")
    return (
        details.select(
            "athlete_id",
            "source_path",
            detail_file_activity_id("source_path").alias("workout_id"),
            fetched.alias("fetched_ts"),
            "laps",
        )
        .groupBy("athlete_id", "source_path", "workout_id")
        .agg(F.max_by(F.struct("fetched_ts", "laps"), F.struct("fetched_ts")).alias("_latest"))
        .select("athlete_id", "source_path", "workout_id", "_latest.fetched_ts", "_latest.laps")
    )


def laps_of_landings(landings: DataFrame) -> DataFrame:
    """One lap row per element of each landing's ``laps``; NULL or empty lists give none."""
    laps = landings.select("athlete_id", "workout_id", F.explode("laps").alias("l")).where(F.col("l").isNotNull())
    return laps.select(
        "athlete_id",
        "workout_id",
        F.col("l.id").alias("lap_id"),
        F.col("l.lap_index").cast("int").alias("lap_index"),
        F.col("l.split").cast("int").alias("split"),
        F.col("l.distance").alias("distance"),
        F.col("l.moving_time").alias("moving_time"),
        F.col("l.average_speed").alias("average_speed"),
        F.col("l.max_speed").alias("max_speed"),
        F.col("l.average_heartrate").alias("average_heartrate"),
        F.col("l.max_heartrate").alias("max_heartrate"),
        F.col("l.average_cadence").alias("average_cadence"),
    )


def feed_lap_scan(details: DataFrame) -> DataFrame:
    """Laps of the latest landing of every detail file, keyed to the activity named by the file."""
    return laps_of_landings(latest_detail_landings(details))


# One feed activity as landed in a page.
PAGE_ITEM_DDL = (
    "struct<id:bigint,name:string,type:string,sport_type:string,start_date:string,start_date_local:string,"
    "timezone:string,distance:double,moving_time:bigint,elapsed_time:bigint,total_elevation_gain:double,"
    "end_latlng:array<double>,max_speed:double,average_speed:double,has_heartrate:boolean,"
    "average_heartrate:double,max_heartrate:double,kudos_count:bigint,map:struct<id:string,summary_polyline:string>>"
)
PAGE_DOC_DDL = (
    f"struct<page:int,fetched_at:string,params:struct<after:bigint,per_page:int,page:int>,raw_activities:array<{PAGE_ITEM_DDL}>>"
)
_LAP_DDL = (
    "struct<id:bigint,lap_index:int,split:int,distance:double,moving_time:bigint,elapsed_time:bigint,"
    "average_speed:double,max_speed:double,average_heartrate:double,max_heartrate:double,"
    "average_cadence:double,start_date_local:string>"
)
DETAIL_DOC_DDL = f"struct<activity_id:bigint,fetched_at:string,laps:array<{_LAP_DDL}>>"


def _landed_text(spark, path: str, glob: str):
    """Whole landed files as text with their decoded path and the athlete named by the path."""
    raw = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .text(path)
    )
    src = F.regexp_replace(F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")), r"^file:(//)?", "")
    return raw.select(
        F.regexp_extract(src, r"athlete_id=(\d+)", 1).cast("long").alias("athlete_id"),
        src.alias("source_path"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.ltrim(F.col("value")).alias("value"),
    )


def read_feed_pages(spark, path: str) -> DataFrame:
    """Landed ``page-*.json`` files as feed page rows.

    A page is an object holding ``raw_activities`` (and optionally
    ``fetched_at``, ``page``, ``params``) or a bare array of activities; a
    payload of any other shape gives a NULL activity list.
    """
    text = _landed_text(spark, path, "page-*.json")
    is_array = F.col("value").startswith("[")
    doc = F.from_json(F.col("value"), PAGE_DOC_DDL)
    items = F.when(is_array, F.from_json(F.col("value"), f"array<{PAGE_ITEM_DDL}>")).otherwise(doc["raw_activities"])
    return text.select(
        "source_path",
        "athlete_id",
        F.when(~is_array, doc["page"]).alias("page"),
        F.when(~is_array, doc["fetched_at"]).alias("fetched_at"),
        F.when(~is_array, doc["params"]).alias("params"),
        items.alias("raw_activities"),
    )


def read_feed_details(spark, path: str) -> DataFrame:
    """Landed ``activity_details/<id>.json`` files as detail rows; the landing time defaults to the file's."""
    text = _landed_text(spark, path, "*.json").where(F.col("source_path").contains("/activity_details/"))
    doc = F.from_json(F.col("value"), DETAIL_DOC_DDL)
    landed_at = F.date_format(F.col("_modified"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return text.select(
        "source_path",
        "athlete_id",
        doc["activity_id"].alias("activity_id"),
        F.coalesce(doc["fetched_at"], landed_at).alias("fetched_at"),
        doc["laps"].alias("laps"),
    )
