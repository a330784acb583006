"""Landed JSON files read back exactly, and JSON-array exports round-trip to their input."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from paceline.sinks.tables import write_json_arrays
from paceline.sources import feed, wellness


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(path, payload):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(payload if isinstance(payload, str) else json.dumps(payload))


def test_sleep_files_read_with_declared_schema_and_lineage(spark):
    root = scratch()
    base = f"{root}/athlete_id=7/wellness"
    # Made-up sleep records for the test.
    write(f"{base}/2024-01-01_2024-01-31_12345678_sleepData.json", [
        {"calendarDate": "2024-01-02", "sleepStartTimestampGMT": "2024-01-01T22:10:00.0", "deepSleepSeconds": 3600,
         "lightSleepSeconds": 14400, "remSleepSeconds": None, "sleepScores": {"overallScore": 80}, "unknownField": 1},
        {"calendarDate": "", "sleepScores": None},
    ])
    write(f"{base}/HydrationLogFile_2024-01-01_2024-01-31.json", [{"calendarDate": "2024-01-02"}])
    landed = wellness.read_wellness_files(spark, root, wellness.SLEEP)
    rows = wellness.ingest_sleep(landed).orderBy("calendarDate").collect()
    assert len(rows) == 2
    night = [r for r in rows if r.calendarDate is not None][0]
    assert night.athlete_id == 7 and night.sleepScores_overallScore == 80 and night.remSleepSeconds is None
    assert night.sleepStartTimestampGMT == dt.datetime(2024, 1, 1, 22, 10)
    assert (night.file_start_date, night.file_end_date) == (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert night.source_file == "2024-01-01_2024-01-31_12345678_sleepData.json"


def test_feed_pages_in_both_shapes_and_detail_files(spark):
    root = scratch()
    run = f"{root}/athlete_id=3/feed/sync-2024-04-14T120000-00000001"
    item = {"id": 500, "name": "Lunch Run ", "type": "Run", "start_date_local": "2024-04-14T12:00:00Z",
            "distance": 5000.0, "moving_time": 1500, "has_heartrate": False, "average_heartrate": 150.0,
            "map": {"id": "m", "summary_polyline": "abc"}}
    write(f"{run}/activities/page-0001.json", {"page": 1, "fetched_at": "2024-04-14T12:00:01Z", "raw_activities": [item, None, {"name": "no id"}]})
    write(f"{run}/activities/page-0002.json", [dict(item, id=501)])
    write(f"{root}/athlete_id=3/feed/activity_details/500.json", {"activity_id": 500, "laps": [{"id": 9, "lap_index": 1, "distance": 1000.0}]})
    pages = feed.read_feed_pages(spark, root)
    acts = feed.feed_page_scan(pages).orderBy("id").collect()
    assert [(a.id, a.name, a.average_heartrate, a.summary_polyline) for a in acts] == [
        (500, "Lunch Run ", None, "abc"), (501, "Lunch Run ", None, "abc")]
    laps = feed.feed_lap_scan(feed.read_feed_details(spark, root)).collect()
    assert [(r.athlete_id, r.workout_id, r.lap_id) for r in laps] == [(3, 500, 9)]


def test_json_array_export_round_trips(spark, sf001):
    from paceline.jobs import wellness as jobs

    sleep = jobs.sleep_records(spark, sf001)
    out = scratch()
    counts = write_json_arrays(sleep, f"{out}/sleep_records", ["calendarDate", "sleepStartTimestampGMT"])
    assert counts.agg(F.sum("record_count")).first()[0] == sleep.count()
    files = spark.read.option("wholetext", True).text(f"{out}/sleep_records")
    assert files.count() == sleep.select("source_path").distinct().count()
    back = spark.read.schema(sleep.schema).option("multiLine", True).json(f"{out}/sleep_records")
    assert back.drop("file_key").exceptAll(sleep).count() == 0
    assert sleep.exceptAll(back.drop("file_key")).count() == 0


def test_strict_read_rejects_a_lone_object(spark):
    import pytest

    root = scratch()
    # A made-up file holding one object instead of an array.
    write(f"{root}/athlete_id=1/ActivityVo2Max_20240101_20240131_1.json", {"calendarDate": "2024-01-02"})
    assert wellness.read_wellness_files(spark, root, wellness.VO2MAX).count() == 1
    with pytest.raises(ValueError):
        wellness.read_wellness_files(spark, root, wellness.VO2MAX, strict=True)
