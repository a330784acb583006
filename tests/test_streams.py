"""Feed runs and lap details that land in turn and share one warehouse."""

import functools

import pytest
from pyspark.sql import functions as F

from paceline.operators import sync
from paceline.sources import feed
from paceline.sources.landed import read_landed
from paceline.streaming import feeds
from tests.test_sync import PAGE_SCHEMA, item, pages


def without_heart_rate(values):
    return (*values[:11], False, None, None, None)


def test_only_refreshed_runs_lose_their_laps(spark, sf001, tmp_path):
    base = str(tmp_path)
    page_schema = spark.createDataFrame([], PAGE_SCHEMA).schema

    def land_run(name, items):
        pages(spark, [(name, items)]).coalesce(1).write.parquet(f"{base}/pages/{name}")
        return feeds.stream_feed_runs(spark, f"{base}/pages/*", page_schema, f"{base}/warehouse", f"{base}/feed", recent_days=30)

    early, late = without_heart_rate(item(1, "2024-01-05T07:00:00Z")), without_heart_rate(item(2, "2024-04-05T07:00:00Z"))
    stored = land_run("sync-2024-04-10T120000-00000001", [early, late])

    # Made-up detail files of both runs: a landed one with its path and athlete changed.
    details = read_landed(spark, sf001, "feed_details")
    landed = details.where("size(laps) > 0").first().asDict()
    for i in (1, 2):
        row = landed | {"athlete_id": 1, "source_path": f"/landing/athlete_id=1/feed/activity_details/{i}.json"}
        spark.createDataFrame([tuple(row[c] for c in details.columns)], details.schema).coalesce(1).write.parquet(f"{base}/details/{i}")
    laps = feeds.stream_lap_details(spark, f"{base}/details/*", details.schema, stored, f"{base}/warehouse", f"{base}/laps",
                                    max_files_per_trigger=1)
    assert {r.workout_id for r in laps.select("workout_id").collect()} == {1, 2}

    # The feed stream's next batch has a smaller number than the lap stream's last one, and still counts.
    new = item(3, "2024-04-11T07:00:00Z")
    stored = land_run("sync-2024-04-12T120000-00000002", [late, new])
    assert {r.id for r in stored.collect()} == {1, 2, 3}
    left = feeds.Warehouse(spark, f"{base}/warehouse").read(feeds.LAPS)
    assert {r.workout_id for r in left.select("workout_id").collect()} == {1}


@pytest.mark.parametrize("recent_days", [None, 30])
def test_any_split_of_pages_over_batches_gives_the_batch_result(spark, tmp_path, recent_days):
    """Made-up runs of two pages each, whose pages land one by one, an earlier run's last page after the next run's first."""
    schema = spark.createDataFrame([], PAGE_SCHEMA).schema
    runs = [("sync-2024-04-10T120000-00000001", [item(1, "2024-04-05T07:00:00Z")], [item(2, "2024-01-05T07:00:00Z"), item(1, "2024-04-05T07:00:00Z", name="again")]),
            ("sync-2024-04-20T120000-00000002", [item(3, "2024-04-19T07:00:00Z")], [item(4, "2024-02-01T07:00:00Z"), item(5, "2024-04-12T07:00:00Z")])]
    paged = [pages(spark, [(name, items)]).withColumn("source_path", F.regexp_replace("source_path", r"page-\d+", f"page-000{k}"))
             for name, *both in runs for k, items in enumerate(both, 1)]
    for i, place in enumerate((1, 2, 0, 3)):
        paged[place].coalesce(1).write.parquet(f"{tmp_path}/pages/{i}")
        stored = feeds.stream_feed_runs(spark, f"{tmp_path}/pages/*", schema, f"{tmp_path}/warehouse", f"{tmp_path}/feed", recent_days=recent_days)
    items = feed.feed_items(functools.reduce(lambda a, b: a.unionByName(b), paged))
    expected = sync.apply_runs_in_order(None, items) if recent_days is None else sync.recent_items(items, recent_days)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.select(*stored.columns).collect()))
    assert {r.id for r in stored.collect()} == {1, 2, 3, 5} and "again" not in {r.name for r in stored.collect()}


def test_details_count_once_their_activity_is_stored(spark, sf001, tmp_path):
    details = read_landed(spark, sf001, "feed_details")
    landed = details.where("size(laps) > 0").first().asDict() | {"athlete_id": 1, "source_path": "/landing/athlete_id=1/feed/activity_details/7.json"}
    spark.createDataFrame([tuple(landed[c] for c in details.columns)], details.schema).write.parquet(f"{tmp_path}/details/0")
    activities = pages(spark, [("sync-2024-04-10T120000-00000001", [item(7, "2024-04-05T07:00:00Z")])])
    stored = feed.feed_page_scan(activities)
    run = lambda rows: feeds.stream_lap_details(spark, f"{tmp_path}/details/*", details.schema, rows, f"{tmp_path}/warehouse", f"{tmp_path}/laps")
    assert run(stored.limit(0)).isEmpty()
    # No other file lands, and the stored activity still gets its laps, once.
    assert run(stored).count() == run(stored).count() == len(landed["laps"])
