"""Feed sync scenarios on hand-made pages, and the in-order replay against a sequential brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from paceline.operators import sync
from paceline.sources import feed

PAGE_SCHEMA = (
    "athlete_id bigint, source_path string, raw_activities array<struct<id:bigint,name:string,type:string,"
    "start_date_local:string,distance:double,moving_time:bigint,elapsed_time:bigint,total_elevation_gain:double,"
    "end_latlng:array<double>,max_speed:double,average_speed:double,has_heartrate:boolean,average_heartrate:double,"
    "max_heartrate:double,map:struct<id:string,summary_polyline:string>>>"
)


def item(i, start, kind="Run", name=None, distance=8000.0):
    return (i, name or f"act {i}", kind, start, distance, 1800, 1900, 10.0, None, 4.0, 3.5, True, 150.0, 170.0, None)


def pages(spark, runs, athlete=1):
    rows = []
    for run, items in runs:
        rows.append((athlete, f"/landing/athlete_id={athlete}/feed/{run}/activities/page-0001.json", items))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_overlap_cutoff_and_pending_runs(spark):
    stored = feed.feed_page_scan(pages(spark, [("sync-2024-04-02T120000-00000001", [
        item(100, "2024-04-01T07:00:00Z"), item(200, "2024-04-02T06:30:00Z"), item(300, "2024-04-02T08:00:00Z", "Ride")])]))
    cut = sync.sync_cutoff(stored).first()
    assert cut.latest_start == dt.datetime(2024, 4, 2, 8, 0)
    assert cut.cutoff_epoch_s == int(dt.datetime(2024, 3, 3, 8, 0, tzinfo=dt.timezone.utc).timestamp())
    incoming = feed.feed_page_scan(pages(spark, [("sync-2024-04-03T120000-00000002", [
        item(400, "2024-04-03T07:00:00Z"), item(500, "2024-03-03T08:00:00Z"), item(600, "2024-03-03T08:00:01Z")])]))
    merged = sync.merge_new_activities(stored, incoming)
    assert sorted(r.id for r in merged.collect()) == [100, 200, 300, 400, 600]
    details = spark.createDataFrame(
        [(1, "/landing/athlete_id=1/feed/activity_details/200.json", 200, "2024-04-02T13:00:00Z", None)],
        "athlete_id bigint, source_path string, activity_id bigint, fetched_at string, "
        "laps array<struct<id:bigint,lap_index:int,split:int,distance:double,moving_time:bigint,elapsed_time:bigint,"
        "average_speed:double,max_speed:double,average_heartrate:double,max_heartrate:double,average_cadence:double,"
        "start_date_local:string>>",
    )
    pending = sync.pending_lap_runs(merged, details).orderBy("rank").collect()
    assert [r.id for r in pending] == [400, 100, 600]
    ledger = sync.lap_ledger(merged, details).collect()
    assert [(r.workout_id, r.lap_count) for r in ledger] == [(200, 0)]


def test_an_empty_last_run_leaves_earlier_runs_stored(spark):
    landed = pages(spark, [
        ("sync-2024-04-10T120000-00000001", [item(200, "2024-04-10T07:00:00Z")]),
        ("sync-2024-04-12T120000-00000002", [item(150, "2024-01-05T07:00:00Z")]),
        ("sync-2024-04-14T120000-00000003", []),
    ])
    earlier, newest = sync.split_last_run(landed)
    assert newest.count() == 0
    merged = sync.merge_new_activities(sync.scan_items(earlier), sync.scan_items(newest))
    assert sorted(r.id for r in merged.collect()) == [150, 200]


def test_late_arrival_and_upsert(spark):
    stored = feed.feed_page_scan(pages(spark, [("sync-2024-04-10T120000-00000001", [item(200, "2024-04-10T07:00:00Z")])]))
    late = feed.feed_page_scan(pages(spark, [("sync-2024-04-12T120000-00000002", [item(150, "2024-04-05T07:00:00Z")])]))
    assert sorted(r.id for r in sync.merge_new_activities(stored, late).collect()) == [150, 200]
    renamed = feed.feed_page_scan(pages(spark, [("sync-2024-04-14T120000-00000003", [
        item(200, "2024-04-10T07:00:00Z", name="Renamed", distance=8050.0)])]))
    kept = sync.merge_new_activities(stored, renamed).first()
    assert (kept.name, kept.distance) == ("act 200", 8000.0)
    upserted = sync.upsert_recent(stored, renamed, "2024-04-14T12:00:00Z", 30).first()
    assert (upserted.name, upserted.distance) == ("Renamed", 8050.0)


def brute_force(runs_by_athlete):
    """Apply runs one by one, exactly as the incremental sync does."""
    out = {}
    for athlete, runs in runs_by_athlete.items():
        store = {}
        for _, items in sorted(runs):
            firsts = {}
            for it in items:
                firsts.setdefault(it[0], it)
            walls = [dt.datetime.fromisoformat(v[3][:19]) for v in store.values()]
            cutoff = (max(walls) - dt.timedelta(days=30)).replace(tzinfo=dt.timezone.utc).timestamp() if walls else None
            for i, it in firsts.items():
                inst = dt.datetime.fromisoformat(it[3].replace("Z", "+00:00"))
                if inst.tzinfo is None:
                    inst = inst.replace(tzinfo=dt.timezone.utc)
                passes = cutoff is None or int(inst.timestamp()) > cutoff
                if passes and i not in store:
                    store[i] = it
        out[athlete] = {i: v[3] for i, v in store.items()}
    return out


def test_runs_in_order_match_brute_force(spark):
    rng = random.Random(7)
    runs_by_athlete = {}
    rows = []
    for athlete in (1, 2, 3):
        base = dt.datetime(2023, 1, 1)
        runs = []
        ids = list(range(athlete * 1000, athlete * 1000 + 40))
        for r in range(8):
            run = f"sync-2023-{r + 1:02d}-01T000000-{athlete}{r:07d}"
            chosen = rng.sample(ids, 6)
            items = []
            for i in chosen:
                start = base + dt.timedelta(days=rng.randint(0, 300), minutes=rng.randint(0, 1000))
                zone = rng.choice(["Z", "+02:00", "-05:00", ""])
                items.append(item(i, start.isoformat() + zone))
            runs.append((run, items))
            rows.append((athlete, f"/landing/athlete_id={athlete}/feed/{run}/activities/page-0001.json", items))
        runs_by_athlete[athlete] = runs
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = sync.apply_runs_in_order(None, feed.feed_items(df)).collect()
    expected = brute_force(runs_by_athlete)
    assert {(r.athlete_id, r.id): r.start_date_local for r in got} == {
        (a, i): s for a, m in expected.items() for i, s in m.items()
    }
    # Applying the same runs again changes nothing: the merge is idempotent.
    store = sync.apply_runs_in_order(None, feed.feed_items(df))
    again = sync.apply_runs_in_order(store, feed.feed_items(df))
    assert again.count() == store.count()
    assert again.select(F.countDistinct("athlete_id", "id")).first()[0] == store.count()


def brute_force_upsert(runs_by_athlete, recent_days=30):
    """Recent-mode sync run by run: the first run is taken whole, later runs upsert their recent items."""
    out = {}
    for athlete, runs in runs_by_athlete.items():
        store = {}
        for k, (run, items) in enumerate(sorted(runs)):
            firsts = {}
            for it in items:
                firsts.setdefault(it[0], it)
            now = dt.datetime.strptime(run[5:22], "%Y-%m-%dT%H%M%S").replace(tzinfo=dt.timezone.utc)
            for i, it in firsts.items():
                inst = dt.datetime.fromisoformat(it[3].replace("Z", "+00:00"))
                if inst.tzinfo is None:
                    inst = inst.replace(tzinfo=dt.timezone.utc)
                recent = int(inst.timestamp()) > int((now - dt.timedelta(days=recent_days)).timestamp())
                if k == 0 or recent:
                    store[i] = it
        out[athlete] = {i: (v[1], v[3]) for i, v in store.items()}
    return out


def test_upserts_in_order_match_brute_force(spark):
    rng = random.Random(11)
    runs_by_athlete, rows = {}, []
    for athlete in (1, 2):
        runs = []
        for r in range(6):
            now = dt.datetime(2023, 1 + r, 15, 12, 0, 0)
            run = f"sync-{now:%Y-%m-%dT%H%M%S}-{athlete}{r:07d}"
            items = []
            for i in rng.sample(range(athlete * 100, athlete * 100 + 15), 6):
                start = now - dt.timedelta(days=rng.randint(0, 60), hours=rng.randint(0, 23))
                items.append(item(i, start.isoformat() + rng.choice(["Z", "+03:00", ""]), name=f"v{r}-{i}"))
            runs.append((run, items))
            rows.append((athlete, f"/landing/athlete_id={athlete}/feed/{run}/activities/page-0001.json", items))
        runs_by_athlete[athlete] = runs
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = sync.recent_items(feed.feed_items(df)).collect()
    expected = brute_force_upsert(runs_by_athlete)
    assert {(r.athlete_id, r.id): (r.name, r.start_date_local) for r in got} == {
        (a, i): v for a, m in expected.items() for i, v in m.items()
    }
