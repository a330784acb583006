"""The stored feed under ordinary syncs and refreshes, against a plain sequential replay."""

import datetime as dt
from collections import defaultdict

from paceline.jobs import feed_sync
from paceline.sinks.warehouse import Warehouse
from paceline.sources.landed import landed_path, read_landed

DAY = 86400


def _epoch(text):
    return dt.datetime.fromisoformat(text.replace("Z", "")).replace(tzinfo=dt.timezone.utc).timestamp()


def _replay(runs, details):
    """One athlete's store after its runs [(folder, items)] in order, the last one as a refresh of 30 days."""
    store = {}
    for number, (folder, items) in enumerate(runs):
        last = number == len(runs) - 1
        now = dt.datetime.strptime(folder[5:22], "%Y-%m-%dT%H%M%S").replace(tzinfo=dt.timezone.utc).timestamp()
        limit = now if last and number else max((_epoch(r[1]) for r in store.values()), default=None)
        for key, (name, start, kind) in items.items():
            if limit is None or _epoch(start) > limit - 30 * DAY:
                if last or key not in store:
                    store[key] = (name, start, kind, last)
    found = {}
    for key, (name, start, kind, refreshed) in store.items():
        landed = [d for d in details.get(key, []) if refreshed or _epoch(d[0]) < now]
        laps = max(landed)[1] if landed and kind.lower() == "run" else []
        found[key] = (name, refreshed, sorted(laps))
    return found


def test_refresh_equals_a_sequential_replay(spark, sf001, tmp_path):
    # Made-up runs: moved and renamed activities, an empty last run, an only run, laps fetched before and after.
    runs = {
        1: [("sync-2024-01-10T000000-a", {1: ("old", "2023-10-01T08:00:00Z", "Run"), 2: ("two", "2024-01-05T08:00:00Z", "run")}),
            ("sync-2024-02-10T000000-b", {2: ("seen", "2024-01-05T08:00:00Z", "Run"), 3: ("late", "2023-11-01T08:00:00Z", "Run"),
                                          4: ("four", "2024-02-01T08:00:00Z", "Ride")}),
            ("sync-2024-02-20T000000-c", {1: ("changed", "2023-10-01T08:00:00Z", "Run"), 4: ("again", "2024-02-02T08:00:00Z", "Run"),
                                          5: ("five", "2024-02-19T08:00:00Z", "Run")})],
        2: [("sync-2024-01-10T000000-a", {6: ("only", "2020-01-01T08:00:00Z", "Run")})],
        3: [("sync-2024-01-10T000000-a", {7: ("kept", "2024-01-01T08:00:00Z", "Run")}), ("sync-2024-03-10T000000-b", {})],
    }
    details = {1: [("2024-01-11T00:00:00Z", [11, 10]), ("2024-02-21T00:00:00Z", [12])], 4: [("2024-02-03T00:00:00Z", [40])],
               5: [("2024-02-21T00:00:00Z", [])], 7: [("2024-03-11T00:00:00Z", [70])], 6: [("2024-03-11T00:00:00Z", [61, 60])]}
    root = str(tmp_path / "landed")
    page_type, detail_type = read_landed(spark, sf001, "feed_pages").schema, read_landed(spark, sf001, "feed_details").schema
    row = lambda schema, **own: {f.name: own.get(f.name) for f in schema}
    pages = [
        row(page_type, athlete_id=a, source_path=f"athlete_id={a}/{folder}/page-1.json",
            raw_activities=[{"id": i, "name": n, "start_date_local": s, "type": k} for i, (n, s, k) in items.items()])
        for a, own in runs.items() for folder, items in own
    ]
    owner = {i: a for a, own in runs.items() for _, items in own for i in items}
    landed = [
        row(detail_type, athlete_id=owner[i], source_path=f"athlete_id={owner[i]}/{n}/activity_details/{i}.json", fetched_at=at,
            laps=[{"id": lap} for lap in laps])
        for i, own in details.items() for n, (at, laps) in enumerate(own)
    ]
    spark.createDataFrame(pages, page_type).write.parquet(landed_path(root, "feed_pages"))
    spark.createDataFrame(landed, detail_type).write.parquet(landed_path(root, "feed_details"))

    out = str(tmp_path / "feed")
    found = defaultdict(dict)
    for r in feed_sync.refresh_feed(spark, root, out).collect():
        found[r["athlete_id"]][r["id"]] = (r["name"], r["refreshed"], r["lap_ids"])
    assert found == {a: _replay(own, details) for a, own in runs.items()}

    wh = Warehouse(spark, out)
    tables = ("strava_activities", "strava_laps", "strava_lap_fetch_status")
    before = {t: sorted(map(str, wh.read(t).collect())) for t in tables}
    folders = wh.latest_entry()["buckets"]["strava_activities"]
    one = read_landed(spark, root, "feed_pages").where("athlete_id = 1")
    feed_sync.refresh_stored_feed(wh, one, read_landed(spark, root, "feed_details"))
    assert {t: sorted(map(str, wh.read(t).collect())) for t in tables} == before
    changed = {b for b, f in wh.latest_entry()["buckets"]["strava_activities"].items() if f != folders[b]}
    assert len(changed) == 1 and len(folders) == 3
