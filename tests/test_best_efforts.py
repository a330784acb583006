import datetime as dt
import random

from paceline.operators.best_efforts import DISTANCES_M, best_efforts


def test_best_efforts_equal_all_pairs(spark):
    """Made-up runs: steady ones, and some whose distance also falls, stands still or jumps at one moment."""
    rng, t0, rows = random.Random(8), dt.datetime(2024, 5, 1, 6), []
    for n in range(14):
        at, metres = t0 + dt.timedelta(days=n % 5), 0.0
        for _ in range(140):
            at += dt.timedelta(seconds=rng.choice([0, 1, 5, 20]) if n % 2 else 10)
            metres = round(metres + (rng.choice([-300.0, 0.0, 40.37, 90.0, 400.0]) if n % 2 else rng.uniform(20, 60)), 2)
            rows.append((n % 3, f"/a/1_{n}.fit", at, metres))
    rows += [(0, "/a/1_0.fit", None, 9e9), (0, "/a/1_0.fit", t0, None), (0, "/a/1_0.fit", t0, float("nan")), (0, "/a/1_0.fit", t0, float("inf")), *rows[:50]]
    rows += [(0, "/a/ride.fit", t0 + dt.timedelta(seconds=i), 5000.0 * i) for i in range(3)]
    rng.shuffle(rows)
    records = spark.createDataFrame(rows, "athlete_id bigint, source_path string, timestamp timestamp, distance double")
    files = records.where("source_path <> '/a/ride.fit'").select("athlete_id", "source_path").distinct()
    expected = {}
    by_file = {}
    for athlete, path, at, metres in set(rows):
        if at and metres is not None and abs(metres) < 1e9 and path != "/a/ride.fit":
            by_file.setdefault((athlete, path), []).append((at, metres))
    for (athlete, path), own in by_file.items():
        for name, least in DISTANCES_M.items():
            pairs = [((b[0] - a[0]).total_seconds(), a[0], path) for a in own for b in own if b[0] > a[0] and round(b[1] - a[1], 2) >= least]
            expected[athlete, name] = min([*pairs, *([expected[athlete, name]] if (athlete, name) in expected else [])], default=None)
    found = {(r.athlete_id, r.distance): (r.seconds, r.started_at, r.source_path) for r in best_efforts(records, files).collect()}
    assert found == {k: v for k, v in expected.items() if v} and len(found) > 6
    assert best_efforts(records.limit(0), files).isEmpty()
