"""Unification and training history on a small hand-made set of activities."""

import datetime as dt

from pyspark.sql import functions as F

from paceline.operators import training, unify
from paceline.operators.unify import UNIFIED_COLUMNS

D = dt.datetime(2024, 4, 14, 7, 0)
AS_OF = "2024-04-14"
SCHEMA = (
    "athlete_id bigint, activity_id string, data_source string, name string, sport string, start_time timestamp_ntz, "
    "total_distance_m double, moving_time_s double, elapsed_time_s double, total_elevation_gain_m double, "
    "avg_heart_rate double, max_heart_rate double, avg_speed_ms double, max_speed_ms double, total_calories double, "
    "avg_cadence double"
)


def unified_rows(spark, athlete=1):
    rows = [
        ("1", "strava", "run", D, 8046.7, 2400.0, 90.0, 150.0),
        ("2", "garmin", "running", D - dt.timedelta(days=7), 9656.1, 3200.0, 120.0, 148.0),
        ("3", "strava", "ride", D - dt.timedelta(days=3), 32186.9, 4200.0, 240.0, 138.0),
        ("4", "strava", "walk", D - dt.timedelta(days=2), 3218.7, 2100.0, 15.0, 101.0),
    ]
    data = [
        (athlete, i, src, None, sport, t, m, s, s, gain, hr, None, None, None, None, None)
        for i, src, sport, t, m, s, gain, hr in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def with_other_athlete(spark):
    # A second athlete with no recent rows must get zeros and must not change the first one's results.
    old = spark.createDataFrame(
        [(2, "9", "garmin", None, "running", dt.datetime(2020, 1, 1), 1000.0, 300.0, 300.0, 0.0, None, None, None, None, None, None)],
        SCHEMA,
    )
    return unified_rows(spark).unionByName(old)


def test_sport_mix(spark):
    got = training.sport_mix(training.anchor(with_other_athlete(spark), AS_OF)).where("athlete_id = 1").collect()
    assert [(r.rank, r.discipline, r.session_count) for r in got] == [(1, "running", 2), (2, "cycling", 1), (3, "walking", 1)]


def test_recent_workouts(spark):
    got = training.recent_workouts(training.anchor(unified_rows(spark), AS_OF)).orderBy("rank").collect()
    assert [r.distance_miles for r in got] == [5.0, 2.0, 20.0, 6.0]
    assert [r.duration_minutes for r in got] == [40.0, 35.0, 70.0, 53.3]
    assert [r.discipline for r in got] == ["running", "walking", "cycling", "running"]


def test_weekly_volume_and_consistency(spark):
    anchored = training.anchor(with_other_athlete(spark), AS_OF)
    weeks = training.weekly_volume(anchored).where("athlete_id = 1").orderBy("rank").collect()
    assert [(r.week_start, r.session_count, r.total_miles, r.total_hours) for r in weeks] == [
        (dt.date(2024, 4, 8), 3, 27.0, 2.4),
        (dt.date(2024, 4, 1), 1, 6.0, 0.9),
    ]
    cons = {r.athlete_id: r for r in training.training_consistency(anchored).collect()}
    one = cons[1]
    assert (one.weeks_observed, one.avg_sessions_per_week, one.max_weekly_miles, one.avg_weekly_miles, one.avg_weekly_hours) == (
        2, 2.0, 27.0, 16.5, 1.7
    )
    zero = cons[2]
    assert (zero.weeks_observed, zero.avg_weekly_miles) == (0, 0.0)


def test_history_summary_document(spark):
    doc = training.history_summary(training.anchor(with_other_athlete(spark), AS_OF)).orderBy("athlete_id").collect()
    assert len(doc) == 2
    assert [w.week_start for w in doc[0].weekly_volume_overall] == [dt.date(2024, 4, 8), dt.date(2024, 4, 1)]
    assert doc[1].sport_mix == [] and doc[1].consistency.weeks_observed == 0


def test_backtest_matches_direct_consistency(spark):
    rows = with_other_athlete(spark)
    back = training.consistency_backtest(rows).where("athlete_id = 1").orderBy("as_of").collect()
    assert [r.as_of for r in back] == [dt.date(2024, 4, 8), dt.date(2024, 4, 15)]
    # At Monday 2024-04-15 every row lies before midnight: same as the direct summary as of that day.
    direct = training.training_consistency(training.anchor(rows, "2024-04-15")).where("athlete_id = 1").first()
    assert back[1].avg_weekly_miles == direct.avg_weekly_miles == 16.5
    assert back[0].weeks_observed == 1 and back[0].max_weekly_miles == 6.0


def _candidates(spark, rows):
    sessions = spark.createDataFrame(
        [
            (1, aid, F_sport, start, dist, moving)
            for aid, F_sport, start, dist, moving in rows["device"]
        ],
        "athlete_id bigint, activity_id string, sport string, start_time timestamp, total_distance double, total_timer_time double",
    ).select(
        "athlete_id", "activity_id", "sport", "start_time", "total_distance", "total_timer_time",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("total_elapsed_time", "double"), ("total_ascent", "bigint"), ("avg_heart_rate", "bigint"),
            ("max_heart_rate", "bigint"), ("avg_speed", "double"), ("max_speed", "double"),
            ("total_calories", "bigint"), ("avg_cadence", "bigint")]],
    )
    feed = spark.createDataFrame(
        [(1, fid, name, t, start, dist, moving) for fid, name, t, start, dist, moving in rows["feed"]],
        "athlete_id bigint, id bigint, name string, type string, start_date_local string, distance double, moving_time bigint",
    ).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("elapsed_time", "bigint"), ("total_elevation_gain", "double"), ("average_heartrate", "double"),
            ("max_heartrate", "double"), ("average_speed", "double"), ("max_speed", "double")]],
    )
    return sessions, feed


def test_dedupe_edge_cases(spark):
    rows = {
        "device": [
            ("d1", "rowing", dt.datetime(2024, 5, 1, 6, 0), 5000.0, 1500.0),
            ("d2", "running", dt.datetime(2024, 5, 2, 6, 0), 8000.0, 2400.0),
            ("d3", "yoga", dt.datetime(2024, 5, 3, 6, 0), None, 1649.0),
            ("d4", "yoga", dt.datetime(2024, 5, 3, 18, 0), None, 1650.0),
        ],
        "feed": [
            (11, "Row", "Rowing", "2024-05-01T07:00:00Z", 5010.0, 1560),
            (12, "Morning Run", "Run", "2024-05-02T06:05:00Z", 8010.0, 2400),
        ],
    }
    sessions, feed = _candidates(spark, rows)
    kept = {(r.data_source, r.activity_id) for r in unify.build_unified_activities(sessions, feed).collect()}
    assert ("strava", "11") in kept and ("garmin", "d1") not in kept
    assert {("garmin", "d2"), ("strava", "12"), ("garmin", "d3"), ("garmin", "d4")} <= kept
    canon = {(r.data_source, r.activity_id) for r in unify.build_unified_activities(sessions, feed, canonical_sports=True).collect()}
    assert ("garmin", "d2") not in canon and ("strava", "12") in canon
    dropped = unify.dedupe_dropped_rows(sessions, feed).collect()
    assert {(r.activity_id, r.kept_activity_id) for r in dropped} == {("d1", "11"), ("d2", "12")}
    assert set(unify.UNIFIED_COLUMNS) == set(UNIFIED_COLUMNS)
