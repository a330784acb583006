"""Scalar column functions on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paceline.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name, start, end",
    [
        ("2025-12-23_2026-04-02_12345678_sleepData.json", dt.date(2025, 12, 23), dt.date(2026, 4, 2)),
        ("HydrationLogFile_2025-12-21_2026-03-31.json", dt.date(2025, 12, 21), dt.date(2026, 3, 31)),
        ("ActivityVo2Max_20201228_20210407_12345678.json", dt.date(2020, 12, 28), dt.date(2021, 4, 7)),
        ("UDSFile_2024-01-01.json", None, None),
        ("UDSFile_2024-01-01_12345678.json", dt.date(2024, 1, 1), None),
        ("/a/athlete_id=1/x/2024-13-01_2024-01-02_s.json", None, dt.date(2024, 1, 2)),
    ],
)
def test_filename_date_range(spark, name, start, end):
    s, e = C.filename_date_range("v")
    row = spark.createDataFrame([(name,)], "v string").select(s.alias("s"), e.alias("e")).first()
    assert (row["s"], row["e"]) == (start, end)


@pytest.mark.parametrize(
    "path, expected",
    [
        ("/x/activity export+46020404_9000000001.fit", "9000000001"),
        ("/x/2021-03-18-04-39-23.fit", "2021-03-18-04-39-23"),
        ("/x/a_1_b.fit", "a_1_b"),
    ],
)
def test_activity_id_from_path(spark, path, expected):
    assert one(spark, C.activity_id_from_path("v"), path) == expected


def test_semicircles(spark):
    df = spark.createDataFrame([(2**30,), (-(2**31),), (None,)], "v bigint")
    assert [r[0] for r in df.select(C.semicircles_to_degrees("v")).collect()] == [90.0, -180.0, None]


def test_sport_folding(spark):
    df = spark.createDataFrame([(" Run ",), ("",), ("bike",), (None,), ("Strength Training",)], "v string")
    rows = df.select(C.canonical_sport("v").alias("a"), C.plan_discipline("v").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [
        (" run ", "running"),
        ("", "other"),
        ("bike", "bike"),
        ("other", "other"),
        ("strength", "strength"),
    ]


def test_round_half_away(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (1.65,), (0.125,)], "v double")
    got = [r[0] for r in df.select(C.round_half_away("v", 2)).collect()]
    assert got == [1.0, 2.5, -2.5, 1.65, 0.13]
    assert [r[0] for r in df.select(C.round_half_away("v", 0)).collect()] == [1.0, 3.0, -3.0, 2.0, 0.0]


def test_labels(spark):
    df = spark.createDataFrame([(3723.4,), (59.6,), (None,)], "v double")
    assert [r[0] for r in df.select(C.duration_label("v")).collect()] == ["1h 2m 3s", "1m 0s", "—"]
    speeds = spark.createDataFrame([(3.0,), (0.0,), (None,), (1609.344 / 479.6,)], "v double")
    assert [r[0] for r in speeds.select(C.pace_per_mile_label("v")).collect()] == ["8:56 /mi", "—", "—", "8:00 /mi"]


def test_trim_space_removes_tabs_and_unicode_space(spark):
    assert one(spark, C.trim_space("v"), "\t  Easy Run 　\n") == "Easy Run"


def test_iso_instants(spark):
    df = spark.createDataFrame(
        [("2024-03-10T23:30:00-05:00",), ("2024-03-10T23:30:00Z",), ("2024-03-10T23:30:00",), ("junk",)], "v string"
    )
    rows = df.select(C.wall_clock_digits("v").alias("w"), C.iso_instant_epoch("v").alias("e")).collect()
    assert rows[0].w == dt.datetime(2024, 3, 10, 23, 30)
    assert rows[0].e == 1710131400
    assert rows[1].e == rows[2].e == 1710113400
    assert rows[3].w is None and rows[3].e is None


def test_strict_dates_and_times(spark):
    df = spark.createDataFrame([("2024-02-30",), ("2024-1-5",), ("2024-01-05",), ("",)], "v string")
    assert [r[0] for r in df.select(C.strict_date("v")).collect()] == [None, None, dt.date(2024, 1, 5), None]
    ts = spark.createDataFrame([("2023-10-20T21:41:30.0",), ("2023-10-20 21:41",), ("2024",), (None,)], "v string")
    got = [r[0] for r in ts.select(C.text_to_wall_clock("v")).collect()]
    assert got == [dt.datetime(2023, 10, 20, 21, 41, 30), dt.datetime(2023, 10, 20, 21, 41), None, None]


def test_capitalize_first(spark):
    df = spark.createDataFrame([("hARD ",), ("easy run",)], "v string")
    assert [r[0] for r in df.select(C.capitalize_first("v")).collect()] == ["Hard ", "Easy run"]


def test_week_start_is_monday(spark):
    assert one(spark, C.week_start(F.col("v").cast("date")), "2024-04-14") == dt.date(2024, 4, 8)


def test_calendar_parts(spark):
    row = spark.createDataFrame([("2024-04-14 07:00:00",)], "v string").select(
        C.calendar_parts(F.col("v").cast("timestamp_ntz")).alias("p")).first().p
    assert (row.week_start, row.weekday, row.iso_date, row.month_label) == (dt.date(2024, 4, 8), "Sunday", "2024-04-14", "Apr 2024")
