"""Versioned publishing: new version folders, one manifest entry, readable previous versions, SQL views."""

import tempfile

import pytest
from pyspark.sql import functions as F

from paceline.sinks.tables import align_to_schema, export_athlete_years, read_athlete_year
from paceline.sinks.warehouse import Warehouse


def test_publish_versions_and_views(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    assert wh.latest_entry() is None
    a1 = spark.range(3).withColumn("athlete_id", F.col("id") % 2)
    counts = wh.publish({"a": a1, "b": spark.range(5)})
    assert counts == {"a": 3, "b": 5}
    first_a = wh.table_path("a")
    wh.publish({"a": spark.range(10)})
    assert wh.read("a").count() == 10 and wh.read("b").count() == 5
    assert spark.read.parquet(first_a).count() == 3
    assert wh.register_views() == ["a", "b"]
    assert spark.sql("SELECT count(*) AS n FROM a JOIN b USING (id)").first().n == 5


def test_failed_build_leaves_previous_version(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root)
    wh.publish({"a": spark.range(2)})
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")).where(F.raise_error(F.lit("boom")).isNull())
    try:
        wh.publish({"a": spark.range(7), "b": bad})
    except Exception:
        pass
    assert wh.latest_entry()["version"] == 1
    assert wh.read("a").count() == 2


def test_align_to_schema(spark):
    target = spark.createDataFrame([], "a bigint, b string, c double").schema
    df = spark.createDataFrame([(1, "x", 5)], "a int, b string, extra int")
    out = align_to_schema(df, target)
    assert out.schema == target and out.first() == (1, "x", None)


def test_page_number_form_clamps(spark):
    from paceline.operators.paging import paginate_by_number

    rows = spark.range(1, 8).select(F.lit(1).alias("athlete_id"), F.col("id"))
    got = paginate_by_number(rows, [F.col("id")], page=9, page_size=3).orderBy("rank").collect()
    assert [(r.id, r.page, r.page_count) for r in got] == [(7, 3, 3)]
    first = paginate_by_number(rows, [F.col("id")], page=0, page_size=3).collect()
    assert sorted(r.id for r in first) == [1, 2, 3]


def test_replace_table_keeps_previous_version(spark):
    from paceline.sinks.tables import replace_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert replace_table(spark.range(4), root, "t") == 4
    old = Warehouse(spark, root).table_path("t")
    assert replace_table(spark.range(2), root, "t") == 2
    assert Warehouse(spark, root).read("t").count() == 2 and spark.read.parquet(old).count() == 4


def test_build_warehouse_rebuilds_one_table_and_keeps_the_rest(spark):
    import os

    from paceline.jobs.exports import WAREHOUSE_TABLES, build_warehouse

    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.table_name: r.row_count for r in build_warehouse(spark, root, out).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    before = dict(Warehouse(spark, out).latest_entry()["tables"])
    again = {r.table_name: r.row_count for r in build_warehouse(spark, root, out, table="sleep_records").collect()}
    after = Warehouse(spark, out).latest_entry(refresh=True)["tables"]
    assert again == counts
    changed = {name for name in WAREHOUSE_TABLES if before[name] != after[name]}
    assert changed == {"sleep_records", "unified_activities"}


def test_sql_reads_the_version_that_is_asked_for(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.publish({"numbers": spark.range(3)})
    old = wh.sql("SELECT count(*) AS n FROM numbers WHERE id >= :least", {"least": 1}, version=1)
    wh.publish({"numbers": spark.range(10)})
    count = lambda **how: wh.sql("SELECT count(*) AS n FROM numbers WHERE id >= :least", {"least": 1}, **how).first().n
    assert (old.first().n, count(version=1), count(), count(version=2)) == (2, 2, 9, 9)
    # A bound value is a value, whatever it says.
    assert wh.sql("SELECT :text AS t", {"text": "1; DROP VIEW numbers --"}).first().t == "1; DROP VIEW numbers --"
    with pytest.raises(KeyError):
        wh.sql("SELECT 1", version=3)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(4).selectExpr("id", "id % 2 AS part").write.mode("overwrite").partitionBy("part").parquet(folder)
    assert wh.sql("SELECT count(*) AS n FROM exported WHERE part = 1", exports={"exported": folder}).first().n == 2


def test_an_export_replaces_only_the_athletes_years_it_writes(spark, tmp_path):
    path = str(tmp_path / "export")
    rows = [(a, y, f"{a}-{y}-{i}") for a in range(40) for y in (2023, 2024, None) for i in range(2)]
    first = spark.createDataFrame(rows, "athlete_id long, year int, v string")
    assert {r["row_count"] for r in export_athlete_years(first, path).collect()} == {2}
    again = spark.createDataFrame([(3, 2024, "new"), (3, None, "new"), (99, 2025, "new")], first.schema)
    written = {(r["athlete_id"], r["year"], r["row_count"]) for r in export_athlete_years(again, path).collect()}
    assert written == {(3, 2024, 1), (3, None, 1), (99, 2025, 1)}
    expected = [r for r in rows if r[:2] not in {(3, 2024), (3, None)}] + [tuple(r) for r in again.collect()]
    found = [tuple(r) for r in spark.read.parquet(path).select("athlete_id", "year", "v").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    for year in (2024, None):
        one = read_athlete_year(spark, path, 3, year)
        assert [r["v"] for r in one.collect()] == ["new"]
