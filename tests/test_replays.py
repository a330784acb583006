"""Cases where earlier results steer later ones: moved dates, repeated exports, absent tables, hot keys."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paceline.jobs import activities
from paceline.operators.catalog import Dataset, catalog
from paceline.operators.ranking import row_numbers
from paceline.sinks.tables import export_partitioned
from paceline.sources.landed import landed_path, read_landed


def test_export_reports_only_what_it_wrote(spark, tmp_path):
    rows = spark.createDataFrame([(2023, "a"), (2024, "b"), (None, "c")], "year int, v string")
    assert export_partitioned(rows, str(tmp_path), ["year"]).count() == 3
    again = export_partitioned(rows.where("year = 2024"), str(tmp_path), ["year"]).collect()
    assert [r["year"] for r in again] == [2024]


def test_catalogue_leaves_out_absent_tables(spark, tmp_path):
    there = Dataset("there", "There", "", lambda: spark.range(3).toDF("id"))
    absent = Dataset("absent", "Absent", "", lambda: spark.read.parquet(f"{tmp_path}/absent.parquet"))
    assert [(r["slug"], r["record_count"]) for r in catalog([absent, there]).collect()] == [("there", 3)]
    try:
        absent.build()
    except AnalysisException as error:
        assert error.getCondition() == "PATH_NOT_FOUND"


def test_a_hot_key_is_numbered_once_each_with_other_columns(spark):
    rows = spark.range(1_000_000).select(F.lit(1).alias("k"), F.xxhash64("id").alias("o"), F.col("id").alias("other"))
    found = row_numbers(rows, ["k"], F.shiftright("o", 54), [F.col("o")])
    result = found.agg(F.count_distinct("rn").alias("n"), F.min("rn").alias("low"), F.max("rn").alias("high")).first()
    assert tuple(result) == (1_000_000, 1, 1_000_000)


def test_unified_activities_need_only_one_source(spark, sf001, tmp_path):
    for table, source in (("feed_pages", "feed"), ("fit_files", "files")):
        root = str(tmp_path / source)
        read_landed(spark, sf001, table).write.parquet(landed_path(root, table))
        assert not activities.unified_activities(spark, root).isEmpty()
    with pytest.raises(AnalysisException):
        activities.unified_activities(spark, str(tmp_path / "nothing"))
