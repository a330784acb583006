"""Distributed row numbers equal a row-number window, also when one key holds most rows."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.operators.ranking import row_numbers


def test_hot_key_numbered_across_buckets(spark):
    hot = spark.range(5000).select(F.lit("hot").alias("k"), (F.col("id") % 997).alias("t"), F.col("id"))
    cold = spark.range(50).select(F.concat(F.lit("c"), (F.col("id") % 5).cast("string")).alias("k"), F.col("id").alias("t"), F.col("id"))
    df = hot.unionByName(cold)
    order = [F.col("t").asc(), F.col("id").asc()]
    got = row_numbers(df, ["k"], F.floor(F.col("t") / 10), order, "rn", count_name="n")
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.select("k", "id", "rn").exceptAll(expected.select("k", "id", "rn")).count() == 0
    assert got.count() == df.count()
    assert got.where("k = 'hot'").select(F.max("n")).first()[0] == 5000


def test_null_keys_and_null_buckets_are_numbered_too(spark):
    rows = spark.createDataFrame([(None, 3), (None, None), (None, 1), (1, None), (1, 5)], "k int, t int")
    got = row_numbers(rows, ["k"], F.col("t"), [F.col("t").asc_nulls_last()])
    assert {tuple(r) for r in got.collect()} == {(None, 1, 1), (None, 3, 2), (None, None, 3), (1, 5, 1), (1, None, 2)}


def test_small_keys_in_falling_order(spark):
    df = spark.range(300).select((F.col("id") % 7).alias("k"), F.col("id"))
    got = row_numbers(df, ["k"], F.floor(-F.col("id") / 50), [F.col("id").desc()], "rn", count_name="n")
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(F.col("id").desc())))
    assert got.select("k", "id", "rn").exceptAll(expected.select("k", "id", "rn")).count() == 0
    assert {r.k: r.n for r in got.select("k", "n").distinct().collect()} == {k: len(range(k, 300, 7)) for k in range(7)}
