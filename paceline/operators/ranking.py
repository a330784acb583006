"""Exact 1-based row numbers within a key that stay spread out when one key is huge.

A row-number window sorts each key's rows in one task, so a key that holds a
large share of the table (one very long activity, or many copies of its
samples) would become a single straggler. Each key is therefore cut into
buckets that follow its order, such as the hours of its samples. Rows are
numbered within their bucket, and a partial count per key and bucket gives the
number of rows in earlier buckets.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def row_numbers(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], name: str = "rn",
                count_name: str | None = None) -> DataFrame:
    """``df`` with ``name`` = position of each row within its key in ``order`` (and optionally the key's row count).

    ``bucket`` never falls along ``order``; null stands for the last bucket.
    """
    place = [*keys, "_bucket"]
    rows = df.withColumn("_bucket", bucket)
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*place).agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .withColumn("_total", F.sum("_size").over(by_key))
        .select(*[F.col(c).alias(f"_of_{c}") for c in place], "_before", "_total")
    )
    numbered = rows.withColumn("_local", F.row_number().over(Window.partitionBy(*place).orderBy(*order)))
    same_place = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in place])
    total = [F.col("_total").alias(count_name)] if count_name else []
    return numbered.join(offsets, same_place).select(*df.columns, (F.col("_before") + F.col("_local")).alias(name), *total)
