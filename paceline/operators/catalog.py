"""The browsable dataset registry: a catalog of counts and a preview of rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dataset:
    slug: str
    title: str
    description: str
    build: Callable[[], DataFrame]


def catalog(datasets: list[Dataset]) -> DataFrame:
    """One row per dataset: counts, column count and the first six column names.

    Each dataset contributes a one-row aggregate; the union runs as one job.
    Datasets whose tables do not exist are left out.
    """
    parts = []
    for d in datasets:
        try:
            df = d.build()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        parts.append(
            df.agg(F.count(F.lit(1)).alias("record_count")).select(
                F.lit(d.slug).alias("slug"),
                F.lit(d.title).alias("title"),
                F.lit(d.description).alias("description"),
                "record_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.array(*[F.lit(c) for c in df.columns[:6]]).alias("sample_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(datasets: list[Dataset], slug: str, limit: int = 100) -> DataFrame:
    """Up to ``limit`` rows of one dataset as JSON objects, with its counts; unknown slugs give nothing."""
    match = [d for d in datasets if d.slug == slug]
    if not match:
        first = datasets[0].build()
        return first.limit(0).select(
            F.lit(slug).alias("slug"),
            F.lit(0).cast("long").alias("record_count"),
            F.lit(0).alias("column_count"),
            F.lit(0).alias("returned"),
            F.lit("").alias("record"),
        )
    d = match[0]
    df = d.build()
    counts = df.agg(F.count(F.lit(1)).alias("record_count")).withColumn("slug", F.lit(slug))
    rows = df.limit(limit).select(
        F.lit(slug).alias("slug"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record")
    )
    return rows.join(counts, "slug").select(
        "slug",
        "record_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.least(F.col("record_count"), F.lit(limit).cast("long")).cast("int").alias("returned"),
        "record",
    )
