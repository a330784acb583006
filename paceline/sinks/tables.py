"""Table writes: replace, aligned append and partitioned exports.

Row counts of a write come from an ``Observation`` on the written DataFrame
(no second pass), or, for per-partition counts, from the written Parquet
footers (Spark answers a column-less count from metadata).
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.session import cut_lineage, path_exists


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                  fmt: str = "parquet", options: dict | None = None) -> int:
    """Write ``df`` and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0) or 0)


def replace_table(df: DataFrame, warehouse_root: str, name: str) -> int:
    """Replace table ``name`` of the warehouse at ``warehouse_root`` with ``df``; returns the row count.

    The rows go to a new version folder that one manifest entry publishes, so
    the previous version stays readable and nothing is deleted.
    """
    from paceline.sinks.warehouse import Warehouse

    return Warehouse(df.sparkSession, warehouse_root).publish({name: df})[name]


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name: missing ones become typed NULLs, extra ones are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def append_aligned(df: DataFrame, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> int:
    """Append rows aligned by column name to a declared schema; creates the table if absent."""
    return write_counted(align_to_schema(df, schema), path, "append", partition_by)


def partition_counts(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """Rows per written partition, read back from the dataset's metadata."""
    written = spark.read.schema(schema).parquet(path)
    if not partition_by:
        return written.agg(F.count(F.lit(1)).alias("row_count"))
    return written.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("row_count"))


def export_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write Parquet partitioned by ``partition_by``, overwriting only the partitions written.

    Partitions are written whole (every athlete's rows of a partition come
    from this DataFrame), so dynamic partition overwrite never mixes versions.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        values = [F.when(F.col(c).cast("string") != "", F.col(c)).alias(f"_{c}") for c in partition_by]
        written = cut_lineage(df.select(*values).distinct())
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    ordered = T.StructType([f for f in df.schema.fields if f.name not in partition_by] + [df.schema[c] for c in partition_by])
    counts = partition_counts(df.sparkSession, path, ordered, partition_by)
    if not partition_by:
        return counts
    # The folder may hold partitions of earlier exports.
    same = functools.reduce(operator.and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by))
    return counts.join(written, same, "left_semi")


# Folders per year that an export by athlete and year has, whatever the number of athletes.
ATHLETE_GROUPS = 16


def _athlete_group(athlete_id: Column) -> Column:
    return F.pmod(F.xxhash64(athlete_id.cast("long")), F.lit(ATHLETE_GROUPS)).cast("int")


def export_athlete_years(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` (with athlete_id and year) as Parquet in place of the same athletes' years; returns their row counts.

    Folders are by year and group of athletes, and files are sorted by athlete, so
    their statistics find one athlete within a folder. Rows without a year have a
    folder too. A folder that is written keeps its other athletes' rows. ``df`` is
    read more than once: cut its lineage first where it is costly.
    """
    rows = df.withColumn("athlete_group", _athlete_group(F.col("athlete_id")))
    counts = cut_lineage(rows.groupBy("athlete_id", "year", "athlete_group").agg(F.count(F.lit(1)).alias("row_count")))
    if path_exists(df.sparkSession, path):
        same_year = F.col("o.year").eqNullSafe(F.col("w.year"))
        folders = counts.select("year", "athlete_group").distinct().alias("w")
        others = (
            df.sparkSession.read.schema(rows.schema).parquet(path).alias("o")
            .join(folders, same_year & (F.col("o.athlete_group") == F.col("w.athlete_group")), "left_semi")
            .join(counts.alias("w"), same_year & (F.col("o.athlete_id") == F.col("w.athlete_id")), "left_anti")
        )
        rows = rows.unionByName(cut_lineage(others))  # read in full before their folders are replaced
    (
        rows.hint("rebalance", "year", "athlete_group")
        .sortWithinPartitions("year", "athlete_group", "athlete_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "athlete_group")
        .parquet(path)
    )
    return counts.select("athlete_id", "year", "row_count")


def read_athlete_year(spark: SparkSession, path: str, athlete_id: int, year: int | None) -> DataFrame:
    """One athlete's year of such an export, read from its own folder only; None gives the rows without a year."""
    rows = spark.read.parquet(path)
    in_folder = F.col("year") == year if year is not None else F.col("year").isNull()
    group = _athlete_group(F.lit(athlete_id))  # a constant, so that Spark prunes folders by it
    return rows.where(in_folder & (F.col("athlete_group") == group) & (F.col("athlete_id") == athlete_id)).drop("athlete_group")


def write_json_arrays(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """One JSON array file per ``source_path`` holding its rows as objects (NULL written as null).

    Rows are grouped by their source file (one landed file's worth of rows per
    group) and each group is written by one task into its own partition
    folder, keyed by a hash of the path; only those folders are replaced.
    Returns rows per source path.
    """
    body = [c for c in df.columns]
    record = F.to_json(F.struct(*body), {"ignoreNullFields": "false"})
    keyed = df.select("source_path", F.struct(*[F.col(c) for c in order if c in df.columns], record.alias("_rec")).alias("_r"))
    grouped = keyed.groupBy("source_path").agg(
        F.sort_array(F.collect_list("_r")).alias("_rows"), F.count(F.lit(1)).alias("record_count")
    )
    files = grouped.select(
        "source_path",
        "record_count",
        F.sha2("source_path", 256).alias("file_key"),
        F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["_rec"]), ","), F.lit("]")).alias("value"),
    )
    files = files.repartition("file_key")
    (
        files.select("file_key", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_key")
        .text(path)
    )
    return files.select("source_path", "record_count")
