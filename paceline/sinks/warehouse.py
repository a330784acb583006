"""A versioned warehouse of Parquet tables published by one manifest entry.

Each build writes every table it rebuilds to a new version folder
(``<root>/<table>/v=<version>``); only after all writes succeed does it append
one manifest entry naming the folder of every table. Readers follow the
newest manifest entry, so a failed build leaves the previous version
readable, and a path being read is never overwritten. The manifest is an
append-only folder of small JSON files, one per published version.

A table that is merged into keeps its rows in buckets of a key, each a folder of
its own. A merge writes new folders for the buckets it touches; the new version
shares the others with the one before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.session import path_exists
from paceline.sinks.tables import write_counted

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
        T.StructField("row_counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("batches", T.MapType(T.StringType(), T.LongType())),
        T.StructField("buckets", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    ]
)


class Warehouse:
    """Tables under ``root`` and the manifest that says which version of each is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entry: dict | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def latest_entry(self, refresh: bool = False) -> dict | None:
        """The newest manifest entry (one small row), or None before the first publish.

        The entry is remembered after it is read or published; this object is
        the single writer of its warehouse, so only ``refresh`` re-reads it.
        """
        if self._entry is not None and not refresh:
            return self._entry
        if not path_exists(self.spark, self.manifest_path):
            return None
        try:
            entries = self.spark.read.schema(_MANIFEST_SCHEMA).json(self.manifest_path)
            row = entries.orderBy(F.col("version").desc()).limit(1).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        self._entry = row[0].asDict(recursive=True) if row else None
        return self._entry

    def table_path(self, name: str) -> str | None:
        entry = self.latest_entry()
        if entry is None:
            return None
        return (entry.get("tables") or {}).get(name)

    def read(self, name: str) -> DataFrame:
        path = self.table_path(name)
        if path is None:
            raise KeyError(f"table {name!r} is not published under {self.root}")
        return self._open(self.latest_entry(), name)

    def _open(self, entry: dict, name: str) -> DataFrame:
        """A table as ``entry`` published it: its folder, and those of its buckets."""
        return self.spark.read.parquet(entry["tables"][name], *((entry.get("buckets") or {}).get(name) or {}).values())

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Register the current version of published tables as temporary views for ad hoc SQL."""
        entry = self.latest_entry() or {}
        tables = entry.get("tables") or {}
        chosen = [n for n in (names or sorted(tables)) if n in tables and not n.startswith("_")]
        for name in chosen:
            self._open(entry, name).createOrReplaceTempView(name)
        return chosen

    def sql(self, text: str, args: dict | None = None, version: int | None = None, exports: dict[str, str] | None = None) -> DataFrame:
        """The answer to any SQL text over all tables as they were published in ``version``, by default the newest.

        ``args`` are bound to the text's named markers (``:name``) as values and
        never read as SQL. ``exports`` adds folders of (partitioned) Parquet under
        names of their own. Tables become temporary views of the session; the
        answer keeps to this version even if the views are replaced later.
        """
        if version is None:
            entry = self.latest_entry(refresh=True)
        else:
            entries = self.spark.read.schema(_MANIFEST_SCHEMA).json(self.manifest_path)
            found = entries.where(F.col("version") == version).collect()
            entry = found[0].asDict(recursive=True) if found else None
        if entry is None:
            raise KeyError(f"version {version} is not published under {self.root}")
        self._entry_views(entry)
        for name, path in (exports or {}).items():
            self.spark.read.parquet(path).createOrReplaceTempView(name)
        return self.spark.sql(text, args=args)

    def _entry_views(self, entry: dict) -> None:
        for name in entry["tables"]:
            if not name.startswith("_"):
                self._open(entry, name).createOrReplaceTempView(name)

    def has(self, name: str) -> bool:
        return self.table_path(name) is not None

    def last_batch(self, stream: str) -> int | None:
        """The last batch that the named stream published here, to skip a batch that is replayed."""
        return ((self.latest_entry() or {}).get("batches") or {}).get(stream)

    def publish(self, tables: dict[str, DataFrame], keep_others: bool = True,
                partition_by: dict[str, list[str]] | None = None,
                batch: tuple[str, int] | None = None) -> dict[str, int]:
        """Write each table to a new version folder, then publish them all with one manifest entry.

        ``batch`` names the stream and the number of the batch that brought the tables.
        """
        entry = self.latest_entry(refresh=True)
        version = (entry["version"] if entry else 0) + 1
        paths = dict(entry["tables"]) if (entry and keep_others) else {}
        counts = dict(entry["row_counts"]) if (entry and keep_others and entry.get("row_counts")) else {}
        for name, df in tables.items():
            path = f"{self.root}/{name}/v={version:09d}"
            counts[name] = write_counted(df, path, "overwrite", (partition_by or {}).get(name))
            paths[name] = path
        batches = dict((entry or {}).get("batches") or {}) | dict([batch] if batch else [])
        buckets = {n: b for n, b in ((entry or {}).get("buckets") or {}).items() if n in paths and n not in tables}
        self._append_entry(version, paths, counts, batches, buckets)
        return counts

    def merge(self, changes: dict[str, tuple[DataFrame, DataFrame]], bucket_by: str = "athlete_id", buckets: int = 64) -> None:
        """Replace rows of bucketed tables, and publish all of them with one manifest entry.

        ``changes`` holds, for each table, the keys whose rows go (columns of the
        table, ``bucket_by`` among them) and the rows that come. Only buckets
        that hold such keys or rows are written. A table that does not exist
        yet starts with ``buckets`` buckets, a number it keeps.
        """
        entry = self.latest_entry(refresh=True) or {}
        version = entry.get("version", 0) + 1
        paths, counts = dict(entry.get("tables") or {}), dict(entry.get("row_counts") or {})
        folders = dict(entry.get("buckets") or {})
        for name, (gone, added) in changes.items():
            if name in paths and name not in folders:
                raise ValueError(f"table {name!r} is not kept in buckets")
            if name not in paths:
                # An empty folder that names the columns and the number of buckets.
                paths[name] = f"{self.root}/{name}/v={version:09d}-of-{buckets}"
                added.limit(0).write.parquet(paths[name])
            own = dict(folders.get(name) or {})
            bucket = F.pmod(F.xxhash64(bucket_by), F.lit(int(paths[name].rpartition("-")[2]))).cast("int")
            touched = gone.select(bucket.alias("b")).union(added.select(bucket.alias("b"))).distinct()
            numbers = {str(r["b"]) for r in touched.collect()}  # no more than there are buckets
            old = self.spark.read.parquet(paths[name], *(own[b] for b in sorted(numbers & own.keys())))
            rows = old.join(gone, gone.columns, "left_anti").select(*added.columns).unionByName(added)
            path = f"{self.root}/{name}/v={version:09d}"
            schema = T.StructType([*added.schema.fields, T.StructField("bucket_number", T.IntegerType())])
            rows.withColumn("bucket_number", bucket).hint("rebalance", "bucket_number").write.partitionBy("bucket_number").parquet(path)
            written = self.spark.read.schema(schema).parquet(path).select("bucket_number").distinct().collect()
            own = {b: f for b, f in own.items() if b not in numbers}
            folders[name] = own | {str(r["bucket_number"]): f"{path}/bucket_number={r['bucket_number']}" for r in written}
            counts[name] = self.spark.read.parquet(paths[name], *folders[name].values()).count()  # from file footers
        self._append_entry(version, paths, counts, dict(entry.get("batches") or {}), folders)

    def _append_entry(self, version: int, paths: dict, counts: dict, batches: dict, buckets: dict) -> None:
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        row = [(version, stamp, paths, counts, batches, buckets)]
        (
            self.spark.createDataFrame(row, _MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self.manifest_path)
        )
        self._entry = dict(zip(_MANIFEST_SCHEMA.fieldNames(), row[0], strict=True))
