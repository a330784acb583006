"""Web archives: writing captures as WARC files, reading them back, and merging their index.

Archives are written with Spark's text writer, whose line separator is the
blank lines that end a WARC record, so they go to any file system that Spark
writes to. The index of captures is kept as sorted runs. A loser tree merges
the runs by URL key and time into one globally ordered history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.session import cut_lineage, new_work_dir

RECORDS_PER_ARCHIVE = 10_000
# Index entries that one merging task holds, about.
MERGED_ENTRIES = 200_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_ORDER = ["url_key", "captured_at", "capture_id"]


def write_archives(captures: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   body_column: str = "html", date_column: str | None = None) -> None:
    """Write one response record per row into compressed archives in ``folder``.

    The payload is the body in UTF-8, empty for null. A missing URL is written
    as empty, a missing date as the start of 1970.
    """
    line = lambda c: F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"[\r\n]", " ")
    body = F.coalesce(captures[body_column], F.lit(""))
    date = F.lit(None).cast("string") if date_column is None else captures[date_column]
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:capture:"), line(captures[id_column]),
        F.lit(">\r\nWARC-Target-URI: "), line(captures[url_column]),
        F.lit("\r\nWARC-Date: "), line(F.coalesce(date, F.lit(UNKNOWN_DATE))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit("\r\n\r\n"), http, body,
    )
    (
        captures.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)
    )


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, payload) of every record of an uncompressed archive stream."""
    while True:
        offset, version = stream.tell(), stream.readline()
        if not version:
            return
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins at {offset}")
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield offset, headers, block


def url_key(url: str) -> str:
    """A key that sorts captures of a host, then its subdomains, together: ``com,example,www)/path?query``."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.strip().lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The index entry of every record of the archives in ``folder``; sizes and digests are of the payloads read."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                name, rows = path.rpartition("/")[2], []
                for offset, headers, payload in read_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    url = headers.get("warc-target-uri", "")
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    capture = headers["warc-record-id"].removeprefix("<urn:capture:").removesuffix(">")
                    rows.append((capture, url, url_key(url), headers["warc-date"], len(payload), digest, name, offset))
                yield pd.DataFrame(rows, columns=schema.replace(" string", "").replace(" long", "").split(", "))

    schema = ("capture_id string, url string, url_key string, captured_at string, payload_bytes long, "
              "payload_digest string, archive string, archive_offset long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInPandas(read, schema)


def mark_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add record_type and refers_to: among equal payloads, the smallest id is the response, the others revisit it.

    Payloads under ``least_bytes`` are all responses.
    """
    first = (
        captures.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.min("capture_id").alias("refers_to"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1").drop("captures")
    )
    revisit = (F.col("refers_to") < F.col("capture_id")) & (F.col("payload_bytes") >= least_bytes)
    return captures.join(first, "payload_digest", "left").select(
        *captures.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("refers_to")).alias("refers_to"),
    )


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists with a loser tree: inner nodes keep the loser of a match, so a new row replays one path."""
    count, places = len(runs), [0] * len(runs)
    if not count:
        return

    def beats(a: int, b: int) -> bool:
        if a < 0 or b < 0:  # a place not yet taken wins, to move up while the tree is built
            return a < 0
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[a] < len(runs[a])
        return runs[a][places[a]] <= runs[b][places[b]]

    losers = [-1] * count

    def replay(run: int) -> None:
        winner, node = run, (run + count) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner

    for run in reversed(range(count)):
        replay(run)
    while places[losers[0]] < len(runs[losers[0]]):
        run = losers[0]
        yield runs[run][places[run]]
        places[run] += 1
        replay(run)


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and id: over the partitions in turn, and within each.

    Every partition is sorted and kept as a run; each range of keys is then merged from the runs.
    """
    runs = cut_lineage(captures.sortWithinPartitions(*_ORDER).withColumn("_run", F.spark_partition_id()))
    ranges = max(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // MERGED_ENTRIES))
    columns = [*_ORDER, *(c for c in captures.columns if c not in _ORDER)]
    row_type = runs.select(*columns).schema

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own: dict[int, list[tuple]] = {}
        for batch in batches:
            for run, rows in batch.groupby("_run"):
                keyed = zip(*(rows[c] for c in _ORDER), rows[columns].itertuples(index=False, name=None), strict=True)
                own.setdefault(run, []).extend(((*key[:3],), key[3]) for key in keyed)
        for rows in own.values():  # a run may arrive in parts; sorting sorted rows is one pass
            rows.sort(key=lambda r: r[0])
        places = [[(key, run, i) for i, (key, _) in enumerate(rows)] for run, rows in own.items()]
        merged = [own[run][i][1] for _, run, i in merge_runs(places)]
        yield pd.DataFrame(merged, columns=columns)

    return runs.repartitionByRange(ranges, *_ORDER).mapInPandas(merge, row_type).select(*captures.columns)


def archive_and_index(captures: DataFrame, least_revisit_bytes: int = 0, folder: str | None = None,
                      id_column: str = "page_id", url_column: str = "url", body_column: str = "html",
                      date_column: str | None = None) -> DataFrame:
    """Write captures as archives, read them back, and give their ordered history with revisits marked.

    Archives stay in ``folder``, by default a new one in the shared work folder.
    Columns: the id, payload_bytes, payload_digest (base32 SHA-1), record_type,
    refers_to, then URL, URL key, time, archive and offset. Rows without an id
    are left out; repeated ids are captures each, the first of them no revisit of itself.
    """
    spark, id_type = captures.sparkSession, captures.schema[id_column].dataType
    folder = folder or new_work_dir(spark, "archives")
    write_archives(captures.where(captures[id_column].isNotNull()), folder, id_column, url_column, body_column, date_column)
    read = read_captures(spark, folder)
    entries = cut_lineage(read.withColumn("capture_id", F.col("capture_id").cast(id_type)))
    history = capture_history(mark_revisits(entries, least_revisit_bytes))
    first = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(
        F.col("capture_id").alias(id_column), *first, "url", "url_key", "captured_at", "archive", "archive_offset"
    )
