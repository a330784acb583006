"""Per-athlete pages of any table, plus lookups by requested ids.

A page is ranks ``offset + 1 .. offset + limit`` of an athlete's filtered rows
in a stated order, with the athlete's filtered ``total`` and the number of
rows ``returned``. The rank filter is a row-number limit, which Spark applies
inside each input partition before the shuffle (so only ``offset + limit`` rows
per athlete and partition move); totals come from a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

_SCALAR = (
    T.StringType,
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)


def date_bounds(date_col: Column, date_from: str | None, date_to: str | None) -> Column:
    """Inclusive optional bounds on a date; a NULL date fails any bound that is given."""
    cond = F.lit(True)
    if date_from:
        cond = cond & (date_col >= F.lit(date_from).cast("date"))
    if date_to:
        cond = cond & (date_col <= F.lit(date_to).cast("date"))
    return cond


def same_text(c: Column, value: str | None) -> Column:
    """Case-insensitive equality; an empty argument means no filter."""
    if not value:
        return F.lit(True)
    return F.lower(c) == F.lower(F.lit(value))


def tie_breakers(df: DataFrame, used: list[str]) -> list[Column]:
    """Every remaining scalar column, ascending NULLs last, to make an order total."""
    return [
        F.col(f.name).asc_nulls_last()
        for f in df.schema.fields
        if f.name not in used and isinstance(f.dataType, _SCALAR)
    ]


def paginate(
    rows: DataFrame,
    order: list[Column],
    limit: int,
    offset: int = 0,
    keys: tuple[str, ...] = ("athlete_id",),
    columns: list[str] | None = None,
) -> DataFrame:
    """Ranks ``offset+1 .. offset+limit`` per key, with ``total`` and ``returned``."""
    columns = columns or [c for c in rows.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    page = rows.withColumn("rank", F.row_number().over(w)).where(
        (F.col("rank") > offset) & (F.col("rank") <= offset + limit)
    )
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    returned = F.least(F.lit(limit).cast("long"), F.col("total") - F.lit(offset)).cast("int")
    return page.join(totals, list(keys)).select(
        *keys, F.col("rank").cast("int"), "total", returned.alias("returned"), *columns
    )


def paginate_by_number(
    rows: DataFrame,
    order: list[Column],
    page: int,
    page_size: int,
    keys: tuple[str, ...] = ("athlete_id",),
) -> DataFrame:
    """Page ``page`` of ``page_size`` rows per key, clamped to 1 .. max(1, ceil(total / page_size)).

    The clamped page depends on each key's total, so ranks and totals come
    from two windows over the same partitioning (one shuffle).
    """
    whole = Window.partitionBy(*keys)
    ranked = rows.select("*", F.row_number().over(whole.orderBy(*order)).alias("rank"), F.count(F.lit(1)).over(whole).alias("total"))
    pages = F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(page_size)))
    current = F.least(F.greatest(F.lit(page), F.lit(1)), pages)
    first = (current - 1) * page_size
    on_page = ranked.where((F.col("rank") > first) & (F.col("rank") <= first + page_size))
    return on_page.withColumn("page", current.cast("int")).withColumn("page_count", pages.cast("int"))


def select_requested(rows: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """Rows matching a table of requested keys; repeated requests give one row."""
    return rows.join(requests.select(*keys).distinct(), keys, "left_semi")


def ordered_within(rows: DataFrame, keys: list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """A 1-based position per key in a stated order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(name, F.row_number().over(w))


def ordered_head(rows: DataFrame, order: list[Column], n: int = 100) -> DataFrame:
    """Each athlete's first ``n`` rows in order (``n = 0`` keeps all), with ``seq``."""
    ranked = ordered_within(rows, ["athlete_id"], order + tie_breakers(rows, []))
    if n > 0:
        ranked = ranked.where(F.col("seq") <= n)
    return ranked.withColumn("seq", F.col("seq").cast("int"))
