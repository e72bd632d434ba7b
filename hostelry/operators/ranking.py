"""Positions in a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Here the rows are range-partitioned on the sort keys and sorted
within each partition; each row's position is its index inside its partition
plus the number of rows in all earlier partitions.  Both are read from one
written copy of the sorted rows: range boundaries come from a sample, so two
runs of the same shuffle may cut the rows differently.  Only one count per
partition reaches the broadcast side, so the plan scales with the cluster.
The keys must end with a unique tie-breaker so the order is total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.session import materialize

_LOW_BITS = 33


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None,
                    columns: list[Column | str] | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    With ``columns`` only these are kept, and only these and the sort keys are
    shuffled.
    """
    n = partitions or _partitions(df)
    ordered = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order).select(*(columns or ["*"]))
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_local", F.monotonically_increasing_id()
                                      - F.shiftleft(F.col("_pid").cast("bigint"), _LOW_BITS)), "positions")
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_pid", "_local", "_offset"))


def listed(df: DataFrame, order: list[Column], *columns: Column | str) -> DataFrame:
    """``position`` under ``order``, and ``columns``."""
    rows = global_position(df, order, columns=list(columns))
    return rows.select("position", *(c for c in rows.columns if c != "position"))


def first_page(df: DataFrame, order: list[Column], page, limit, *columns: Column | str) -> DataFrame:
    """The rows that ``paginate`` would take from the whole list, without sorting or numbering that list.

    Spark keeps the best rows of every task only, so the rest is never shuffled.
    """
    offset, size = _page(page, limit)
    rows = df.orderBy(*order).offset(offset).limit(size).withColumn(
        "position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset).cast("bigint"))
    return rows.select("position", *columns)


def paginate(df: DataFrame, page=None, limit=None, position: str = "position",
             default_limit: int = 20, max_limit: int = 100) -> DataFrame:
    """One page of a positioned list.

    A limit of 0 or one that is not a number takes the default, and limits
    above ``max_limit`` are capped; a page of 0 or not a number is page 1.
    The page holds positions offset + 1 to offset + limit.
    """
    offset, size = _page(page, limit, default_limit, max_limit)
    return df.filter((F.col(position) > offset) & (F.col(position) <= offset + size))


def _page(page, limit, default_limit: int = 20, max_limit: int = 100) -> tuple[int, int]:
    """(rows before the page, rows on it)."""
    size, number = _as_int(limit), _as_int(page)
    size = default_limit if not size or size <= 0 else min(size, max_limit)
    return (max(number or 1, 1) - 1) * size, size


def _as_int(v):
    try:
        return int(str(v).strip())
    except (TypeError, ValueError):
        return None
