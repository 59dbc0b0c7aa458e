"""Exact global ranks without funnelling all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
partition.  Instead the rows are range-partitioned on the *full* sort key
(tie-breaks included) and sorted inside each partition, which puts the whole
table in order.  Each row then notes its partition and its place there, the
result is written once, and the running total of partition sizes is added.
The number of partitions follows ``spark.sql.shuffle.partitions``, so no task
grows with the data as long as that setting does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import asc_nulls_last, col
from marketlens.session import written

PLACE = "__rank_place"
PART = "__rank_part"
OFFSET = "__rank_offset"
# monotonically_increasing_id() holds the partition above bit 33 and the row's place below it.
PLACE_BITS = 33


def with_global_rank(df: DataFrame, order: Sequence, rank_col: str, total_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``ORDER BY order ASC NULLS LAST``.

    Rows equal on the whole key get consecutive ranks in an unspecified order,
    so pass a unique key when ranks must repeat exactly.  ``df`` is evaluated
    twice, once to sample the partition boundaries and once to sort.
    ``total_col`` optionally carries the row count, for tiles.
    """
    keys = asc_nulls_last([col(c) for c in order])
    placed = written(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(PLACE, F.monotonically_increasing_id()),
        "rank",
    )
    part = F.shiftright(PLACE, PLACE_BITS)
    # One row per partition: small enough to broadcast and to add up in one task.
    sizes = placed.groupBy(part.alias(PART)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = [F.sum("__n").over(everything).alias(total_col)] if total_col else []
    offsets = sizes.select(PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(OFFSET), *totals)
    place = F.col(PLACE).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (
        placed.withColumn(PART, part)
        .join(F.broadcast(offsets), PART)
        .withColumn(rank_col, F.col(OFFSET) + place + 1)
        .drop(PART, OFFSET, PLACE)
    )


def with_global_ranks(df: DataFrame, ranks: dict[str, Sequence], total_col: str | None = None) -> DataFrame:
    """One rank column per entry of ``ranks``; the rows are sorted once for each."""
    out = df
    for i, (rank_col, order) in enumerate(ranks.items()):
        out = with_global_rank(out, order, rank_col, total_col if i == 0 else None)
    return out


def ntile_of_rank(rank, total, tiles: int = 5) -> Column:
    """``NTILE(tiles)`` from a 1-based rank among ``total`` rows.

    With b = n div k and m = n mod k, the first m tiles hold b + 1 rows and the
    rest b rows, as the SQL function does.
    """
    r = col(rank).cast("long")
    n = col(total).cast("long")
    b = F.floor(n / tiles)
    m = n - b * tiles
    big = m * (b + 1)
    head = F.floor((r - 1) / (b + 1)) + 1
    tail = m + F.floor((r - big - 1) / b) + 1
    return F.when(r <= big, head).otherwise(tail).cast("int")
