"""Exact tiles (quintiles, deciles) by selection: the rows are counted, never sorted.

A row's tile depends only on where its key lies between the last keys of the
tiles.  These few keys are found from coarse to fine: rows are counted by value,
then, where a tile ends within equal values, by the first characters of the
tie-breaking id, then by id.  Each count looks only at rows beside a tile's end,
so it gets smaller from step to step.  One task puts a column's different values
in order, so columns should hold counts, days or amounts of money, whose values
repeat, and not measurements of any precision.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = 4
#: Sorts after every other text, as nulls do.
LAST = "\U0010ffff"


@dataclass(eq=False)
class Cut:
    """The last key of a tile, as far as it is known."""

    column: int
    rank: int  # among the rows that share ``key``
    key: list = field(default_factory=list)
    whole: bool = False  # all rows that share ``key`` belong to the tile


def _levels(value: Column, tie: Column) -> list[Column]:
    """Parts of a sort key, coarse to fine; each orders rows as the key does."""
    tie = F.coalesce(tie, F.lit(LAST))
    return [value, F.substring(tie, 1, PREFIX), tie]


def _equal(columns: Sequence[Column], key: Sequence) -> Column:
    return reduce(and_, (column == F.lit(part) for column, part in zip(columns, key)))


def _beyond(columns: Sequence[Column], key: Sequence) -> Column:
    """Whether ``columns`` come after ``key``, the first difference deciding."""
    later = F.lit(False)
    for column, part in reversed([*zip(columns, key)]):
        later = (column > F.lit(part)) | ((column == F.lit(part)) & later)
    return later


def tile_cuts(df: DataFrame, columns: Sequence[str], tie: str, tiles: int) -> list[Cut]:
    """The last key of each tile but the last, for every column.

    The driver reads one row for each of them and step.
    """
    rows = df.count()
    size, larger = divmod(rows, tiles)
    cuts = [Cut(c, t * size + min(t, larger)) for c in range(len(columns)) for t in range(1, tiles)] if rows else []
    # The columns' values take a type that holds them all.
    long = df.select(F.posexplode(F.array(*columns)).alias("column", "value"), F.col(tie).alias("tie"))
    levels = _levels(F.col("value"), F.col("tie"))
    names = [f"level{i}" for i in range(len(levels))]
    keyed = long.select("column", *[level.alias(name) for level, name in zip(levels, names)])
    for depth, name in enumerate(names):
        if not (open_cuts := [cut for cut in cuts if not cut.whole]):
            break
        known = ["column", *names[:depth]]
        here = {cut: _equal([F.col(k) for k in known], (cut.column, *cut.key)) for cut in open_cuts}
        counts = keyed.filter(reduce(or_, here.values())).groupBy(*known, name).agg(F.count(F.lit(1)).alias("n"))
        ends = counts.withColumn("upto", F.sum("n").over(Window.partitionBy(*known).orderBy(name)))
        reached = ((F.col("upto") - F.col("n") < cut.rank) & (F.col("upto") >= cut.rank) & held for cut, held in here.items())
        found = ends.filter(reduce(or_, reached)).collect()
        for cut in open_cuts:
            row = next(
                r for r in found if [*r][: depth + 1] == [cut.column, *cut.key] and r.upto - r.n < cut.rank <= r.upto
            )
            cut.key.append(row[name])
            cut.whole = cut.rank == row.upto
            cut.rank -= row.upto - row.n
    return cuts


def with_tiles(df: DataFrame, columns: dict[str, str], tie: str, tiles: int = 5) -> DataFrame:
    """Add a tile number from 1 for each entry ``{new column: numeric column}``.

    Equals ``NTILE(tiles)`` over ``ORDER BY column, tie``, nulls last in ``tie``;
    the columns hold no nulls.  Rows equal in column and ``tie`` get the same
    tile.  ``df`` is read a few times, so pass a table that has been written.
    """
    cuts = tile_cuts(df, list(columns.values()), tie, tiles)
    out = {}
    for number, (new, column) in enumerate(columns.items()):
        levels = _levels(F.col(column), F.col(tie))
        beyond = [_beyond(levels, cut.key).cast("int") for cut in cuts if cut.column == number]
        out[new] = sum(beyond, F.lit(1))
    return df.withColumns(out)
