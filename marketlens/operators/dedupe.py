"""Deterministic de-duplication.

``dropDuplicates`` keeps whichever row a task sees first, so its survivor
depends on file layout.  Here the survivor is fixed by an explicit order.
``row_number() = 1`` over a key-partitioned window lets Spark plan a
``WindowGroupLimit`` on both sides of the shuffle: every map task keeps one
row per key before anything is exchanged, so even a key holding a third of the
rows ships one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.columns import asc_nulls_last
from marketlens.functions.ids import id_text, with_packed_ids

RANK_COL = "__dedupe_rank"


def ranked_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Add ``__dedupe_rank``: 1 for the survivor of each key, 2, 3, ... for the others.

    ``order`` defaults to every column in schema order, ascending, nulls last.
    Null keys group together.
    """
    order = list(order) if order is not None else list(df.columns)
    w = Window.partitionBy(*keys).orderBy(*asc_nulls_last(order))
    return df.withColumn(RANK_COL, F.row_number().over(w))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order`` (default: all columns, nulls last).

    Rows of a key do not differ in the key, so it takes no part in the order and its ids can move packed.
    """
    order = [c for c in (df.columns if order is None else order) if c not in keys] or list(keys)
    first = ranked_within_key(with_packed_ids(df, keys), keys, order).filter(F.col(RANK_COL) == 1).drop(RANK_COL)
    texts = {f.name for f in df.schema if f.dataType == StringType()}
    return first.withColumns({k: id_text(first, k) for k in keys if k in texts})


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) kept once; partial aggregation before the shuffle."""
    return df.distinct()


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None, count_col: str = "duplicate_count") -> DataFrame:
    """Groups of rows equal on ``cols`` (nulls equal) occurring more than once, with their size."""
    cols = list(cols) if cols is not None else list(df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)
