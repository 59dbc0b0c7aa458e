"""Point-in-time lookup: the version of a key that was current on a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_on_day(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    carry: Sequence[str],
    start_col: str = "dw_start_date",
    end_col: str = "dw_end_date",
    how: str = "inner",
) -> DataFrame:
    """Attach ``carry`` columns of the version with ``start <= day <= end`` to each row.

    A direct range join compares every row of a key with every version of that
    key, and a best-selling product would put all of its sales into one join
    task.  Instead the distinct ``(key, day)`` pairs, at most one per key and
    calendar day, are resolved against the versions first, and the rows then
    take their version through an equi-join on ``(key, day)``, which spreads a
    hot key over all of its days.  Versions must not overlap (empty versions
    never match).
    """
    pairs = rows.select(key, day).distinct()
    extra = [c for c in carry if c not in (start_col, end_col)]
    v = versions.select(F.col(key).alias("__vk"), start_col, end_col, *extra)
    resolved = pairs.join(
        v,
        (pairs[key] == v["__vk"]) & pairs[day].between(v[start_col], v[end_col]),
        "inner",
    ).select(key, day, *carry)
    return rows.join(resolved, [key, day], how)
