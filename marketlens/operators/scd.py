"""Type-2 slowly changing history rebuilt from dated observations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = _dt.date(9999, 12, 31)


def scd2_versions(
    observations: DataFrame,
    key: str,
    day: str,
    value: str,
    start_col: str = "dw_start_date",
    end_col: str = "dw_end_date",
    open_end: _dt.date = OPEN_END,
) -> DataFrame:
    """Versions of ``value`` per ``key`` from ``(key, day, value)`` observations.

    Equal observations count once.  Per key, observations are ordered by
    ``(day, value)``; the first one and every one whose value differs from the
    observation before it opens a version.  A version starts on its day and
    ends the day before the next version starts, or on ``open_end``.  Both
    ends are inclusive.  With several values on one day every one but the
    highest ends before it starts: such empty versions are kept and match no
    date.  A value that returns after a change opens a new version.

    Observations are first reduced to distinct triples (map-side partial
    aggregation), so a product sold millions of times contributes at most one
    row per day and price to the key-partitioned windows.
    """
    obs = observations.select(key, day, value).distinct()
    w = Window.partitionBy(key).orderBy(F.col(day).asc(), F.col(value).asc_nulls_last())
    changes = (
        obs.withColumn("__prev", F.lag(value).over(w))
        .withColumn("__first", F.row_number().over(w) == 1)
        .filter(F.col("__first") | ~F.col(value).eqNullSafe(F.col("__prev")))
    )
    nxt = F.lead(day).over(w)
    return changes.select(
        key,
        value,
        F.col(day).alias(start_col),
        F.coalesce(F.date_sub(nxt, 1), F.lit(open_end)).alias(end_col),
    )


def drop_empty_versions(versions: DataFrame, start_col: str = "dw_start_date", end_col: str = "dw_end_date") -> DataFrame:
    return versions.filter(F.col(end_col) >= F.col(start_col))
