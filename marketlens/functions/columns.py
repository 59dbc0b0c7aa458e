"""Column expressions: ordering helpers, calendar keys, text normalisation, hashing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(cols: Iterable) -> list[Column]:
    """Ascending sort keys with nulls after every value (strings compare by code point)."""
    return [col(c).asc_nulls_last() for c in cols]


def nulls_last_key(cols: Iterable) -> Column:
    """A struct that orders rows like ``ORDER BY c1, c2, ... ASC NULLS LAST``.

    Struct comparison puts nulls first, so each column is preceded by its null
    flag: non-null (false) sorts before null (true) and the value only decides
    between non-nulls.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(col(c).isNull().alias(f"n{i}"))
        fields.append(col(c).alias(f"v{i}"))
    return F.struct(*fields)


def strip_spaces(c) -> Column:
    """Remove leading and trailing space characters only; tabs and other white space stay."""
    return F.trim(col(c))


def date_key(c) -> Column:
    """Integer ``yyyymmdd`` of a date or timestamp."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def quarter_label(year, quarter) -> Column:
    """``2018-Q2`` style label."""
    return F.concat(col(year).cast("string"), F.lit("-Q"), col(quarter).cast("string"))


def unit_hash(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as an unsigned integer over 2^32, in [0, 1).

    A deterministic per-row draw: unlike seeded random sampling it does not
    depend on how rows are partitioned, so reruns keep and split the same rows.
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def money_to_double(c) -> Column:
    return col(c).cast("double")
