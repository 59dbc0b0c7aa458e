"""Ids in half the room: long builds exchange little else than 32-character ids.

An id of 32 hexadecimal digits is packed into its 16 bytes.  Every other text is
kept as it is behind a mark, so any id can be packed, equal ids stay equal and
the text comes back unchanged.  Packed ids do not sort like their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

DIGEST_BYTES = 16
#: Longer than any packed digest.
MARK = bytes(DIGEST_BYTES + 1)
ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id")


def packed_id(text: Column) -> Column:
    digest = text.rlike(r"^[0-9a-f]{32}\z")
    return F.when(digest, F.unhex(text)).otherwise(F.concat(F.lit(MARK), text.cast("binary")))


def with_packed_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """``df`` with its id columns packed, or those among ``columns``; packed ones stay as they are."""
    texts = [f.name for f in df.schema if f.name in ID_COLUMNS and f.name in columns and isinstance(f.dataType, StringType)]
    return df.withColumns({c: packed_id(F.col(c)) for c in texts})


def with_id_texts(df: DataFrame) -> DataFrame:
    """``df`` with the text of all its id columns."""
    return df.withColumns({c: id_text(df, c) for c in ID_COLUMNS if c in df.columns})


def id_text(df: DataFrame, name: str) -> Column:
    """The text of an id column of ``df``, packed or not."""
    c = F.col(name)
    if not isinstance(df.schema[name].dataType, BinaryType):
        return c
    text = F.substring(c, len(MARK) + 1, 2**31 - 1).cast("string")
    return F.when(F.length(c) == DIGEST_BYTES, F.lower(F.hex(c))).otherwise(text).alias(name)
