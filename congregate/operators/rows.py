"""Row selection per key: newest landing, best candidate, first/last non-NULL value.

All of these are written as aggregates (``max_by`` over a struct of the whole
row, ordered by a struct of sort keys) rather than as ``row_number`` windows.
An aggregate is combined map-side before the shuffle, so a key that holds a
third of all rows still sends only one row per input partition across the
network, and no single task has to sort a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Newest landing of a raw record: greatest extraction time, then generation, then loader row id.
ENVELOPE_ORDER = ("_extracted_at", "_generation_id", "_raw_id")
# Newest landing of an exported row: greatest extraction time, then loader row id.
EXPORT_ORDER = ("_extracted_at", "_raw_id")


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (lexicographic).

    Ordering values should be non-NULL; NULL sorts lowest.  The result keeps
    every column of ``df`` and its column order.
    """
    columns = df.columns
    payload = F.struct(*[F.col(c) for c in columns if c not in keys])
    picked = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*_cols(order))).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in columns])


def newest_landing(df: DataFrame, key: str = "id", order: Sequence[str] = ENVELOPE_ORDER) -> DataFrame:
    """Each record once, as its newest landing."""
    return greatest_per_key(df, [key], order)


def last_non_null(value: Column, order: Sequence[Column]) -> Column:
    """Aggregate: the value at the greatest ``order`` among rows where the value is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))


def first_non_null(value: Column, order: Sequence[Column]) -> Column:
    """Aggregate: the value at the least ``order`` among rows where the value is not NULL."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(*order)))
