"""Keep the first copy of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per non-NULL ``key``: a row with the smallest ``order_by`` (arrival order).

    On a stream this is ``dropDuplicates``: the state store remembers every key
    seen, so a key that arrives again in a later micro-batch is dropped and the
    first arrival wins. On a table the same result is a ``min_by`` aggregate,
    which combines map-side, so a heavily repeated key does not load one task.
    """
    rows = df.where(F.col(key).isNotNull())
    if df.isStreaming:
        return rows.dropDuplicates([key])
    others = [c for c in df.columns if c != key]
    first = rows.groupBy(key).agg(
        F.min_by(F.struct(*others), F.col(order_by)).alias("_first")
    )
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in others]).select(
        *df.columns
    )
