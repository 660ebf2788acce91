"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """For each non-NULL key, ``values`` of the row with the greatest ``order_by``.

    A NULL value on the latest row wins over earlier non-NULL values. ``max_by``
    is associative, so applying it to batches one after another, to the union
    of a stored table and a new batch, or to the whole input gives one answer.
    """
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
