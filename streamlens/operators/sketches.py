"""Approximate distinct counts, quantiles and heavy hitters.

All are mergeable aggregates (HyperLogLog++ and Greenwald-Khanna summaries)
that combine map-side and run in streaming aggregations as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, rsd: float = 0.01) -> Column:
    """Estimated number of distinct non-NULL values, relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(
    col: Column | str, probs: Sequence[float], accuracy: int = 10_000
) -> list[Column]:
    """Values present in ``col`` whose rank is within ``1/accuracy`` of ``q * N``."""
    q = F.percentile_approx(col, list(probs), accuracy)
    return [q.getItem(i) for i in range(len(probs))]


def heavy_hitters(
    df: DataFrame, key: str, support: float, key_name: str, count_name: str
) -> DataFrame:
    """Keys holding at least ``support`` of the rows with a non-NULL key, with counts.

    Counts are combined map-side per key, so the shuffle carries one partial
    count per key and input partition; the share is taken against the total
    row count, computed once as a scalar subquery.
    """
    rows = df.where(F.col(key).isNotNull())
    n = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) >= F.lit(support) * n).select(
        F.col(key).alias(key_name), count_name
    )
