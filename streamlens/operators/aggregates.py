"""Running aggregates over everything seen so far (complete-mode friendly)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import lenient_int


def running_count(df: DataFrame, name: str = "NumberOfLines") -> DataFrame:
    """One row: the number of rows, whatever they hold."""
    return df.agg(F.count(F.lit(1)).alias(name))


def running_sum(df: DataFrame, col: str, name: str = "SumOfInputNumbers") -> DataFrame:
    """One row: 64-bit sum of the lenient integers of ``col``; unparsable rows are skipped."""
    return df.agg(F.sum(lenient_int(col).cast("long")).alias(name))


def running_aggregate(
    df: DataFrame, col: str, fn: Callable[[Column], Column], name: str
) -> DataFrame:
    """One row: a caller-chosen aggregate (mean, min, max, ...) of the lenient integers."""
    return df.agg(fn(lenient_int(col)).alias(name))


def running_number_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, sum, mean, minimum and maximum of the lines that read as integers."""
    n = lenient_int(col)
    return df.select(n.alias("_n")).agg(
        F.count("_n").alias("numbers"),
        F.sum(F.col("_n").cast("long")).alias("SumOfInputNumbers"),
        F.avg("_n").alias("mean_number"),
        F.min("_n").alias("min_number"),
        F.max("_n").alias("max_number"),
    )


def running_count_by(
    df: DataFrame, keys: Sequence[str], count_name: str = "count"
) -> DataFrame:
    """Rows per distinct key (exact values; NULL is a group of its own).

    Partial aggregation combines rows map-side, so a key holding a large share
    of the rows costs one shuffled row per input partition, not one per row.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def count_and_total_by(
    df: DataFrame, key: str, value: str, count_name: str, total_name: str
) -> DataFrame:
    """Rows and 64-bit total of ``value`` per key (NULL values skipped, NULL key a group)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.col(value).cast("long")).alias(total_name),
    )
