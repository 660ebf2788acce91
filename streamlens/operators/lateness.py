"""Watermark semantics of a micro-batch stream, computed on the bounded input table.

A stream fed one micro-batch per value of a batch column has, before batch b,
the watermark ``max(time over batches < b) - delay``. A row is late, and a
watermarked window aggregation drops it, when its window end is at or before
the watermark of its batch. At the end the watermark is ``max(time) - delay``
and only windows ending at or before it have been emitted.

These functions reproduce exactly that outcome from the whole table (for
backfills, audits and tests of the streaming job) without running the stream.
The per-batch table has one row per micro-batch, a few bytes each; adaptive
execution broadcasts it by its measured size, or splits large batches of a
shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.durations import duration_micros


def _interval(delay: str) -> Column:
    return F.expr(f"INTERVAL {delay}")


def batch_watermarks(df: DataFrame, time: str, batch: str, delay: str) -> DataFrame:
    """One row per batch value: ``batch`` and the ``watermark`` in force before it.

    NULL until some earlier batch has a non-NULL time.
    """
    per_batch = df.groupBy(batch).agg(F.max(time).alias("_batch_max"))
    earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        batch, (F.max("_batch_max").over(earlier) - _interval(delay)).alias("watermark")
    )


def final_watermark(df: DataFrame, time: str, delay: str) -> Column:
    """The watermark after the last batch, as a scalar-subquery column."""
    return df.agg((F.max(time) - _interval(delay)).alias("wm")).scalar()


def _window_end(time: str, size: str) -> Column:
    size_us = duration_micros(size)
    if size_us is None:
        return F.window(time, size).end
    micros = F.unix_micros(F.col(time))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)) + F.lit(size_us))


def late_rows(df: DataFrame, time: str, batch: str, size: str, delay: str) -> DataFrame:
    """The input rows a ``delay`` watermark drops from ``size`` tumbling windows.

    Returns the rows with a ``watermark`` column: the watermark of their batch.
    Rows with a NULL time are never late.
    """
    marks = batch_watermarks(df, time, batch, delay)
    joined = df.join(marks, batch)
    return joined.where(
        F.col(time).isNotNull() & (_window_end(time, size) <= F.col("watermark"))
    )


def finalized_window_totals(
    df: DataFrame,
    time: str,
    batch: str,
    size: str,
    delay: str,
    keys: Sequence[str],
    value: str | None,
    start: str,
    end: str,
    total: str,
) -> DataFrame:
    """Per tumbling window and keys, the total an append-mode watermarked stream emits.

    Late rows are left out, and only windows the final watermark has closed are
    returned. Rows are first combined per (batch, window, keys) so that the
    watermark join runs on partial totals rather than on every input row.
    """
    size_us = duration_micros(size)
    rows = df.where(F.col(time).isNotNull())
    micros = F.unix_micros(F.col(time))
    win = micros - F.pmod(micros, F.lit(size_us))
    part = F.count(F.lit(1)) if value is None else F.sum(F.col(value).cast("long"))
    partial = rows.groupBy(batch, win.alias("_start"), *keys).agg(part.alias("_part"))
    marks = batch_watermarks(df, time, batch, delay)
    kept = partial.join(marks, batch).where(
        F.col("watermark").isNull()
        | (F.timestamp_micros(F.col("_start") + F.lit(size_us)) > F.col("watermark"))
    )
    out = kept.groupBy("_start", *keys).agg(F.sum("_part").alias(total))
    closed = F.timestamp_micros(F.col("_start") + F.lit(size_us)) <= final_watermark(
        df, time, delay
    )
    return out.where(closed).select(
        F.timestamp_micros("_start").alias(start),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias(end),
        *keys,
        total,
    )
