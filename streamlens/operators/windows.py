"""Event-time window totals, leaderboards and per-window top-k.

Windows are half-open ``[start, end)`` and aligned to the UTC epoch; rows with a
NULL time are left out and empty windows give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.durations import duration_micros


def _total(value: str | None) -> Column:
    """Partial total of one group: 64-bit sum of ``value``, or a row count."""
    if value is None:
        return F.count(F.lit(1))
    return F.sum(F.col(value).cast("long"))


def window_totals(
    df: DataFrame,
    time: str,
    value: str | None,
    size: str,
    slide: str | None = None,
    keys: Sequence[str] = (),
    start: str = "Start",
    end: str = "End",
    total: str = "totalQuantity",
) -> DataFrame:
    """Total of ``value`` (a row count when ``value`` is None) per window and keys.

    On a stream this is Spark's native ``window()`` aggregation, which expands
    each row into ``size / slide`` windows and combines them map-side. On a
    bounded table with a sliding window, rows are first summed per slide-long
    pane and only the pane totals are fanned out to the windows that contain
    them, so the fan-out costs (panes x keys) rows instead of (rows x windows).
    """
    slide = slide or size
    rows = df.where(F.col(time).isNotNull())
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    pane_split = (
        not df.isStreaming
        and size_us is not None
        and slide_us is not None
        and size_us != slide_us
        and size_us % slide_us == 0
    )
    if not pane_split:
        w = F.window(time, size, slide) if slide != size else F.window(time, size)
        return rows.groupBy(w.alias("_w"), *keys).agg(_total(value).alias(total)).select(
            F.col("_w.start").alias(start),
            F.col("_w.end").alias(end),
            *keys,
            total,
        )

    micros = F.unix_micros(F.col(time))
    pane = micros - F.pmod(micros, F.lit(slide_us))
    panes = rows.groupBy(pane.alias("_pane"), *keys).agg(_total(value).alias("_part"))
    fan = F.explode(F.sequence(F.lit(0), F.lit(size_us // slide_us - 1))).alias("_k")
    starts = panes.select("*", fan).withColumn(
        "_start", F.col("_pane") - F.col("_k") * F.lit(slide_us)
    )
    out = starts.groupBy("_start", *keys).agg(F.sum("_part").alias(total))
    return out.select(
        F.timestamp_micros("_start").alias(start),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias(end),
        *keys,
        total,
    )


def leaderboard(
    df: DataFrame,
    time: str,
    key: str,
    value: str,
    size: str,
    slide: str | None = None,
    start: str = "Start",
    end: str = "End",
    key_name: str = "Products",
    total: str = "totalQuantity",
) -> DataFrame:
    """Total of ``value`` per window and key (NULL key a group), best first in each window."""
    board = window_totals(
        df.withColumnRenamed(key, key_name) if key != key_name else df,
        time,
        value,
        size,
        slide,
        keys=[key_name],
        start=start,
        end=end,
        total=total,
    )
    return sort_board(board, start, total, key_name)


def sort_board(board: DataFrame, start: str, total: str, key: str) -> DataFrame:
    """Order by window start, then total descending (NULL totals last), key as tie-break.

    A global sort is only valid after a complete-mode aggregation on a stream.
    """
    return board.orderBy(F.col(start), F.col(total).desc_nulls_last(), F.col(key))


def top_per_window(
    board: DataFrame,
    group: Sequence[str],
    key: str,
    total: str,
    k: int = 1,
    rank_name: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``; ties are all kept.

    Rank is 1 + the number of rows of the group with a strictly greater total;
    rows with a NULL total get no rank. The ranking runs in two stages so that
    no group is ranked in a single task: rows are first ranked within
    (group, hash bucket of the key) and only each bucket's top ``k`` survive;
    a row in the group's top ``k`` is always in its bucket's top ``k``, so the
    final rank over the survivors is exact. Works on a batch table or on one
    micro-batch (streams reject ranking functions).
    """
    ranked = board.where(F.col(total).isNotNull())
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets))
    in_bucket = Window.partitionBy(*group, bucket).orderBy(F.col(total).desc())
    survivors = ranked.withColumn("_r", F.rank().over(in_bucket)).where(F.col("_r") <= k)
    in_group = Window.partitionBy(*group).orderBy(F.col(total).desc())
    name = rank_name or "_rank"
    out = survivors.withColumn(name, F.rank().over(in_group)).where(F.col(name) <= k)
    out = out.drop("_r")
    return out if rank_name else out.drop(name)
