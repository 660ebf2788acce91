"""Changes of the daily item totals, sent on as purchases arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.plans.purchases import purchases
from streamlens.sinks.tables import append_to_table
from streamlens.streaming.run import day_number, replay_job

_KEYS = ["arrival_batch", "day", "part", "item"]
_CHANGE = ["arrival_batch", "day", "Products", "previousQuantity", "totalQuantity"]
_PARTS = 32  # of the items of a day; each keeps its totals together


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Quantities summed within each part of the input, so a frequent item sends few rows to its state."""
    for batch in batches:
        yield batch.groupby(_KEYS, dropna=False, as_index=False)[["quantity", "filled"]].sum()


def _changed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The new totals of some items of a day, where they are the first or others than before."""
    totals = dict(zip(*state.get, strict=True)) if state.exists else {}
    added = pd.concat(batches).groupby("item", dropna=False)
    added = added.agg({"arrival_batch": "max", "quantity": "sum", "filled": "sum"})
    changes = []
    for item, latest, quantity, filled in added.itertuples():
        item = None if pd.isna(item) else item
        before = totals.get(item)
        total = (before or 0) + quantity if filled else before
        if item not in totals or total != before:
            changes.append((latest, key[0], item, before, total))
        totals[item] = total
    state.update((list(totals), list(totals.values())))
    if changes:
        changes = pd.DataFrame(changes, columns=_CHANGE, dtype=object)
        yield changes.astype({c: "Int64" for c in _CHANGE if c != "Products"})


def total_changes(stream: DataFrame) -> DataFrame:
    """The daily item totals that each micro-batch of purchases changed, with the totals before.

    Late purchases change the total of their own day. Rows without a time are left out. ``arrival_batch`` is
    that of the micro-batch.
    """
    quantity = F.col("quantity").cast("bigint")
    timed = stream.where(F.col("time").isNotNull()).select(
        "arrival_batch", day_number("time").alias("day"), F.pmod(F.xxhash64("item"), F.lit(_PARTS)).cast("int").alias("part"),
        "item", F.coalesce(quantity, F.lit(0)).alias("quantity"), quantity.isNotNull().cast("bigint").alias("filled"),
    )
    added = timed.mapInPandas(_added, timed.schema)
    changes = added.groupBy("day", "part").applyInPandasWithState(
        _changed,
        "arrival_batch int, day int, Products string, previousQuantity bigint, totalQuantity bigint",
        "items array<string>, totals array<bigint>", "append", GroupStateTimeout.NoTimeout,
    )
    start = F.col("day").cast("bigint") * 86_400
    return changes.select(
        "arrival_batch", F.timestamp_seconds(start).alias("StartingDay"),
        F.timestamp_seconds(start + 86_400).alias("EndingDay"), "Products", "previousQuantity", "totalQuantity",
    )


def start_total_changes(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the changes of each micro-batch to a table, each once; the totals stay in the checkpoint."""
    return append_to_table(total_changes(stream), target, checkpoint, trigger)


def daily_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchases, one micro-batch per arrival batch; returns all changes of daily totals."""
    job = replay_job(
        spark, purchases(spark, data_dir), "arrival_batch",
        lambda s, d: start_total_changes(s, f"{d}/table", f"{d}/checkpoint"), "total-changes",
    )
    return spark.read.parquet(f"{job}/table")


# ---- SQL of the expected result (DuckDB, tables as views), for checking the results ----

DAILY_TOTAL_CHANGES_SQL = """
WITH added AS (
    SELECT arrival_batch, date_trunc('day', time) AS day, item, sum(quantity) AS quantity
    FROM purchases WHERE time IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT *, sum(quantity) OVER so_far AS total, row_number() OVER so_far AS nth
    FROM added WINDOW so_far AS (PARTITION BY day, item ORDER BY arrival_batch)),
steps AS (
    SELECT *, lag(total) OVER (PARTITION BY day, item ORDER BY arrival_batch) AS before FROM totals)
SELECT arrival_batch, day AS StartingDay, day + INTERVAL 1 DAY AS EndingDay, item AS Products,
       before::BIGINT AS previousQuantity, total::BIGINT AS totalQuantity
FROM steps WHERE nth = 1 OR total IS DISTINCT FROM before
"""
