"""Keyed tables: the latest row per key of a stream.

Micro-batches are appended to a plain Parquet table, each once, and :func:`read_keyed` takes the latest row
of each key. The order of arrival never matters: the row with the greatest ordering value wins, even when it
arrived first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.upsert import latest_by_key
from streamlens.sinks.tables import append_to_table


def upsert_by_key(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add the rows of each micro-batch to the keyed table at ``path``.

    ``order_by`` columns must be unique per key; the greatest wins, compared
    across all batches, and a NULL value on the winning row replaces an earlier
    value. Rows with a NULL key are not stored.
    """
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return append_to_table(df.select(*dict.fromkeys([*keys, *order_by, *values])), path, checkpoint, trigger)


def read_keyed(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """The current content of a keyed table: ``keys`` and ``values``, one row per key."""
    return latest_by_key(spark.read.parquet(path), keys, order_by, values)


def upsert_cassandra(
    df: DataFrame,
    keyspace: str,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a Cassandra table whose primary key is ``keys``.

    Needs the Spark Cassandra connector on the classpath. Within a batch the
    latest row per key is kept; across batches Cassandra's insert-is-upsert
    makes the later write win.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(batch, keys, order_by, values)
        (
            latest.write.format("org.apache.spark.sql.cassandra")
            .options(keyspace=keyspace, table=table)
            .mode("append")
            .save()
        )

    w = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(upsert).start()
