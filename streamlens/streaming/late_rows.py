"""Side output of the rows a watermarked window aggregation drops as late.

Spark drops late rows inside the stateful operator and does not expose them.
This job runs beside the aggregation on the same input, one micro-batch at a
time: before batch b the watermark is the largest event time of the batches
before b minus the delay, which is what the aggregation uses. After each batch the
largest time so far is logged in a small table next to the target, keyed by batch
id, and late rows are written as slice ``batch=<id>``; both are overwritten when a
batch is retried, so the side table holds every late row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.durations import duration_micros


def start_late_rows(
    stream: DataFrame,
    time: str,
    size: str,
    delay: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the rows whose ``size`` tumbling window ends at or before the watermark.

    Late rows keep their columns and gain ``watermark``, the watermark of their
    micro-batch. Rows with a NULL time are never late.
    """
    size_us = duration_micros(size)
    marks = f"{target}_batch_max"
    interval = F.expr(f"INTERVAL {delay}")

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = None
        if batch_id:
            before = batch.sparkSession.read.parquet(f"{marks}/batch_id={batch_id - 1}")
            # As epoch microseconds: a timestamp round trip through Python would
            # depend on the driver's local time zone.
            latest = before.agg(F.max("max_time")).first()[0]
        # No row is late before a first time is seen; the slice is written all the same, so the table exists.
        wm = F.timestamp_micros(F.lit(latest).cast("long")) - interval
        micros = F.unix_micros(F.col(time))
        end = F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)) + F.lit(size_us))
        late = batch.where(F.col(time).isNotNull() & (end <= wm)).withColumn("watermark", wm)
        late.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        so_far = F.greatest(F.unix_micros(F.max(time)), F.lit(latest).cast("long"))
        batch.agg(so_far.alias("max_time")).write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")

    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(write).start()
