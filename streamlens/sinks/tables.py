"""File tables as stream targets: append-only tables and replaced snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger) if trigger else w


def append_to_table(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each new result row once to a Parquet table at ``path``.

    The file sink commits every micro-batch in its own log, so a batch retried
    after a failure, or re-run after a restart, is never written twice.
    """
    return _writer(df, checkpoint, "append", trigger).format("parquet").start(path)


def snapshot_to_table(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Replace the snapshot under ``path`` with the full result after each micro-batch.

    For complete-mode aggregations, whose every batch carries the whole answer. Each
    snapshot is a folder of its own, so :func:`read_snapshot` never finds a part of
    one. ``shape`` can reshape the result first, for example join it to a table. The last two of a run stay, for readers that still hold the one before.
    """
    written: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{path}/snapshot-{batch_id:012d}-{uuid.uuid4().hex[:12]}")
        (shape(batch) if shape else batch).write.parquet(written[-1])
        if len(written) > 2:
            old, fs = _folder(batch.sparkSession, written.pop(0))
            fs.delete(old, True)

    return _writer(df, checkpoint, "complete", trigger).foreachBatch(replace).start()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot under ``path``."""
    root, fs = _folder(spark, path)
    found = [str(s.getPath().toString()) for s in fs.listStatus(root)]
    complete = [f for f in found if fs.exists(_folder(spark, f"{f}/_SUCCESS")[0])]
    return spark.read.parquet(max(complete))


def _folder(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as Hadoop's objects."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(context._jsc.hadoopConfiguration())


def for_each_batch(
    df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write(batch, batch_id)`` for each micro-batch; a retried one comes again with the same id."""
    return _writer(df, checkpoint, mode, trigger).foreachBatch(write).start()


def append_batches(
    df: DataFrame,
    path: str,
    checkpoint: str,
    shape: Callable[[DataFrame, int], DataFrame] | None = None,
    mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each micro-batch (optionally reshaped with its id) as its own table slice.

    Slice ``batch=<id>`` is overwritten when a batch is retried, so the table
    holds every batch exactly once. Read it back with ``spark.read.parquet``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch, batch_id) if shape else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return for_each_batch(df, write, checkpoint, trigger, mode)
