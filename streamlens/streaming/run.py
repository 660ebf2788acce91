"""Run a streaming job over a table replayed one micro-batch per batch value."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.session import new_work_dir
from streamlens.sources.replay import Replay, run_in_batches

JobStarter = Callable[[DataFrame, str], StreamingQuery]


def replay_job(
    spark: SparkSession,
    table: DataFrame,
    batch_col: str,
    start: JobStarter,
    purpose: str,
) -> str:
    """Stage ``table`` by ``batch_col``, start ``start(stream, job_dir)`` and feed it.

    The job gets a fresh folder for its checkpoint and targets. Every slice is
    fed as one micro-batch, in increasing batch order; the query is stopped at
    the end (or on error) and the job folder is returned for reading results.
    """
    return replay_jobs(spark, [table], batch_col, start, purpose)


def replay_jobs(
    spark: SparkSession, tables: Sequence[DataFrame], batch_col: str, start: Callable[..., StreamingQuery], purpose: str
) -> str:
    """:func:`replay_job` for several tables: ``start(*streams, job_dir)``."""
    root = new_work_dir(spark, purpose)
    replays = [Replay(spark, table, batch_col, f"{root}/input-{k}") for k, table in enumerate(tables)]
    with state_partitions(spark, sum(r.size() for r in replays)):
        query = start(*(r.stream() for r in replays), f"{root}/job")
    try:
        run_in_batches(query, replays)
    finally:
        query.stop()
    return f"{root}/job"


@contextmanager
def state_partitions(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Queries started inside deal their state over partitions that suit their input.

    Each partition costs a state file per micro-batch and is never merged with others, so
    small inputs get one per core, larger ones one per 64 MB, up to the session's number of
    shuffle partitions. A query keeps its number for life.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    fitting = max(spark.sparkContext.defaultParallelism, input_bytes >> 26)
    spark.conf.set(key, str(min(int(before), fitting)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def one_watermark(spark: SparkSession) -> Iterator[None]:
    """Queries started inside drop late rows by the watermark of the current batch.

    By default, so that stateful operators can be chained, Spark drops rows by the
    watermark of the batch before, which lets some late rows in when batches follow
    each other at once. A query keeps the setting that it started with.
    """
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, not as objects of the executors' heaps.

    For state that grows with all input ever seen. Only the changes of a micro-batch are written to the
    checkpoint at its end, and keys aren't looked up once more just to count them. A query keeps its
    provider for life.
    """
    store = "spark.sql.streaming.stateStore"
    wanted = {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{store}.rocksdb.trackTotalNumberOfRows": "false",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def day_number(col: str) -> F.Column:
    """Days since the epoch of a timestamp: a batch column for replaying by day."""
    return F.floor(F.unix_seconds(F.col(col)) / F.lit(86_400)).cast("int")
