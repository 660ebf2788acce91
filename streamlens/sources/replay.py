"""Replay a bounded table as a stream of ordered micro-batches.

The table is written once, in one distributed job, as one Parquet slice per
value of a batch column. Rows are range-partitioned by (batch value, row hash)
first, so each task writes one or two slices and a large slice is spread over
many tasks: the file count stays near the task count instead of tasks times
slices. A file is read by one task, so a large slice gets a file for each core. A streaming file source watches a feed folder; the
slices are moved into it one at a time, and after each move the running query
processes everything available, so micro-batch k holds exactly the k-th
smallest batch value's rows. Moving a slice is a single directory rename on
the shared file system (atomic on HDFS and local disks), so a trigger sees
either the whole slice or none of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_SLICE = "_slice"
_FILE_ROWS = 10_000  # at least, where a slice has several files


class Replay:
    """A table staged as ordered slices, fed to streaming queries slice by slice."""

    def __init__(self, spark: SparkSession, df: DataFrame, batch_col: str, root: str):
        self.spark = spark
        self.schema = df.schema
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging"
        self.feed = f"{self.root}/feed"
        spread = df.repartitionByRange(self._files(df, batch_col), F.col(batch_col), F.xxhash64(*df.columns))
        spread.withColumn(_SLICE, F.col(batch_col)).write.partitionBy(_SLICE).parquet(
            self.staging
        )
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._fs.mkdirs(self._path(self.feed))
        self.slices = self._list_slices()
        if not self.slices:  # an empty table is one micro-batch without rows, so that jobs still give a result
            df.limit(0).write.parquet(f"{self.staging}/{_SLICE}=0")
            self.slices = [0]

    def _files(self, df: DataFrame, batch_col: str) -> int:
        """How many files to write: one per core and slice, but fewer if they would be small."""
        rows, slices = df.agg(F.count("*"), F.approx_count_distinct(batch_col)).first()
        cores = self.spark.sparkContext.defaultParallelism
        return max(min(slices * cores, rows // _FILE_ROWS), min(cores, slices), 1)

    def _list_slices(self) -> list[int]:
        values = []
        for status in self._fs.listStatus(self._path(self.staging)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_SLICE + "="):
                values.append(int(name.split("=", 1)[1]))
        return sorted(values)

    def size(self) -> int:
        """Bytes of the staged table."""
        return self._fs.getContentSummary(self._path(self.staging)).getLength()

    def stream(self, **options: str) -> DataFrame:
        """The streaming DataFrame of the replayed rows (the table's columns).

        The file source lists the feed at every trigger. Above
        ``spark.sql.sources.parallelPartitionDiscovery.threshold`` folders Spark
        lists them with a job per trigger, so the threshold is raised to the
        number of slices: one driver-side listing of the slice folders is cheaper.
        """
        key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
        if int(self.spark.conf.get(key, "32")) <= len(self.slices):
            self.spark.conf.set(key, str(len(self.slices) + 1))
        reader = self.spark.readStream.schema(self.schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.parquet(f"{self.feed}/*")

    def publish(self, value: int) -> bool:
        """Move the slice of one batch value into the feed; False if it has none."""
        src = self._path(f"{self.staging}/{_SLICE}={value}")
        if not self._fs.exists(src):
            return False
        return bool(self._fs.rename(src, self._path(f"{self.feed}/{value:012d}")))


def run_in_batches(
    query: StreamingQuery | Sequence[StreamingQuery],
    replays: Sequence[Replay],
    values: Iterable[int] | None = None,
) -> int:
    """Feed the replays' slices in batch-value order, one micro-batch per value.

    For each value every replay publishes its slice, then each query processes
    all available input before the next value is published, so queries reading
    the same feed see the same micro-batches. Returns the number of values fed.
    The queries are left running; stop them when done.
    """
    queries = [query] if isinstance(query, StreamingQuery) else list(query)
    if values is None:
        values = sorted({v for r in replays for v in r.slices})
    fed = 0
    for value in values:
        published = [r.publish(value) for r in replays]
        if any(published):
            for q in queries:
                q.processAllAvailable()
            fed += 1
    return fed
