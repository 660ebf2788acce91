"""Row-by-row delivery with an open/process/close writer.

Spark opens one writer per partition and micro-batch on the executors. Values are bound, never pasted into
statement text, so names with quotes are safe, and a batch delivered again writes the same rows again.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class RowWriter:
    """Inserts the rows of a partition, some thousand at a time.

    Rows whose key (the first column) is NULL are rejected. Writers for a certain target define
    ``connect``, ``insert`` and ``disconnect``.
    """

    def __init__(self, columns: Sequence[str], batch_rows: int = 5_000):
        self.columns, self.batch_rows = list(columns), batch_rows

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.pending: list[tuple] = []
        self.rejected = 0
        self.connect(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        values = tuple(row[c] for c in self.columns)
        if values[0] is None:
            self.rejected += 1
            return
        self.pending.append(values)
        if len(self.pending) >= self.batch_rows:
            self.insert(self.pending)
            self.pending = []

    def close(self, error) -> None:
        try:
            if error is None and self.pending:
                self.insert(self.pending)
        finally:
            self.disconnect()


class FileRowWriter(RowWriter):
    """Writes each partition of a micro-batch to a Parquet file of its own, replaced when the batch is retried.

    ``types`` maps columns to their Arrow types. :func:`read_written_rows` reads the files.
    """

    def __init__(self, path: str, types: dict, batch_rows: int = 5_000):
        super().__init__(list(types), batch_rows)
        self.path, self.types = path, types

    def connect(self, partition_id: int, epoch_id: int) -> None:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs

        path = "/" + self.path[len("file:"):].lstrip("/") if self.path.startswith("file:") else self.path
        filesystem, root = fs.FileSystem.from_uri(path)
        filesystem.create_dir(f"{root}/epoch={epoch_id}", recursive=True)
        self.schema = pa.schema([*self.types.items(), ("place", pa.int64())])
        self.file = pq.ParquetWriter(
            f"{root}/epoch={epoch_id}/part-{partition_id:05d}.parquet", self.schema, filesystem=filesystem
        )
        self.written = 0

    def insert(self, rows: list[tuple]) -> None:
        import pyarrow as pa

        places = range(self.written, self.written + len(rows))
        self.file.write_table(pa.table([*map(list, zip(*rows, strict=True)), list(places)], schema=self.schema))
        self.written += len(rows)

    def disconnect(self) -> None:
        self.file.close()


def read_written_rows(spark: SparkSession, path: str, key: str, values: Sequence[str]) -> DataFrame:
    """One row per key of what :class:`FileRowWriter` wrote: the last one of the latest micro-batch.

    If several partitions of that batch hold the key, the row comes from any of them.
    """
    # Imported here: this module is shipped to executors by value and must not make them import the package.
    from streamlens.operators.upsert import latest_by_key

    return latest_by_key(spark.read.parquet(path), [key], ["epoch", "place"], values)


class CassandraRowWriter(RowWriter):
    """Writes to a Cassandra table; an INSERT there replaces the row with the same primary key.

    Needs the ``cassandra-driver`` package on the executors.
    """

    def __init__(self, hosts: Sequence[str], keyspace: str, table: str, columns: Sequence[str]):
        super().__init__(columns)
        self.hosts, self.keyspace, self.table = list(hosts), keyspace, table

    def connect(self, partition_id: int, epoch_id: int) -> None:
        from cassandra.cluster import Cluster

        self.cluster = Cluster(self.hosts)
        self.session = self.cluster.connect(self.keyspace)
        names = ", ".join(f'"{c}"' for c in self.columns)
        marks = ", ".join("?" for _ in self.columns)
        self.statement = self.session.prepare(f"INSERT INTO {self.table} ({names}) VALUES ({marks})")

    def insert(self, rows: list[tuple]) -> None:
        for row in rows:
            self.session.execute(self.statement, row)

    def disconnect(self) -> None:
        self.cluster.shutdown()


def write_rows(df: DataFrame, writer: RowWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver every row of a stream through ``writer``, one per partition and micro-batch.

    The writer classes of this module are shipped with the query by value, so
    executors run them without having the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    w = df.select(*writer.columns).writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreach(writer).start()
