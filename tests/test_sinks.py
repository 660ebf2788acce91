"""Sinks deliver each row once across retries and restarts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from streamlens.plans import lines
from streamlens.sinks.rows import FileRowWriter, read_written_rows
from streamlens.sources.replay import Replay, run_in_batches
from tests.conftest import assert_same_rows, data_dir, rows_of


CAR_TYPES = {"Name": pa.string(), "Horsepower": pa.int64()}


def test_append_table_restart_keeps_each_line_once(spark, workdir):
    table = lines.text_lines(spark, data_dir("odd"))
    replay = Replay(spark, table, "arrival_batch", f"{workdir}/input")
    target, checkpoint = f"{workdir}/table", f"{workdir}/checkpoint"
    first = replay.slices[:5]
    rest = replay.slices[5:12]
    q = lines.start_line_ingest(replay.stream(), target, checkpoint)
    try:
        run_in_batches(q, [replay], values=first)
    finally:
        q.stop()
    q = lines.start_line_ingest(replay.stream(), target, checkpoint)
    try:
        run_in_batches(q, [replay], values=rest)
        q.processAllAvailable()
    finally:
        q.stop()
    fed = table.where(F.col("arrival_batch").isin(first + rest))
    assert_same_rows(rows_of(spark.read.parquet(target)), rows_of(fed))


def test_row_writer_retry_of_a_partition_rewrites_same_content(spark, workdir):
    # Made-up rows: a name written twice and a NULL name.
    rows = [{"Name": "a", "Horsepower": 1}, {"Name": None, "Horsepower": 2}, {"Name": "a", "Horsepower": 3}]
    for _attempt in range(2):
        writer = FileRowWriter(f"{workdir}/table", CAR_TYPES, batch_rows=1)
        writer.open(0, 4)
        for r in rows:
            writer.process(r)
        writer.close(None)
    assert writer.rejected == 1
    assert spark.read.parquet(f"{workdir}/table").count() == 2
    assert rows_of(read_written_rows(spark, f"{workdir}/table", "Name", ["Horsepower"])) == [("a", 3)]
