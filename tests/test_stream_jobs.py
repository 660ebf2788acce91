"""Each streaming job, fed the odd tables in a few micro-batches, ends with the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamlens.operators.lateness import finalized_window_totals
from streamlens.plans import  purchase_lines, purchases, topics
from streamlens.sources.replay import Replay, run_in_batches
from streamlens.streaming.run import day_number
from tests.conftest import assert_same_rows, data_dir, result_table, rows_of


def _feed(spark, table, slot, start, workdir):
    """Replay ``table`` cut by the ``slot`` column and run ``start(stream, target, checkpoint)``."""
    replay = Replay(spark, table.withColumn("_slot", slot), "_slot", f"{workdir}/input")
    query = start(replay.stream().drop("_slot"), f"{workdir}/out", f"{workdir}/checkpoint")
    try:
        run_in_batches(query, [replay])
    finally:
        query.stop()
    return result_table(spark, f"{workdir}/out")


def thirds():
    """Three micro-batches: arrival batches 0-39, 40-79 and 80-119."""
    return F.floor(F.col("arrival_batch") / 40).cast("int")


def test_quarantine_job_routes_every_line(spark, workdir):
    d = data_dir("odd")
    source = spark.read.parquet(f"{d}/purchase_lines.parquet")
    replay = Replay(spark, source.withColumn("_slot", thirds()), "_slot", f"{workdir}/input")
    query = purchase_lines.start_quarantine(
        replay.stream().drop("_slot"), f"{workdir}/good", f"{workdir}/bad", f"{workdir}/checkpoint"
    )
    try:
        run_in_batches(query, [replay])
    finally:
        query.stop()
    bad = spark.read.parquet(f"{workdir}/bad").select("seq", "value", "reason")
    assert_same_rows(rows_of(bad), rows_of(purchase_lines.purchase_json_quarantine(spark, d)))
    good = spark.read.parquet(f"{workdir}/good").select("seq", "id", "time", "item", "quantity")
    parsed = purchase_lines.purchase_json_parse(spark, d)
    complete = parsed.dropna(subset=["id", "time", "item", "quantity"])
    assert_same_rows(rows_of(good), rows_of(complete))


def test_topic_car_upsert_job(spark, workdir):
    d = data_dir("odd")
    records = topics.topic_records(spark, d)
    got = _feed(spark, records, day_number("timestamp"), topics.start_car_upsert, workdir)
    from streamlens.sinks.keyed import read_keyed

    stored = read_keyed(spark, f"{workdir}/out", ["Name"], ["timestamp", "partition", "offset"], ["Horsepower"])
    assert got.count() > 0
    assert_same_rows(rows_of(stored), rows_of(topics.topic_car_upsert(spark, d)))


def test_daily_totals_finalized_job_matches_watermark_replay(spark, workdir):
    d = data_dir("odd")
    table = purchases.purchases(spark, d).withColumn("_slot", thirds())
    got = _feed(spark, table.drop("_slot"), thirds(), purchases.start_daily_totals_finalized, workdir)
    expected = finalized_window_totals(
        table.withColumnRenamed("item", "Products"), "time", "_slot", "1 day", "1 hour",
        ["Products"], "quantity", start="StartingDay", end="EndingDay", total="totalQuantity",
    )
    assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))


@pytest.mark.parametrize(
    "start,batch_job",
    [
        (topics.start_message_counts, topics.topic_message_counts),
        (topics.start_purchase_leaderboard, topics.topic_purchase_daily_leaderboard),
        (topics.start_value_decode, topics.topic_value_decode),
    ],
    ids=["message_counts", "purchase_leaderboard", "value_decode"],
)
def test_topic_jobs_end_with_batch_result(spark, workdir, start, batch_job):
    d = data_dir("odd")
    got = _feed(spark, topics.topic_records(spark, d), day_number("timestamp"), start, workdir)
    expected = batch_job(spark, d)
    assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_topic_car_quarantine_job(spark, workdir):
    d = data_dir("odd")
    records = topics.topic_records(spark, d)
    replay = Replay(spark, records.withColumn("_slot", day_number("timestamp")), "_slot", f"{workdir}/in")
    query = topics.start_car_quarantine(
        replay.stream().drop("_slot"), f"{workdir}/good", f"{workdir}/bad", f"{workdir}/checkpoint"
    )
    try:
        run_in_batches(query, [replay])
    finally:
        query.stop()
    bad = spark.read.parquet(f"{workdir}/bad").select("partition", "offset", "value", "reason")
    assert_same_rows(rows_of(bad), rows_of(topics.topic_car_quarantine(spark, d)))
