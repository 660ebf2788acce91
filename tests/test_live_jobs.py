"""Jobs run as streams over whole tables keep what one pass over the same tables gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamlens.plans import bands, live, purchase_lines, purchases
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables in four arrival batches, topic records of four days."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ["purchases", "purchase_lines", "text_lines", "color_lines", "cars", "bands", "guitar_players"]:
        table = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        if "arrival_batch" in table.columns:
            table = table.withColumn("arrival_batch", F.floor(F.col("arrival_batch") / 30).cast("int"))
        table.write.parquet(f"{out}/{name}.parquet")
    records = spark.read.parquet(f"{data_dir('odd')}/topic_records.parquet")
    records.where(F.dayofmonth("timestamp") % 8 == 1).write.parquet(f"{out}/topic_records.parquet")
    return out


@pytest.fixture(scope="module", params=["empty", "one batch"])
def small_folder(spark, folder, tmp_path_factory, request):
    """The same tables without rows, and with all rows in one batch."""
    out = str(tmp_path_factory.mktemp("small"))
    for name in ["purchases", "purchase_lines", "text_lines", "color_lines", "cars", "bands", "guitar_players", "topic_records"]:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if request.param == "empty":
            table = table.limit(0)
        elif name == "topic_records":
            table = table.where(F.dayofmonth("timestamp") == 9)
        elif "arrival_batch" in table.columns:
            table = table.withColumn("arrival_batch", F.lit(3))
        table.write.parquet(f"{out}/{name}.parquet")
    return out


def test_stream_keeps_each_id_once_from_its_first_batch(spark, folder):
    def firsts(rows):
        return rows_of(rows.select("id", "arrival_batch"))  # copies within a batch may differ

    assert firsts(live.purchase_id_dedup(spark, folder)) == firsts(purchases.purchase_id_dedup(spark, folder))


def test_boards_come_in_order(spark, folder):
    rows = live.daily_item_leaderboard(spark, folder).collect()
    totals = [(r.StartingDay, -(r.totalQuantity if r.totalQuantity is not None else float("-inf"))) for r in rows]
    assert totals == sorted(totals)
