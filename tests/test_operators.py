"""Operators against simple single-stage versions of themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.operators.windows import top_per_window
from streamlens.plans import purchases
from streamlens.sinks.keyed import read_keyed, upsert_by_key
from streamlens.sources.replay import Replay, run_in_batches
from tests.conftest import assert_same_rows, data_dir, rows_of


@pytest.mark.parametrize("k,buckets", [(1, 2), (3, 3), (5, 64)])
def test_two_stage_top_k_equals_plain_rank(spark, k, buckets):
    board = purchases.daily_board(purchases.purchases(spark, data_dir("odd")))
    # Coarse totals force many ties within a day.
    board = board.withColumn("totalQuantity", F.col("totalQuantity") / 50).withColumn(
        "totalQuantity", F.floor("totalQuantity").cast("long")
    )
    got = top_per_window(
        board, ["StartingDay"], "Products", "totalQuantity", k=k, rank_name="r", salt_buckets=buckets
    )
    plain = Window.partitionBy("StartingDay").orderBy(F.col("totalQuantity").desc())
    expected = (
        board.where(F.col("totalQuantity").isNotNull())
        .withColumn("r", F.rank().over(plain))
        .where(F.col("r") <= k)
    )
    assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_keyed_table_keeps_latest_across_batches(spark, workdir):
    # Made-up upserts over five batches, the latest row of "a" arriving before older ones.
    rows = [("a", 1, 10, 0), ("b", 2, 11, 0), ("a", None, 30, 1), ("a", 5, 20, 2), ("c", 7, 5, 2),
            ("b", 9, 3, 3), ("c", 8, 6, 4), (None, 8, 99, 4)]
    df = spark.createDataFrame(rows, "Name string, Horsepower long, rec_id long, slot int")
    replay = Replay(spark, df, "slot", f"{workdir}/in")
    query = upsert_by_key(
        replay.stream(), f"{workdir}/table", ["Name"], ["rec_id"], ["Horsepower"], f"{workdir}/checkpoint"
    )
    try:
        run_in_batches(query, [replay])
    finally:
        query.stop()
    stored = read_keyed(spark, f"{workdir}/table", ["Name"], ["rec_id"], ["Horsepower"])
    assert rows_of(stored) == [("a", None), ("b", 2), ("c", 8)]
