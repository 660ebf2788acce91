"""Stateful jobs stopped midway go on where they were; jobs read files of lines and of JSON records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.lateness import finalized_window_totals
from streamlens.plans import bands, lines, purchases
from streamlens.schemas import PURCHASE_SCHEMA
from streamlens.sinks.tables import read_snapshot
from streamlens.sources.files import read_json_stream, read_lines
from streamlens.sources.replay import Replay, run_in_batches
from tests.conftest import assert_same_rows, data_dir, rows_of


def _stopped_midway(start: Callable[..., StreamingQuery], replays: Sequence[Replay]) -> None:
    """Feed half of the batches, stop the query, start it again and feed the rest."""
    values = replays[0].slices
    for part in (values[: len(values) // 2], values[len(values) // 2 :]):
        query = start(*(r.stream() for r in replays))
        try:
            run_in_batches(query, replays, values=part)
            query.processAllAvailable()
        finally:
            query.stop()


def _purchases_in_four(spark) -> DataFrame:
    table = purchases.purchases(spark, data_dir("odd"))
    return table.withColumn("arrival_batch", F.floor(F.col("arrival_batch") / 30).cast("int"))


def test_known_ids_survive_a_restart(spark, workdir):
    table = _purchases_in_four(spark)
    replay = Replay(spark, table, "arrival_batch", f"{workdir}/input")
    _stopped_midway(lambda s: purchases.start_id_dedup(s, f"{workdir}/table", f"{workdir}/checkpoint"), [replay])
    expected = table.where("id IS NOT NULL").groupBy("id").agg(F.min("arrival_batch").alias("arrival_batch"))
    assert_same_rows(rows_of(spark.read.parquet(f"{workdir}/table").select("id", "arrival_batch")), rows_of(expected))


def test_known_ids_are_kept_on_disk(spark, workdir):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = purchases.start_id_dedup(
        Replay(spark, _purchases_in_four(spark), "arrival_batch", f"{workdir}/input").stream(),
        f"{workdir}/table", f"{workdir}/checkpoint",
    )
    try:
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    finally:
        query.stop()
    _stopped_midway(
        lambda s: purchases.start_id_dedup(s, f"{workdir}/table-2", f"{workdir}/checkpoint-2"),
        [Replay(spark, _purchases_in_four(spark), "arrival_batch", f"{workdir}/input-2")],
    )
    assert any("RocksDBStateStoreProvider" in r.value for r in spark.read.text(f"{workdir}/checkpoint-2/offsets").collect())


def test_open_windows_and_watermark_survive_a_restart(spark, workdir):
    table = _purchases_in_four(spark)
    replay = Replay(spark, table, "arrival_batch", f"{workdir}/input")
    _stopped_midway(
        lambda s: purchases.start_daily_totals_finalized(s, f"{workdir}/table", f"{workdir}/checkpoint"), [replay]
    )
    expected = finalized_window_totals(
        table.withColumnRenamed("item", "Products"), "time", "arrival_batch", "1 day", "1 hour",
        ["Products"], "quantity", start="StartingDay", end="EndingDay", total="totalQuantity",
    )
    assert_same_rows(rows_of(spark.read.parquet(f"{workdir}/table").select(*expected.columns)), rows_of(expected))


def test_waiting_join_sides_survive_a_restart(spark, workdir):
    d = data_dir("odd")
    replays = [
        Replay(spark, table.withColumn("cut", F.pmod(F.xxhash64("id"), F.lit(4)).cast("int")), "cut", f"{workdir}/{name}")
        for name, table in (("players", bands.players(spark, d)), ("bands", bands.bands(spark, d)))
    ]
    _stopped_midway(
        lambda p, b: bands.start_stream_stream_join(p, b, f"{workdir}/table", f"{workdir}/checkpoint"), replays
    )
    assert_same_rows(rows_of(spark.read.parquet(f"{workdir}/table")), rows_of(bands.player_band_static_join(spark, d)))


def test_lines_are_counted_from_files_as_they_come(spark, workdir):
    """With the trigger ``availableNow`` a job takes what is there and ends; the next run takes what is new."""
    for n, text in enumerate(["a\nb\n\n", "b\n"]):
        spark.createDataFrame([(line,) for line in text.splitlines()], "value string").write.mode("append").text(f"{workdir}/in")
        query = lines.start_line_count(
            read_lines(spark, f"{workdir}/in"), f"{workdir}/out", f"{workdir}/checkpoint", {"availableNow": True}
        )
        assert query.awaitTermination(60)
        assert rows_of(read_snapshot(spark, f"{workdir}/out")) == [(3 + n,)]


def test_leaderboard_reads_json_files(spark, workdir):
    table = purchases.purchases(spark, data_dir("sf0.001"))
    table.select("id", "time", "item", "quantity").write.json(f"{workdir}/in")
    query = purchases.start_daily_leaderboard(
        read_json_stream(spark, f"{workdir}/in", PURCHASE_SCHEMA), f"{workdir}/out", f"{workdir}/checkpoint",
        {"availableNow": True},
    )
    assert query.awaitTermination(120)
    expected = purchases.daily_item_leaderboard(spark, data_dir("sf0.001"))
    assert_same_rows(rows_of(read_snapshot(spark, f"{workdir}/out")), rows_of(expected))
