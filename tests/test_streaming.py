"""Streaming jobs fed micro-batch by micro-batch agree with the batch results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from streamlens.operators.lateness import finalized_window_totals, late_rows
from streamlens.operators.windows import window_totals
from streamlens.plans import bands, colors, lines, purchases
from streamlens.sources.replay import Replay, run_in_batches
from tests.conftest import assert_same_rows, result_table, rows_of

# Made up for the test: (batch, line). The watermark of a batch is two seconds before the latest time
# of the batches before it: 2.5 s for batch 1, then 3.2, 9, 10.1, 28.5 and 28.5 s.
TRACE = [
    (0, "3000,red"), (0, "4500,red"), (1, "5200,teal"), (2, "11000,red"), (2, "2500,teal"),
    (3, "12100,teal"), (3, "8900,red"), (4, "30500,amber"), (5, "11900,amber"), (5, "29000,red"),
    (6, "61000,teal"),
]


def _trace(spark):
    rows = [(i, b, v) for i, (b, v) in enumerate(TRACE)]
    return spark.createDataFrame(rows, "seq long, arrival_batch int, value string")


def _run(spark, table, batch_col, start, workdir):
    replay = Replay(spark, table, batch_col, f"{workdir}/input")
    query = start(replay.stream(), f"{workdir}/out", f"{workdir}/checkpoint")
    try:
        run_in_batches(query, [replay])
    finally:
        query.stop()
    return result_table(spark, f"{workdir}/out")


def test_watermark_trace_streaming_equals_batch(spark, workdir):
    table = _trace(spark)
    streamed = _run(spark, table, "arrival_batch", colors.start_finalized_counts, workdir)
    parsed = colors.parse_timed_lines(table)
    batch = finalized_window_totals(
        parsed, "Created", "arrival_batch", "2 seconds", "2 seconds", ["color"], None,
        start="start", end="end", total="count",
    )
    # The last window, from 60 s, stays open: the watermark ends at 59 s.
    closed = [(2, "red"), (2, "teal"), (4, "red"), (4, "teal"), (8, "red"), (10, "red"), (12, "teal"),
              (28, "red"), (30, "amber")]
    expected = [(datetime(1970, 1, 1, 0, 0, s), datetime(1970, 1, 1, 0, 0, s + 2), c, 1) for s, c in closed]
    assert rows_of(batch) == expected
    assert rows_of(streamed.select("start", "end", "color", "count")) == expected
    late = late_rows(parsed, "Created", "arrival_batch", "2 seconds", "2 seconds")
    assert sorted(r.value for r in late.collect()) == ["11900,amber"]


def test_complete_mode_leaderboard_equals_batch(spark, workdir):
    # Made-up purchases with a NULL time, a NULL item, a NULL quantity and a resent row.
    rows = [
        ("a", "2025-03-01 10:00:00", "x", 3, 0), ("b", "2025-03-01 11:00:00", "y", 5, 0),
        ("c", "2025-03-02 00:00:00", "x", None, 1), ("d", None, "x", 7, 1),
        ("e", "2025-03-01 23:59:59", None, 2, 2), ("a", "2025-03-01 10:00:00", "x", 3, 2),
        ("f", "2025-03-02 05:00:00", "X ", -4, 3),
    ]
    table = spark.createDataFrame(rows, "id string, time string, item string, quantity int, arrival_batch int")
    table = table.withColumn("time", F.col("time").cast("timestamp"))
    streamed = _run(spark, table, "arrival_batch", purchases.start_daily_leaderboard, workdir)
    batch = purchases.daily_board(table)
    assert_same_rows(rows_of(streamed), rows_of(batch))
    assert len(rows_of(batch)) == 5


def test_running_line_stats_stream_equals_batch(spark, workdir):
    # Made-up lines: numbers, odd numerals and names.
    values = [" 7 ", "x", "1.9", "", "Anna", "anna", "-3", "3000000000", ".5", "+4"]
    table = spark.createDataFrame(
        [(i, i % 3, v) for i, v in enumerate(values)], "seq long, arrival_batch int, value string"
    )
    streamed = _run(spark, table, "arrival_batch", lines.start_line_stats, workdir)
    assert rows_of(streamed) == [(5, 9, 1.8, -3, 7)]


def test_stream_stream_join_emits_each_pair_once(spark, workdir):
    # Made-up players and bands; band 2 arrives before its players, band 1 after.
    players = spark.createDataFrame(
        [(1, "p1", [1, 2], 1, 0), (2, "p2", None, None, 0), (3, "p3", [], 2, 2), (4, "p4", [5], 9, 1)],
        "id long, name string, guitars array<bigint>, band long, slot int",
    )
    band_rows = spark.createDataFrame(
        [(2, "b2", "t2", 2001, 0), (1, "b1", "t1", 1999, 2), (1, "b1", "t1b", 1998, 3), (None, "bn", None, None, 1)],
        "id long, name string, hometown string, year long, slot int",
    )
    rp = Replay(spark, players, "slot", f"{workdir}/players")
    rb = Replay(spark, band_rows, "slot", f"{workdir}/bands")
    query = bands.start_stream_stream_join(
        rp.stream().drop("slot"), rb.stream().drop("slot"), f"{workdir}/out", f"{workdir}/checkpoint"
    )
    try:
        run_in_batches(query, [rp, rb])
    finally:
        query.stop()
    streamed = spark.read.parquet(f"{workdir}/out")
    batch = bands.band_members(players.drop("slot"), band_rows.drop("slot"))
    assert_same_rows(rows_of(streamed), rows_of(batch))
    assert len(rows_of(batch)) == 3


def test_stream_static_join_equals_batch(spark, workdir):
    from tests.conftest import data_dir

    d = data_dir("odd")
    table = bands.bands(spark, d).withColumn("slot", F.pmod(F.col("id"), F.lit(4)).cast("int"))
    replay = Replay(spark, table, "slot", f"{workdir}/bands")
    query = bands.start_stream_static_join(
        replay.stream().drop("slot"), bands.players(spark, d), f"{workdir}/out", f"{workdir}/checkpoint"
    )
    try:
        run_in_batches(query, [replay])
    finally:
        query.stop()
    streamed = spark.read.parquet(f"{workdir}/out")
    assert_same_rows(rows_of(streamed), rows_of(bands.player_band_static_join(spark, d)))


def test_sliding_pane_split_equals_native_window(spark):
    from tests.conftest import data_dir

    rows = purchases.purchases(spark, data_dir("odd"))
    split = window_totals(rows, "time", "quantity", "1 day", "1 hour", keys=["item"])
    native = rows.where(F.col("time").isNotNull()).groupBy(
        F.window("time", "1 day", "1 hour").alias("w"), "item"
    ).agg(F.sum(F.col("quantity").cast("long")).alias("totalQuantity")).select(
        F.col("w.start").alias("Start"), F.col("w.end").alias("End"), "item", "totalQuantity"
    )
    assert_same_rows(rows_of(split), rows_of(native))


def test_dedup_stream_keeps_first_arrival(spark, workdir):
    # Made-up purchases: an id resent later, a NULL id, an id changed in a later batch.
    rows = [
        ("a", "2025-03-01 10:00:00", "x", 1, 0), ("a", "2025-03-01 10:00:00", "x", 1, 2),
        ("b", "2025-03-01 11:00:00", "y", 2, 1), (None, "2025-03-01 11:00:00", "z", 3, 1),
        ("b", "2025-03-03 11:00:00", "y", 9, 3), ("c", None, None, None, 3),
    ]
    table = spark.createDataFrame(rows, "id string, time string, item string, quantity int, arrival_batch int")
    table = table.withColumn("time", F.col("time").cast("timestamp"))
    streamed = _run(spark, table, "arrival_batch", purchases.start_id_dedup, workdir)
    from streamlens.operators.dedup import first_per_key

    assert_same_rows(rows_of(streamed), rows_of(first_per_key(table, "id", "arrival_batch")))
    assert [r[4] for r in rows_of(streamed)] == [0, 1, 3]


def test_late_rows_side_table_matches_watermark(spark, workdir):
    from tests.conftest import data_dir

    table = colors.color_lines(spark, data_dir("sf0.001")).select("seq", "arrival_batch", "value")
    replay = Replay(spark, table, "arrival_batch", f"{workdir}/input")
    counts = colors.start_finalized_counts(replay.stream(), f"{workdir}/counts", f"{workdir}/ck1")
    late = colors.start_late_lines(replay.stream(), f"{workdir}/late", f"{workdir}/ck2")
    try:
        run_in_batches([counts, late], [replay])
    finally:
        counts.stop()
        late.stop()
    expected_late = colors.color_late_rows_dropped(spark, data_dir("sf0.001"))
    got_late = spark.read.parquet(f"{workdir}/late").select(*expected_late.columns)
    assert_same_rows(rows_of(got_late), rows_of(expected_late))
    assert len(rows_of(expected_late)) > 0
    expected = colors.color_finalized_counts(spark, data_dir("sf0.001"))
    got = spark.read.parquet(f"{workdir}/counts").select(*expected.columns)
    assert_same_rows(rows_of(got), rows_of(expected))


def test_count_snapshots_stream_equals_batch(spark, workdir):
    # Made-up lines arriving in batches 0, 2, 5 and 7.
    values = ["a", "", "a", "7", "b", "b", "x", "y"]
    batches = [0, 0, 2, 2, 2, 5, 7, 7]
    table = spark.createDataFrame(
        [(i, b, v) for i, (b, v) in enumerate(zip(batches, values, strict=True))],
        "seq long, arrival_batch int, value string",
    )
    streamed = _run(spark, table, "arrival_batch", lines.start_line_count_snapshots, workdir)
    got = rows_of(streamed.select("arrival_batch", "NumberOfLines"))
    assert got == [(0, 2), (2, 5), (5, 6), (7, 8)]


def test_running_aggregate_takes_any_aggregate(spark):
    from streamlens.operators.aggregates import running_aggregate

    df = spark.createDataFrame([(" 7 ",), ("x",), ("-3",), ("1.9",)], "value string")
    assert running_aggregate(df, "value", F.avg, "mean").collect()[0][0] == 5 / 3
    assert running_aggregate(df, "value", F.max, "top").collect()[0][0] == 7


def test_large_slices_are_read_by_several_tasks(spark, workdir):
    rows = spark.range(0, 90_000, numPartitions=1).withColumn("arrival_batch", (F.col("id") % 2).cast("int"))
    replay = Replay(spark, rows, "arrival_batch", workdir)
    staged = spark.read.parquet(replay.staging).withColumn("file", F.input_file_name())
    slices = staged.groupBy("_slice").agg(F.count("*").alias("rows"), F.countDistinct("file").alias("files")).collect()
    assert len(slices) == 2 and all(r.rows == 45_000 and r.files >= 3 for r in slices)
