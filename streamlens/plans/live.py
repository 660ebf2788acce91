"""Jobs whose result is kept by a running stream.

Each function ``name(spark, data_dir)`` replays its table, one micro-batch per arrival batch, through
the checkpointed job of the same subject and returns the table that the job keeps: the last snapshot of a
complete-mode job, or all rows that an append job has written. They serve to rebuild such a table from
its history. The modules beside this one compute the same results in one pass over the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.windows import sort_board
from streamlens.plans import bands, cars, colors, lines, purchase_lines, purchases, topics
from streamlens.sinks.keyed import read_keyed
from streamlens.sinks.tables import read_snapshot
from streamlens.streaming.run import day_number, replay_job, replay_jobs

Starter = Callable[[DataFrame, str, str], StreamingQuery]

#: Tables without arrival batches are cut into so many micro-batches by key.
_CUTS = 8


def _run(table: DataFrame, start: Starter, batch_col: str = "arrival_batch") -> str:
    """The target of ``start(stream, target, checkpoint)`` after it has seen the whole table."""
    job = replay_job(
        table.sparkSession, table, batch_col, lambda s, d: start(s, f"{d}/table", f"{d}/checkpoint"),
        start.__name__.removeprefix("start_"),
    )
    return f"{job}/table"


def _snapshot(table: DataFrame, start: Starter, batch_col: str = "arrival_batch") -> DataFrame:
    return read_snapshot(table.sparkSession, _run(table, start, batch_col))


def _appended(table: DataFrame, start: Starter, batch_col: str = "arrival_batch") -> DataFrame:
    return table.sparkSession.read.parquet(_run(table, start, batch_col))


def _rejected(table: DataFrame, start: Callable[..., StreamingQuery], batch_col: str = "arrival_batch") -> DataFrame:
    """What ``start(stream, good, bad, checkpoint)`` sets aside."""
    job = replay_job(
        table.sparkSession, table, batch_col,
        lambda s, d: start(s, f"{d}/good", f"{d}/bad", f"{d}/checkpoint"), "quarantine",
    )
    return table.sparkSession.read.parquet(f"{job}/bad").drop("batch")


# ---- purchases ----


def daily_item_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per item per UTC day, best first within each day."""
    board = _snapshot(purchases.purchases(spark, data_dir), purchases.start_daily_leaderboard)
    return sort_board(board, "StartingDay", "totalQuantity", "Products")


def rolling_item_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per item in each 24-hour window starting on the hour, best first."""
    board = _snapshot(purchases.purchases(spark, data_dir), purchases.start_rolling_leaderboard)
    return sort_board(board, "Start", "totalQuantity", "Products")


def hourly_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per item per tumbling UTC hour."""
    return _snapshot(purchases.purchases(spark, data_dir), purchases.start_hourly_totals)


def item_quantity_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total quantity per item over the whole stream."""
    return _snapshot(purchases.purchases(spark, data_dir), purchases.start_item_totals)


def purchase_file_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per one-day window sliding hourly, ordered by window start."""
    return _snapshot(purchases.purchases(spark, data_dir), purchases.start_sliding_totals).orderBy("Start")


def daily_item_totals_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity per item, written once when a one-hour watermark closes the day."""
    return _appended(purchases.purchases(spark, data_dir), purchases.start_daily_totals_finalized)


def purchase_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that a one-hour watermark drops as late from the daily totals."""
    return _appended(purchases.purchases(spark, data_dir), purchases.start_late_purchases).drop("batch")


def purchase_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase id once, from the earliest arrival batch holding it."""
    return _appended(purchases.purchases(spark, data_dir), purchases.start_id_dedup)


# ---- purchases as JSON lines ----


def purchase_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse completely, with 'malformed' or 'incomplete'."""
    return _rejected(purchase_lines.raw_lines(spark, data_dir), purchase_lines.start_quarantine)


def purchase_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per one-day window sliding hourly, from JSON lines."""
    return _snapshot(purchase_lines.raw_lines(spark, data_dir), purchase_lines.start_sliding_totals).orderBy("Start")


def purchase_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per UTC day, from JSON lines."""
    totals = _snapshot(purchase_lines.raw_lines(spark, data_dir), purchase_lines.start_tumbling_totals)
    return totals.orderBy("StartingDay")


# ---- text lines ----


def line_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines received, every line counted."""
    return _snapshot(lines.text_lines(spark, data_dir), lines.start_line_count)


def line_sum_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit sum of the lines that read as integers."""
    return _snapshot(lines.text_lines(spark, data_dir), lines.start_line_sum)


def line_count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct whole line, exactly as received."""
    return _snapshot(lines.text_lines(spark, data_dir), lines.start_name_counts)


# ---- colour lines ----


def color_finalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per colour and 2-second window, written once when a 2-second watermark closes it."""
    return _appended(colors.raw_lines(spark, data_dir), colors.start_finalized_counts)


def color_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines a 2-second watermark drops as late, with the watermark of their batch."""
    return _appended(colors.raw_lines(spark, data_dir), colors.start_late_lines).drop("batch")


def color_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose time or label cannot be read, with the reason."""
    return _appended(colors.raw_lines(spark, data_dir), colors.start_quarantine)


def color_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per colour label over the whole stream, whatever their time."""
    return _snapshot(colors.raw_lines(spark, data_dir), colors.start_label_counts)


def color_window_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per colour per 2-second window, late lines included."""
    return _snapshot(colors.raw_lines(spark, data_dir), colors.start_window_counts)


# ---- cars, players and bands ----


def car_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per car name (exact text; NULL a group)."""
    return _snapshot(cars.cars(spark, data_dir), cars.start_name_counts)


def _cut(table: DataFrame) -> DataFrame:
    return table.withColumn("cut", F.pmod(F.xxhash64("id"), F.lit(_CUTS)).cast("int"))


def band_stream_player_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving bands enriched with the static player table."""
    players = bands.players(spark, data_dir)

    def band_members(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
        return bands.start_stream_static_join(stream, players, target, checkpoint)

    return _appended(_cut(bands.bands(spark, data_dir)), band_members, "cut")


def player_band_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and bands joined as two streams with no time bound; every pair once."""
    tables = [_cut(bands.players(spark, data_dir)), _cut(bands.bands(spark, data_dir))]
    job = replay_jobs(
        spark, tables, "cut",
        lambda p, b, d: bands.start_stream_stream_join(p, b, f"{d}/table", f"{d}/checkpoint"), "members",
    )
    return spark.read.parquet(f"{job}/table")


# ---- topic records, one micro-batch per day ----


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.topic_records(spark, data_dir).withColumn("day", day_number("timestamp"))


def topic_key_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message as text key and value."""
    return _appended(_records(spark, data_dir), topics.start_key_value_pairs, "day")


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages (retries included) and largest offset per topic and partition."""
    return _snapshot(_records(spark, data_dir), topics.start_message_counts, "day")


def topic_car_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-topic messages set aside as 'no_value', 'not_text', 'not_json' or 'no_name'."""
    return _rejected(_records(spark, data_dir), topics.start_car_quarantine, "day")


def topic_car_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest horsepower per car name, latest by (timestamp, partition, offset)."""
    table = _run(_records(spark, data_dir), topics.start_car_upsert, "day")
    return read_keyed(spark, table, ["Name"], ["timestamp", "partition", "offset"], ["Horsepower"])


def topic_purchase_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity per item from the purchase topic (retries count again)."""
    board = _snapshot(_records(spark, data_dir), topics.start_purchase_leaderboard, "day")
    return sort_board(board, "StartingDay", "totalQuantity", "Products")
