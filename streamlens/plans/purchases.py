"""Purchase analytics: window totals, leaderboards, best sellers, dedup, lateness, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.aggregates import count_and_total_by
from streamlens.operators.dedup import first_per_key
from streamlens.operators.lateness import finalized_window_totals, late_rows
from streamlens.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from streamlens.operators.windows import leaderboard, sort_board, top_per_window, window_totals
from streamlens.session import use_utc
from streamlens.sinks.tables import append_batches, append_to_table, snapshot_to_table
from streamlens.sources.tables import read_table
from streamlens.streaming.late_rows import start_late_rows
from streamlens.streaming.run import one_watermark, replay_job, state_on_disk

PURCHASE_COLUMNS = ["id", "time", "item", "quantity", "arrival_batch"]


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase table under its declared schema."""
    use_utc(spark)
    return read_table(spark, data_dir, "purchases").select(
        F.col("id").cast("string"),
        F.col("time").cast("timestamp"),
        F.col("item").cast("string"),
        F.col("quantity").cast("int"),
        F.col("arrival_batch").cast("int"),
    )


# ---- transformations shared by the batch and streaming forms ----


def daily_board(rows: DataFrame) -> DataFrame:
    """Quantity per item per UTC day (unsorted)."""
    return window_totals(
        rows.withColumnRenamed("item", "Products"),
        "time",
        "quantity",
        "1 day",
        keys=["Products"],
        start="StartingDay",
        end="EndingDay",
    )


def rolling_board(rows: DataFrame) -> DataFrame:
    """Quantity per item per 24-hour window starting on every hour (unsorted)."""
    return window_totals(
        rows.withColumnRenamed("item", "Products"),
        "time",
        "quantity",
        "1 day",
        "1 hour",
        keys=["Products"],
    )


# ---- registered jobs ----


def daily_item_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per item per UTC day, best first within each day."""
    return leaderboard(
        purchases(spark, data_dir), "time", "item", "quantity", "1 day",
        start="StartingDay", end="EndingDay",
    )


def rolling_item_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per item in each 24-hour window starting on the hour, best first."""
    return leaderboard(purchases(spark, data_dir), "time", "item", "quantity", "1 day", "1 hour")


def hourly_board(rows: DataFrame) -> DataFrame:
    """Quantity per item per tumbling UTC hour."""
    return window_totals(
        rows.withColumnRenamed("item", "Products"), "time", "quantity", "1 hour", keys=["Products"]
    )


def hourly_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per item per tumbling UTC hour."""
    return hourly_board(purchases(spark, data_dir))


def daily_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item or items with the largest quantity in each UTC day (ties kept)."""
    board = daily_board(purchases(spark, data_dir))
    return top_per_window(board, ["StartingDay"], "Products", "totalQuantity", k=1)


def rolling_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item or items with the largest quantity in each hourly-started 24-hour window."""
    board = rolling_board(purchases(spark, data_dir))
    return top_per_window(board, ["Start"], "Products", "totalQuantity", k=1)


def daily_top5_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five items by quantity in each UTC day, ties kept, with their rank."""
    board = daily_board(purchases(spark, data_dir))
    return top_per_window(
        board, ["StartingDay"], "Products", "totalQuantity", k=5, rank_name="item_rank"
    )


def sliding_totals(rows: DataFrame) -> DataFrame:
    """Total quantity per one-day window sliding hourly, ordered by window start."""
    return window_totals(rows, "time", "quantity", "1 day", "1 hour").orderBy("Start")


def purchase_file_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per one-day window sliding hourly, ordered by window start."""
    return sliding_totals(purchases(spark, data_dir))


def item_totals(rows: DataFrame) -> DataFrame:
    """Rows and total quantity per item."""
    return count_and_total_by(
        rows, "item", "quantity", "purchases", "totalQuantity"
    ).withColumnRenamed("item", "Products").select("Products", "purchases", "totalQuantity")


def item_quantity_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total quantity per item over the whole stream."""
    return item_totals(purchases(spark, data_dir))


def purchase_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase id once, from the earliest arrival batch holding it."""
    return first_per_key(purchases(spark, data_dir), "id", "arrival_batch")


def daily_item_leaderboard_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity per item after dropping resent purchases (one row per id)."""
    unique = first_per_key(purchases(spark, data_dir), "id", "arrival_batch")
    return sort_board(daily_board(unique), "StartingDay", "totalQuantity", "Products")


def daily_distinct_items(rows: DataFrame) -> DataFrame:
    """Estimated number of distinct items per UTC day; a mergeable sketch, so it streams."""
    rows = rows.where(F.col("time").isNotNull())
    day = F.window("time", "1 day")
    return rows.groupBy(day.alias("w")).agg(
        approx_distinct("item", 0.02).alias("distinct_items")
    ).select(
        F.col("w.start").alias("StartingDay"), F.col("w.end").alias("EndingDay"), "distinct_items"
    )


def daily_distinct_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct items sold per UTC day (HyperLogLog++, ~1.6% error)."""
    return daily_distinct_items(purchases(spark, data_dir))


def daily_quantity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of quantity per purchase, per UTC day."""
    rows = purchases(spark, data_dir).where(
        F.col("time").isNotNull() & F.col("quantity").isNotNull()
    )
    p50, p95 = approx_quantiles("quantity", [0.5, 0.95], 10_000)
    return rows.groupBy(F.window("time", "1 day").alias("w")).agg(
        p50.alias("p50"), p95.alias("p95")
    ).select(F.col("w.start").alias("StartingDay"), "p50", "p95")


def item_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items making up at least one percent of all purchase rows, with their counts."""
    return heavy_hitters(purchases(spark, data_dir), "item", 0.01, "Products", "est_rows")


def daily_item_totals_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity per item as emitted once a one-hour watermark closes each day."""
    rows = purchases(spark, data_dir).withColumnRenamed("item", "Products")
    return finalized_window_totals(
        rows, "time", "arrival_batch", "1 day", "1 hour", ["Products"], "quantity",
        start="StartingDay", end="EndingDay", total="totalQuantity",
    )


def purchase_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows a one-hour watermark drops as late from the daily totals."""
    late = late_rows(purchases(spark, data_dir), "time", "arrival_batch", "1 day", "1 hour")
    return late.select(*PURCHASE_COLUMNS, "watermark")


# ---- streaming jobs ----


def start_daily_leaderboard(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode daily leaderboard, snapshot replaced after each micro-batch."""
    board = sort_board(daily_board(stream), "StartingDay", "totalQuantity", "Products")
    return snapshot_to_table(board, target, checkpoint, trigger)


def start_rolling_leaderboard(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode rolling 24-hour leaderboard, snapshot replaced each micro-batch."""
    board = sort_board(rolling_board(stream), "Start", "totalQuantity", "Products")
    return snapshot_to_table(board, target, checkpoint, trigger)


def start_hourly_totals(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode quantity per item per hour."""
    return snapshot_to_table(hourly_board(stream), target, checkpoint, trigger)


def start_item_totals(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode rows and total quantity per item."""
    return snapshot_to_table(item_totals(stream), target, checkpoint, trigger)


def start_sliding_totals(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode sliding-window totals over the declared-schema purchase files."""
    return snapshot_to_table(sliding_totals(stream), target, checkpoint, trigger)


def start_daily_distinct_items(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode estimated distinct items per day."""
    return snapshot_to_table(daily_distinct_items(stream), target, checkpoint, trigger)


def start_daily_totals_finalized(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append-mode daily totals per item: each day written once when the watermark closes it."""
    rows = stream.withWatermark("time", "1 hour")
    totals = rows.groupBy(F.window("time", "1 day").alias("w"), F.col("item").alias("Products")).agg(
        F.sum(F.col("quantity").cast("long")).alias("totalQuantity")
    )
    out = totals.select(
        F.col("w.start").alias("StartingDay"), F.col("w.end").alias("EndingDay"),
        "Products", "totalQuantity",
    )
    with one_watermark(stream.sparkSession):
        return append_to_table(out, target, checkpoint, trigger)


def start_late_purchases(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Side table of the purchases the finalized daily totals drop as late."""
    return start_late_rows(
        stream.select(*PURCHASE_COLUMNS), "time", "1 day", "1 hour", target, checkpoint, trigger
    )


def start_id_dedup(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each new purchase id once; the checkpointed state remembers seen ids."""
    with state_on_disk(stream.sparkSession):
        return append_to_table(first_per_key(stream, "id", "arrival_batch"), target, checkpoint, trigger)


def start_purchase_ingest(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append purchase rows, resent copies included, exactly once across restarts."""
    return append_to_table(stream.select(*PURCHASE_COLUMNS), target, checkpoint, trigger)


def purchase_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the purchase files, one micro-batch per arrival batch, into a table."""
    job = replay_job(
        spark, purchases(spark, data_dir), "arrival_batch",
        lambda s, d: start_purchase_ingest(s, f"{d}/table", f"{d}/checkpoint"),
        "purchase-ingest",
    )
    return spark.read.parquet(f"{job}/table")


def purchase_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill purchases as ordered micro-batches; each row tagged with its batch id."""
    job = replay_job(
        spark, purchases(spark, data_dir), "arrival_batch",
        lambda s, d: append_batches(
            s, f"{d}/table", f"{d}/checkpoint",
            shape=lambda b, i: b.withColumn("batch_id", F.lit(i).cast("long")),
        ),
        "purchase-replay",
    )
    return spark.read.parquet(f"{job}/table").select(*PURCHASE_COLUMNS, "batch_id")


# ---- SQL of the expected result (DuckDB, tables as views), for checking the batch results ----

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000

DAILY_ITEM_LEADERBOARD_SQL = f"""
WITH r AS (SELECT epoch_us(time) AS us, item, quantity FROM purchases WHERE time IS NOT NULL),
b AS (SELECT us - (((us % {_DAY_US}) + {_DAY_US}) % {_DAY_US}) AS s, item, quantity FROM r)
SELECT make_timestamp(s) AS StartingDay, make_timestamp(s + {_DAY_US}) AS EndingDay,
       item AS Products, sum(quantity)::BIGINT AS totalQuantity
FROM b GROUP BY s, item
"""

HOURLY_ITEM_TOTALS_SQL = f"""
WITH r AS (SELECT epoch_us(time) AS us, item, quantity FROM purchases WHERE time IS NOT NULL),
b AS (SELECT us - (((us % {_HOUR_US}) + {_HOUR_US}) % {_HOUR_US}) AS s, item, quantity FROM r)
SELECT make_timestamp(s) AS Start, make_timestamp(s + {_HOUR_US}) AS "End",
       item AS Products, sum(quantity)::BIGINT AS totalQuantity
FROM b GROUP BY s, item
"""

ROLLING_ITEM_LEADERBOARD_SQL = f"""
WITH r AS (SELECT epoch_us(time) AS us, item, quantity FROM purchases WHERE time IS NOT NULL),
h AS (SELECT us - (((us % {_HOUR_US}) + {_HOUR_US}) % {_HOUR_US}) AS hs, item, quantity FROM r),
w AS (SELECT hs - i * {_HOUR_US} AS s, item, quantity FROM h CROSS JOIN range(24) t(i))
SELECT make_timestamp(s) AS Start, make_timestamp(s + {_DAY_US}) AS "End",
       item AS Products, sum(quantity)::BIGINT AS totalQuantity
FROM w GROUP BY s, item
"""

PURCHASE_FILE_SLIDING_TOTALS_SQL = f"""
WITH r AS (SELECT epoch_us(time) AS us, quantity FROM purchases WHERE time IS NOT NULL),
h AS (SELECT us - (((us % {_HOUR_US}) + {_HOUR_US}) % {_HOUR_US}) AS hs, quantity FROM r),
w AS (SELECT hs - i * {_HOUR_US} AS s, quantity FROM h CROSS JOIN range(24) t(i))
SELECT make_timestamp(s) AS Start, make_timestamp(s + {_DAY_US}) AS "End",
       sum(quantity)::BIGINT AS totalQuantity
FROM w GROUP BY s
"""

DAILY_BEST_SELLER_SQL = f"""
WITH board AS ({DAILY_ITEM_LEADERBOARD_SQL})
SELECT StartingDay, EndingDay, Products, totalQuantity FROM board
WHERE totalQuantity = (SELECT max(totalQuantity) FROM board b2 WHERE b2.StartingDay = board.StartingDay)
"""

ROLLING_BEST_SELLER_SQL = f"""
WITH board AS ({ROLLING_ITEM_LEADERBOARD_SQL})
SELECT Start, "End", Products, totalQuantity FROM board
WHERE totalQuantity = (SELECT max(totalQuantity) FROM board b2 WHERE b2.Start = board.Start)
"""

DAILY_TOP5_ITEMS_SQL = f"""
WITH board AS ({DAILY_ITEM_LEADERBOARD_SQL}),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY StartingDay ORDER BY totalQuantity DESC))::INTEGER AS item_rank
  FROM board WHERE totalQuantity IS NOT NULL)
SELECT StartingDay, EndingDay, Products, totalQuantity, item_rank FROM ranked WHERE item_rank <= 5
"""

ITEM_QUANTITY_RUNNING_SQL = """
SELECT item AS Products, count(*)::BIGINT AS purchases, sum(quantity)::BIGINT AS totalQuantity
FROM purchases GROUP BY item
"""

ITEM_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT item, count(*) AS n FROM purchases WHERE item IS NOT NULL GROUP BY item)
SELECT item AS Products, n::BIGINT AS est_rows FROM c
WHERE n >= 0.01 * (SELECT count(*) FROM purchases WHERE item IS NOT NULL)
"""

# Watermark before batch b: max time of earlier batches minus the delay.
_PURCHASE_MARKS = f"""
per_batch AS (SELECT arrival_batch, max(epoch_us(time)) AS bmax FROM purchases GROUP BY arrival_batch),
marks AS (
  SELECT arrival_batch,
         max(bmax) OVER (ORDER BY arrival_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {_HOUR_US} AS wm
  FROM per_batch),
rows AS (
  SELECT p.*, epoch_us(p.time) AS us,
         epoch_us(p.time) - (((epoch_us(p.time) % {_DAY_US}) + {_DAY_US}) % {_DAY_US}) AS s, m.wm
  FROM purchases p JOIN marks m USING (arrival_batch))
"""

PURCHASE_LATE_ROWS_DROPPED_SQL = f"""
WITH {_PURCHASE_MARKS}
SELECT id, make_timestamp(us) AS time, item, quantity, arrival_batch, make_timestamp(wm) AS watermark
FROM rows WHERE us IS NOT NULL AND wm IS NOT NULL AND s + {_DAY_US} <= wm
"""

DAILY_ITEM_TOTALS_FINALIZED_SQL = f"""
WITH {_PURCHASE_MARKS},
kept AS (SELECT * FROM rows WHERE us IS NOT NULL AND (wm IS NULL OR s + {_DAY_US} > wm)),
totals AS (SELECT s, item, sum(quantity)::BIGINT AS totalQuantity FROM kept GROUP BY s, item)
SELECT make_timestamp(s) AS StartingDay, make_timestamp(s + {_DAY_US}) AS EndingDay,
       item AS Products, totalQuantity
FROM totals
WHERE s + {_DAY_US} <= (SELECT max(epoch_us(time)) FROM purchases) - {_HOUR_US}
"""

PURCHASE_STREAM_INGEST_SQL = """
SELECT id, make_timestamp(epoch_us(time)) AS time, item, quantity, arrival_batch FROM purchases
"""

PURCHASE_TABLE_REPLAY_SQL = """
SELECT id, make_timestamp(epoch_us(time)) AS time, item, quantity, arrival_batch,
       (dense_rank() OVER (ORDER BY arrival_batch) - 1)::BIGINT AS batch_id
FROM purchases
"""

# Where copies of an id in its earliest batch differ, any one may be kept; on
# tables without such copies the result is unique.
PURCHASE_ID_DEDUP_SQL = """
SELECT DISTINCT ON (id) id, make_timestamp(epoch_us(time)) AS time, item, quantity, arrival_batch
FROM purchases WHERE id IS NOT NULL ORDER BY id, arrival_batch
"""

DAILY_ITEM_LEADERBOARD_DEDUPED_SQL = f"""
WITH u AS (SELECT DISTINCT ON (id) * FROM purchases WHERE id IS NOT NULL ORDER BY id, arrival_batch),
r AS (SELECT epoch_us(time) AS us, item, quantity FROM u WHERE time IS NOT NULL),
b AS (SELECT us - (((us % {_DAY_US}) + {_DAY_US}) % {_DAY_US}) AS s, item, quantity FROM r)
SELECT make_timestamp(s) AS StartingDay, make_timestamp(s + {_DAY_US}) AS EndingDay,
       item AS Products, sum(quantity)::BIGINT AS totalQuantity
FROM b GROUP BY s, item
"""
