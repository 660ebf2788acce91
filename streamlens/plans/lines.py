"""Text-line jobs: running counts and sums, name counts, lenient numbers, relays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.numbers import lenient_int
from streamlens.operators.aggregates import (
    running_count,
    running_count_by,
    running_number_stats,
    running_sum,
)
from streamlens.operators.records import upper_lines
from streamlens.operators.sketches import approx_distinct, approx_quantiles
from streamlens.sinks.tables import append_to_table, snapshot_to_table
from streamlens.sinks.topics import read_topic_log, write_topic
from streamlens.sources.tables import read_table
from streamlens.streaming.run import replay_job


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text-line table: ``seq``, ``arrival_batch``, ``value``."""
    return read_table(spark, data_dir, "text_lines").select("seq", "arrival_batch", "value")


def line_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines received, every line counted."""
    return running_count(text_lines(spark, data_dir), "NumberOfLines")


def line_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count after each micro-batch: one row per arrival batch.

    Lines are counted per batch first; the running total then runs over the
    per-batch counts, one row per micro-batch, not over the lines.
    """
    per_batch = text_lines(spark, data_dir).groupBy("arrival_batch").agg(
        F.count(F.lit(1)).alias("_n")
    )
    upto = Window.orderBy("arrival_batch").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select("arrival_batch", F.sum("_n").over(upto).alias("NumberOfLines"))


def line_sum_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit sum of the lines that read as integers."""
    return running_sum(text_lines(spark, data_dir), "value", "SumOfInputNumbers")


def line_stats_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, minimum and maximum of the lines that read as integers."""
    return running_number_stats(text_lines(spark, data_dir), "value")


def line_count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct whole line, exactly as received."""
    lines = text_lines(spark, data_dir).select(F.col("value").alias("Names"))
    return running_count_by(lines, ["Names"], "count")


def lenient_int_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with its lenient 32-bit integer (NULL when it is not a number)."""
    return text_lines(spark, data_dir).select("seq", "value", lenient_int("value").alias("Number"))


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Estimated number of distinct whole lines; a mergeable sketch, so it streams."""
    return rows.agg(approx_distinct("value", 0.01).alias("distinct_lines"))


def line_distinct_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct whole lines (HyperLogLog++, ~1% error)."""
    return distinct_lines(text_lines(spark, data_dir))


def line_number_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the lines that read as integers."""
    numbers = text_lines(spark, data_dir).select(lenient_int("value").alias("n"))
    p50, p90, p99 = approx_quantiles("n", [0.5, 0.9, 0.99], 10_000)
    return numbers.agg(p50.alias("p50"), p90.alias("p90"), p99.alias("p99"))


# ---- streaming jobs ----


def start_line_count(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode line count, snapshot replaced after each micro-batch."""
    return snapshot_to_table(running_count(stream), target, checkpoint, trigger)


def start_line_count_snapshots(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep every snapshot a complete-mode line count emits, keyed by the latest batch."""
    counts = stream.agg(
        F.max("arrival_batch").alias("arrival_batch"), F.count(F.lit(1)).alias("NumberOfLines")
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(keep).start()


def start_line_sum(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode running sum of lenient integers."""
    return snapshot_to_table(running_sum(stream, "value"), target, checkpoint, trigger)


def start_line_stats(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode running count, sum, mean, min and max of lenient integers."""
    return snapshot_to_table(running_number_stats(stream, "value"), target, checkpoint, trigger)


def start_name_counts(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode count per distinct line."""
    names = stream.select(F.col("value").alias("Names"))
    return snapshot_to_table(running_count_by(names, ["Names"]), target, checkpoint, trigger)


def start_distinct_lines(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode estimated number of distinct lines."""
    return snapshot_to_table(distinct_lines(stream), target, checkpoint, trigger)


def start_line_ingest(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every line once to a table; a restart resumes after the last commit."""
    return append_to_table(stream.select("seq", "arrival_batch", "value"), target, checkpoint, trigger)


def start_upper_relay(
    stream: DataFrame, topic: str, checkpoint: str, servers: str | None = None, path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish every line upper-cased, with no key, to ``topic``."""
    return write_topic(upper_lines(stream), topic, checkpoint, servers, path, trigger)


def line_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the line stream, one micro-batch per arrival batch, into a table."""
    job = replay_job(
        spark, text_lines(spark, data_dir), "arrival_batch",
        lambda s, d: start_line_ingest(s, f"{d}/table", f"{d}/checkpoint"),
        "line-ingest",
    )
    return spark.read.parquet(f"{job}/table")


def lines_upper_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line upper-cased to a topic log; returns the published messages."""
    job = replay_job(
        spark, text_lines(spark, data_dir), "arrival_batch",
        lambda s, d: start_upper_relay(s, "lines-upper", f"{d}/checkpoint", path=f"{d}/topic"),
        "lines-upper",
    )
    return read_topic_log(spark, f"{job}/topic")


# ---- SQL of the expected result (DuckDB, tables as views), for checking the batch results ----

# Lenient integer of a line, in DuckDB.
_LENIENT = """CASE WHEN regexp_matches(regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
                                   '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
  THEN try_cast(regexp_extract(regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
                               '^([+-]?[0-9]*)', 1) || '0' AS HUGEINT) // 10 END"""

LENIENT_INT_PARSE_SQL = f"""
SELECT seq, value, (CASE WHEN n BETWEEN -2147483648 AND 2147483647 THEN n END)::INTEGER AS Number
FROM (SELECT seq, value, {_LENIENT} AS n FROM text_lines)
"""

LINE_COUNT_RUNNING_SQL = "SELECT count(*)::BIGINT AS NumberOfLines FROM text_lines"

LINE_COUNT_SNAPSHOTS_SQL = """
SELECT arrival_batch,
       (sum(count(*)) OVER (ORDER BY arrival_batch))::BIGINT AS NumberOfLines
FROM text_lines GROUP BY arrival_batch
"""

LINE_SUM_RUNNING_SQL = f"""
SELECT sum(Number)::BIGINT AS SumOfInputNumbers FROM ({LENIENT_INT_PARSE_SQL})
"""

LINE_STATS_RUNNING_SQL = f"""
SELECT count(Number)::BIGINT AS numbers, sum(Number)::BIGINT AS SumOfInputNumbers,
       avg(Number)::DOUBLE AS mean_number, min(Number) AS min_number, max(Number) AS max_number
FROM ({LENIENT_INT_PARSE_SQL})
"""

LINE_COUNT_BY_VALUE_SQL = """
SELECT value AS Names, count(*)::BIGINT AS count FROM text_lines GROUP BY value
"""

LINE_STREAM_TO_TABLE_SQL = "SELECT seq, arrival_batch, value FROM text_lines"

LINES_UPPER_TO_TOPIC_SQL = "SELECT NULL::VARCHAR AS key, upper(value) AS value FROM text_lines"
