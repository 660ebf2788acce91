"""Timed colour lines ('epochMillis,label'): parsing, counts and watermarked windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.timed import epoch_millis_time, field_after_first_comma
from streamlens.operators.aggregates import running_count_by
from streamlens.operators.durations import duration_micros
from streamlens.operators.lateness import finalized_window_totals, late_rows
from streamlens.operators.quarantine import timed_line_reason
from streamlens.operators.runs import numbered_runs
from streamlens.operators.windows import window_totals
from streamlens.session import use_utc
from streamlens.sinks.tables import append_to_table, snapshot_to_table
from streamlens.sources.tables import read_table
from streamlens.streaming.run import one_watermark
from streamlens.streaming.late_rows import start_late_rows

WINDOW = "2 seconds"
DELAY = "2 seconds"
# Trigger of the live job: a micro-batch every 2 seconds.
LIVE_TRIGGER = {"processingTime": "2 seconds"}


def parse_timed_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add ``Created`` (epoch-millis time) and ``color`` (second field, untrimmed)."""
    return lines.withColumn("Created", epoch_millis_time(col)).withColumn(
        "color", field_after_first_comma(col)
    )


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line table: ``seq``, ``arrival_batch``, ``value``."""
    use_utc(spark)
    return read_table(spark, data_dir, "color_lines").select("seq", "arrival_batch", "value")


def color_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour-line table with its parsed time and label."""
    return parse_timed_lines(raw_lines(spark, data_dir))


def timed_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its event time and colour label; unreadable fields are NULL."""
    return color_lines(spark, data_dir).select("seq", "Created", "color")


def unreadable_lines(rows: DataFrame) -> DataFrame:
    """Parsed lines whose time or label is missing: ``seq``, ``value``, ``reason``."""
    reason = timed_line_reason(F.col("Created"), F.col("color"))
    return rows.select("seq", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def color_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose time or label cannot be read, with the reason."""
    return unreadable_lines(color_lines(spark, data_dir))


def color_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per colour label over the whole stream, whatever their time."""
    return running_count_by(color_lines(spark, data_dir), ["color"], "count")


def window_counts(rows: DataFrame) -> DataFrame:
    """Lines per colour per 2-second window (NULL times left out)."""
    return window_totals(
        rows, "Created", None, WINDOW, keys=["color"], start="start", end="end", total="count"
    )


def color_window_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per colour per 2-second window, late lines included."""
    return window_counts(color_lines(spark, data_dir))


def color_finalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per colour and 2-second window, the count a 2-second watermark finalizes."""
    return finalized_window_totals(
        color_lines(spark, data_dir), "Created", "arrival_batch", WINDOW, DELAY, ["color"], None,
        start="start", end="end", total="count",
    )


def color_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines a 2-second watermark drops as late, with the watermark of their batch."""
    late = late_rows(color_lines(spark, data_dir), "Created", "arrival_batch", WINDOW, DELAY)
    return late.select("seq", "Created", "color", "arrival_batch", "watermark")


def activity_bursts(rows: DataFrame, pause: str = "2 seconds") -> DataFrame:
    """Each colour's lines in bursts that end when no line follows within ``pause``.

    A burst ends ``pause`` after its last line; a pause of exactly that length doesn't end it. Lines without a
    readable time are left out, late and repeated ones count.
    """
    longest = duration_micros(pause)
    # Lines of one colour and time first become one row, so a busy colour is small before it is sorted.
    times = rows.where(F.col("Created").isNotNull()).groupBy("color", F.unix_micros("Created").alias("at")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    runs = numbered_runs(
        times, ["color"], "at", "at", lambda before, own: own - before <= longest, F.floor(F.col("at") / 3_600_000_000)
    )
    return runs.groupBy("color", "run").agg(
        F.timestamp_micros(F.min("at")).alias("start"), F.timestamp_micros(F.max("at") + longest).alias("end"),
        F.sum("lines").alias("count"),
    ).select("start", "end", "color", "count")


def color_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each colour was active: bursts of lines that end after two quiet seconds."""
    return activity_bursts(color_lines(spark, data_dir))


# ---- streaming jobs ----


def start_finalized_counts(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append-mode counts per colour and window, each window written once it closes.

    ``stream`` holds raw lines in ``value``. Run live with ``trigger=LIVE_TRIGGER``.
    """
    rows = parse_timed_lines(stream).where(F.col("Created").isNotNull())
    counts = (
        rows.withWatermark("Created", DELAY)
        .groupBy(F.window("Created", WINDOW).alias("w"), "color")
        .count()
    )
    out = counts.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "color", "count")
    with one_watermark(stream.sparkSession):
        return append_to_table(out, target, checkpoint, trigger)


def start_late_lines(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Side table of the lines the finalized counts drop as late, beside that job."""
    rows = parse_timed_lines(stream).select("seq", "Created", "color", "arrival_batch")
    return start_late_rows(rows, "Created", WINDOW, DELAY, target, checkpoint, trigger)


def start_quarantine(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append unreadable lines, with their reason, to a quarantine table."""
    return append_to_table(unreadable_lines(parse_timed_lines(stream)), target, checkpoint, trigger)


def start_window_counts(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode counts per colour and window, late lines included."""
    return snapshot_to_table(window_counts(parse_timed_lines(stream)), target, checkpoint, trigger)


def start_label_counts(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode count per colour label."""
    return snapshot_to_table(
        running_count_by(parse_timed_lines(stream), ["color"]), target, checkpoint, trigger
    )


# ---- SQL of the expected result (DuckDB, tables as views), for checking the batch results ----

_PARSED = """
SELECT seq, arrival_batch, value,
  CASE WHEN regexp_matches(split_part(value, ',', 1), '^-?[0-9]+$')
       THEN try_cast(split_part(value, ',', 1) AS BIGINT) END AS ms,
  CASE WHEN contains(value, ',') THEN split_part(value, ',', 2) END AS color
FROM color_lines
"""

TIMED_LINE_PARSE_SQL = f"""
SELECT seq, make_timestamp(ms * 1000) AS Created, color FROM ({_PARSED})
"""

COLOR_LINE_QUARANTINE_SQL = f"""
SELECT seq, value, CASE WHEN ms IS NULL THEN 'bad_time' ELSE 'no_label' END AS reason
FROM ({_PARSED}) WHERE ms IS NULL OR color IS NULL
"""

COLOR_LABEL_COUNTS_SQL = f"""
SELECT color, count(*)::BIGINT AS count FROM ({_PARSED}) GROUP BY color
"""

COLOR_WINDOW_COUNTS_COMPLETE_SQL = f"""
WITH b AS (SELECT ms - (((ms % 2000) + 2000) % 2000) AS s, color FROM ({_PARSED}) WHERE ms IS NOT NULL)
SELECT make_timestamp(s * 1000) AS start, make_timestamp((s + 2000) * 1000) AS "end",
       color, count(*)::BIGINT AS count
FROM b GROUP BY s, color
"""

# Watermark before batch b: max time of earlier batches minus 2 seconds.
_COLOR_MARKS = f"""
p AS ({_PARSED}),
per_batch AS (SELECT arrival_batch, max(ms) AS bmax FROM p GROUP BY arrival_batch),
marks AS (
  SELECT arrival_batch,
         max(bmax) OVER (ORDER BY arrival_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 2000 AS wm
  FROM per_batch),
rows AS (
  SELECT p.*, ms - (((ms % 2000) + 2000) % 2000) AS s, m.wm
  FROM p JOIN marks m USING (arrival_batch) WHERE ms IS NOT NULL)
"""

COLOR_LATE_ROWS_DROPPED_SQL = f"""
WITH {_COLOR_MARKS}
SELECT seq, make_timestamp(ms * 1000) AS Created, color, arrival_batch,
       make_timestamp(wm * 1000) AS watermark
FROM rows WHERE wm IS NOT NULL AND s + 2000 <= wm
"""

COLOR_FINALIZED_COUNTS_SQL = f"""
WITH {_COLOR_MARKS},
kept AS (SELECT * FROM rows WHERE wm IS NULL OR s + 2000 > wm),
counts AS (SELECT s, color, count(*)::BIGINT AS count FROM kept GROUP BY s, color)
SELECT make_timestamp(s * 1000) AS start, make_timestamp((s + 2000) * 1000) AS "end", color, count
FROM counts WHERE s + 2000 <= (SELECT max(ms) FROM p) - 2000
"""
