"""Purchases sent as raw JSON lines: parsing, quarantine and window totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.json import json_record
from streamlens.operators.quarantine import json_line_reason
from streamlens.operators.windows import window_totals
from streamlens.schemas import PURCHASE_SCHEMA
from streamlens.session import use_utc
from streamlens.sinks.tables import append_to_table, for_each_batch, snapshot_to_table
from streamlens.sources.tables import read_table

PURCHASE_FIELDS = [f.name for f in PURCHASE_SCHEMA.fields]


def non_blank(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines holding more than JSON white space (blank lines carry no record)."""
    return lines.where(~F.col(col).rlike(r"^[ \t\r\n]*\z"))


def parse_purchase_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Add the parsed purchase ``record`` struct to each non-blank line."""
    return non_blank(lines, col).withColumn("record", json_record(col, PURCHASE_SCHEMA))


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line table, parsed."""
    return parse_purchase_lines(raw_lines(spark, data_dir))


def purchase_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows from JSON lines; malformed lines give rows of NULLs."""
    return purchase_lines(spark, data_dir).select("seq", "record.*")


def with_reason(parsed: DataFrame) -> DataFrame:
    """Parsed lines with the ``reason`` for setting them aside, NULL if they are complete."""
    return parsed.withColumn("reason", json_line_reason(F.col("value"), F.col("record"), PURCHASE_FIELDS))


def split_purchase_lines(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fully parsed rows, rejected lines with a ``reason``) of lines that have a reason."""
    good = tagged.where(F.col("reason").isNull()).select("seq", "record.*")
    bad = tagged.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return good, bad


def purchase_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse completely, with 'malformed' or 'incomplete'."""
    return split_purchase_lines(with_reason(purchase_lines(spark, data_dir)))[1]


# The window totals read only these two fields of each line.
TIME_QUANTITY = T.StructType([PURCHASE_SCHEMA["time"], PURCHASE_SCHEMA["quantity"]])


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line table: ``seq``, ``arrival_batch``, ``value``."""
    use_utc(spark)
    return read_table(spark, data_dir, "purchase_lines").select("seq", "arrival_batch", "value")


def _line_records(lines: DataFrame) -> DataFrame:
    return non_blank(lines).select(json_record("value", TIME_QUANTITY).alias("r")).select("r.*")


def sliding_totals(lines: DataFrame) -> DataFrame:
    """Total quantity per one-day window sliding hourly, ordered by window start."""
    return window_totals(_line_records(lines), "time", "quantity", "1 day", "1 hour").orderBy("Start")


def tumbling_totals(lines: DataFrame) -> DataFrame:
    """Total quantity per UTC day, in order."""
    totals = window_totals(
        _line_records(lines), "time", "quantity", "1 day", start="StartingDay", end="NextDay"
    )
    return totals.orderBy("StartingDay")


def purchase_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per one-day window sliding hourly, from JSON lines."""
    return sliding_totals(raw_lines(spark, data_dir))


def purchase_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per UTC day, from JSON lines."""
    return tumbling_totals(raw_lines(spark, data_dir))


# ---- streaming jobs ----


def start_quarantine(
    stream: DataFrame, good_target: str, bad_target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pass fully parsed rows to one table and rejected lines to a quarantine table."""

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reason(parse_purchase_lines(batch)).persist()  # both tables need every line parsed
        good, bad = split_purchase_lines(tagged)
        try:
            good.write.mode("overwrite").parquet(f"{good_target}/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{bad_target}/batch={batch_id}")
        finally:
            tagged.unpersist()

    return for_each_batch(stream, route, checkpoint, trigger)


def start_sliding_totals(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode sliding-window totals from JSON lines, ordered by window start."""
    return snapshot_to_table(sliding_totals(stream), target, checkpoint, trigger)


def start_tumbling_totals(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode totals per UTC day from JSON lines, in order."""
    return snapshot_to_table(tumbling_totals(stream), target, checkpoint, trigger)


def start_parsed_ingest(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append parsed purchase rows (NULL fields kept) to a table."""
    rows = parse_purchase_lines(stream).select("seq", "record.*")
    return append_to_table(rows, target, checkpoint, trigger)
