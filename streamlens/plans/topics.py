"""Jobs over message-broker topic records (key, value, topic, partition, offset, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.json import json_record
from streamlens.functions.text import utf8_text, valid_utf8
from streamlens.operators.quarantine import message_reason
from streamlens.operators.records import decode_values, key_value_pairs, upper_lines
from streamlens.operators.upsert import latest_by_key
from streamlens.operators.windows import leaderboard
from streamlens.plans.cars import cars
from streamlens.schemas import CAR_COLUMNS, CAR_SCHEMA, TOPIC_RECORD_SCHEMA
from streamlens.session import use_utc
from streamlens.sinks.keyed import upsert_by_key
from streamlens.sinks.tables import append_to_table, for_each_batch, snapshot_to_table
from streamlens.sinks.topics import read_topic_log, write_topic
from streamlens.sources.tables import read_table
from streamlens.sources.topics import only_topic
from streamlens.streaming.run import day_number, replay_job

CAR_TOPIC = "car-feed"
LINE_TOPIC = "line-feed"
PURCHASE_TOPIC = "purchase-feed"

# Purchase messages carry these fields; other members are ignored.
PURCHASE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("item", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records captured in the broker's record layout."""
    use_utc(spark)
    return read_table(spark, data_dir, "topic_records").select(*RECORD_COLUMNS)


def message_text(value: str = "value") -> F.Column:
    """The payload as text when it is well-formed UTF-8, else NULL."""
    return F.when(valid_utf8(value), utf8_text(value))


def decode_cars(records: DataFrame) -> DataFrame:
    """Car messages as ``partition``, ``offset``, ``timestamp``, ``value`` and the nine car fields.

    A NULL, non-UTF-8 or non-JSON payload gives all car fields NULL; a missing
    or mistyped member gives that field NULL.
    """
    car = json_record(message_text(), CAR_SCHEMA)
    return only_topic(records, CAR_TOPIC).select(
        "partition", "offset", "timestamp", "value", car.alias("car")
    ).select("partition", "offset", "timestamp", "value", "car.*")


def topic_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's topic and its value as text."""
    return decode_values(topic_records(spark, data_dir))


def topic_key_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message as text key and value."""
    return key_value_pairs(topic_records(spark, data_dir))


def message_counts(records: DataFrame) -> DataFrame:
    """Messages and largest offset per topic and partition."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.max("offset").alias("max_offset")
    )


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages (retries included) and largest offset per topic and partition."""
    return message_counts(topic_records(spark, data_dir))


def topic_car_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed car rows decoded from the car topic."""
    return decode_cars(topic_records(spark, data_dir)).select("partition", "offset", *CAR_COLUMNS)


def car_rejects(decoded: DataFrame) -> DataFrame:
    """Car messages that do not decode to a named car, with the reason."""
    reason = message_reason(F.col("value"), F.col("Name"))
    return decoded.select("partition", "offset", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def topic_car_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-topic messages set aside as 'no_value', 'not_text', 'not_json' or 'no_name'."""
    return car_rejects(decode_cars(topic_records(spark, data_dir)))


def topic_car_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest horsepower per car name, latest by (timestamp, partition, offset)."""
    decoded = decode_cars(topic_records(spark, data_dir))
    return latest_by_key(decoded, ["Name"], ["timestamp", "partition", "offset"], ["Horsepower"])


def decode_purchases(records: DataFrame) -> DataFrame:
    """Purchase messages as ``time``, ``item``, ``quantity`` (bad fields NULL)."""
    msg = json_record(message_text(), PURCHASE_MESSAGE_SCHEMA, epoch_times=False)
    return only_topic(records, PURCHASE_TOPIC).select(msg.alias("m")).select("m.*")


def topic_purchase_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity per item from the purchase topic (retries count again)."""
    rows = decode_purchases(topic_records(spark, data_dir))
    return leaderboard(rows, "time", "item", "quantity", "1 day", start="StartingDay", end="EndingDay")


def relay_lines(records: DataFrame) -> DataFrame:
    """Line-topic messages upper-cased, without key."""
    return upper_lines(only_topic(records, LINE_TOPIC).select(utf8_text("value").alias("value")))


def compare_latest(left: DataFrame, right: DataFrame, key: str, value: str, sides: tuple[str, str]) -> DataFrame:
    """Where two tables of one row per ``key`` agree on ``value``, differ (NULL equals NULL) or lack the key.

    ``sides`` names them: each gives a column ``<side>_<value>``, and ``<side>s_only`` or ``<side>_only`` as status.
    """
    a, b = (
        t.select(F.col(key), F.col(value).alias(f"{side}_{value.lower()}"), F.lit(True).alias(side))
        for t, side in zip((left, right), sides, strict=True)
    )
    both = a.join(b, key, "full")
    values = [f"{side}_{value.lower()}" for side in sides]
    status = (
        F.when(F.col(sides[1]).isNull(), f"{sides[0]}s_only").when(F.col(sides[0]).isNull(), f"{sides[1]}_only")
        .when(F.col(values[0]).eqNullSafe(F.col(values[1])), "equal").otherwise("different")
    )
    return both.select(key, *values, status.alias("status"))


def car_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the car topic and the car records agree on each car's latest horsepower, and what either lacks."""
    recorded = latest_by_key(cars(spark, data_dir), ["Name"], ["rec_id"], ["Horsepower"])
    return compare_latest(recorded, topic_car_upsert(spark, data_dir), "Name", "Horsepower", ("record", "topic"))


# ---- streaming jobs ----


def start_raw_ingest(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land every record, all seven columns, once; a restart resumes after committed offsets."""
    return append_to_table(records.select(*RECORD_COLUMNS), target, checkpoint, trigger)


def start_upper_relay(records: DataFrame, topic: str, checkpoint: str, **target) -> StreamingQuery:
    """Relay line-topic messages upper-cased and keyless to ``topic``."""
    return write_topic(relay_lines(records), topic, checkpoint, **target)


def start_key_value_pairs(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each record as text key and value.

    For a live topic pass ``read_topic(..., starting_offsets="latest")``: the
    first run starts at the latest offsets, later runs resume from the checkpoint.
    """
    return append_to_table(key_value_pairs(records), target, checkpoint, trigger)


def start_value_decode(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each record's topic and value as text."""
    return append_to_table(decode_values(records), target, checkpoint, trigger)


def start_message_counts(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode messages and largest offset per topic and partition."""
    return snapshot_to_table(message_counts(records), target, checkpoint, trigger)


def start_purchase_leaderboard(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Complete-mode daily quantity per item from the purchase topic."""
    board = leaderboard(
        decode_purchases(records), "time", "item", "quantity", "1 day",
        start="StartingDay", end="EndingDay",
    )
    return snapshot_to_table(board, target, checkpoint, trigger)


def start_car_quarantine(
    records: DataFrame, good_target: str, bad_target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pass decodable car messages on and set the others aside with a reason."""

    def route(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_cars(batch)
        named = decoded.where(F.col("Name").isNotNull()).select("partition", "offset", *CAR_COLUMNS)
        named.write.mode("overwrite").parquet(f"{good_target}/batch={batch_id}")
        car_rejects(decoded).write.mode("overwrite").parquet(f"{bad_target}/batch={batch_id}")

    return for_each_batch(records, route, checkpoint, trigger)


def start_car_upsert(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert the latest horsepower per car name from the car topic each micro-batch."""
    decoded = decode_cars(records)
    return upsert_by_key(
        decoded, target, ["Name"], ["timestamp", "partition", "offset"], ["Horsepower"], checkpoint,
        trigger,
    )


def _replayed(spark: SparkSession, data_dir: str, start, purpose: str) -> str:
    records = topic_records(spark, data_dir).withColumn("_day", day_number("timestamp"))
    return replay_job(spark, records, "_day", lambda s, d: start(s.drop("_day"), d), purpose)


def topic_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all topic records in a table through a checkpointed stream; returns the table."""
    job = _replayed(
        spark, data_dir, lambda s, d: start_raw_ingest(s, f"{d}/table", f"{d}/checkpoint"),
        "topic-ingest",
    )
    return spark.read.parquet(f"{job}/table")


def topic_lines_upper_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the line topic upper-cased to a second topic log; returns its messages."""
    job = _replayed(
        spark, data_dir,
        lambda s, d: start_upper_relay(s, "lines-upper", f"{d}/checkpoint", path=f"{d}/topic"),
        "topic-relay",
    )
    return read_topic_log(spark, f"{job}/topic")


# ---- SQL of the expected result (DuckDB, tables as views), for checking the results ----

TOPIC_MESSAGE_COUNTS_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS messages, max("offset") AS max_offset
FROM topic_records GROUP BY topic, "partition"
"""

TOPIC_RAW_INGEST_SQL = """
SELECT key, value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       timestampType
FROM topic_records
"""
