"""Players and bands: static, stream-static and stream-stream joins, and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.json import json_record, record_to_json
from streamlens.operators.joins import equi_join
from streamlens.operators.records import conform, encode_records, parse_json_lines
from streamlens.schemas import BAND_SCHEMA
from streamlens.session import new_work_dir
from streamlens.sinks.tables import append_to_table, read_snapshot, snapshot_to_table
from streamlens.sinks.topics import publish, read_topic_log
from streamlens.sources.files import read_json, reusable_schema
from streamlens.sources.tables import read_table
from streamlens.streaming.run import replay_job

MEMBER_COLUMNS = ["player_id", "player_name", "guitars", "band", "band_name", "hometown", "year"]


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player table: ``id``, ``name``, ``guitars``, ``band``."""
    return read_table(spark, data_dir, "guitar_players").select("id", "name", "guitars", "band")


def bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band table: ``id``, ``name``, ``hometown``, ``year``."""
    return read_table(spark, data_dir, "bands").select("id", "name", "hometown", "year")


def band_members(player_rows: DataFrame, band_rows: DataFrame, salt: int = 1) -> DataFrame:
    """Each player paired with every band row of the band they name (inner join).

    Works with either side, or both, streaming.
    """
    p = player_rows.select(
        F.col("id").alias("player_id"), F.col("name").alias("player_name"), "guitars", "band"
    )
    b = band_rows.select(
        F.col("id").alias("band_id"), F.col("name").alias("band_name"), "hometown", "year"
    )
    return equi_join(p, b, "band", "band_id", salt=salt).select(*MEMBER_COLUMNS)


def player_band_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players joined to their band rows (static tables)."""
    return band_members(players(spark, data_dir), bands(spark, data_dir))


def band_stream_player_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands enriched with the static player table; equal for any cut of the band stream."""
    return band_members(players(spark, data_dir), bands(spark, data_dir))


def player_band_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and bands joined as two streams with no time bound; every pair once."""
    return band_members(players(spark, data_dir), bands(spark, data_dir))


def band_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per existing band; a repeated band row does not double the count."""
    known = bands(spark, data_dir).select(F.col("id").alias("band"))
    named = players(spark, data_dir).join(known, on="band", how="left_semi")
    return named.groupBy("band").agg(F.count_distinct("id").alias("players"))


def guitars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guitar catalog: ``id``, ``make``, ``model``, ``guitar_type``."""
    return read_table(spark, data_dir, "guitars").select("id", "make", "model", "guitar_type")


def band_guitar_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per existing band and guitar type they play (NULL type a group of its own).

    Each player's guitar list is exploded and matched to the catalog; a player
    counts once per (band, type) however many such guitars they list.
    """
    known = bands(spark, data_dir).select(F.col("id").alias("band"))
    members = players(spark, data_dir).join(known, on="band", how="left_semi")
    played = members.select("band", F.col("id").alias("player"), F.explode("guitars").alias("guitar"))
    catalog = guitars(spark, data_dir).select(F.col("id").alias("guitar"), "guitar_type")
    typed = played.join(catalog, on="guitar", how="inner")
    return typed.groupBy("band", "guitar_type").agg(F.count_distinct("player").alias("players"))


def parse_with_inferred_schema(
    spark: SparkSession, static_json: str, lines: DataFrame, col: str = "value"
) -> DataFrame:
    """Infer a schema from static JSON files and parse JSON ``lines`` with it.

    ``lines`` may be a stream. The inferred fields come out in alphabetical
    order; a malformed static line does not leak ``_corrupt_record`` into it.
    """
    return parse_json_lines(lines, infer_schema(spark, static_json), col=col)


def infer_schema(spark: SparkSession, static_json: str) -> T.StructType:
    """The schema inferred from static JSON files, fit for parsing streams."""
    return reusable_schema(read_json(spark, static_json))


# ---- refreshing the band table ----

_BAND_FACTS = ["name", "hometown", "year"]


def band_updates(lines: DataFrame) -> DataFrame:
    """The newest name, hometown and year of each band that JSON lines name, each from the last line that has it."""
    records = lines.select("seq", json_record("value", BAND_SCHEMA).alias("band")).select("seq", "band.*")
    newest = (F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"new_{c}") for c in _BAND_FACTS)
    return records.where(F.col("id").isNotNull()).groupBy("id").agg(*newest)


def refreshed_bands(band_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """The band table with what :func:`band_updates` found, and a row for each new band.

    Values that no line gives stay as they are; all rows of an id are updated alike.
    """
    return band_rows.join(updates, "id", "full").select(
        "id", *(F.coalesce(f"new_{c}", c).alias(c) for c in _BAND_FACTS)
    )


def start_band_refresh(
    lines: DataFrame, band_rows: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Replace the refreshed band table after each micro-batch of band lines."""
    return snapshot_to_table(
        band_updates(lines), target, checkpoint, trigger, lambda updates: refreshed_bands(band_rows, updates)
    )


def band_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the band lines over the band table; returns the table as it is in the end."""
    static = bands(spark, data_dir)
    job = replay_job(
        spark, read_table(spark, data_dir, "band_lines").select("seq", "arrival_batch", "value"), "arrival_batch",
        lambda s, d: start_band_refresh(s, static, f"{d}/table", f"{d}/checkpoint"), "band-refresh",
    )
    return read_snapshot(spark, f"{job}/table")


# ---- player profiles ----

PROFILE_SCHEMA = (
    "id bigint, name string, bands array<struct<name: string, hometown: string, year: bigint>>, "
    "guitars array<struct<make: string, model: string, guitar_type: string>>"
)


def player_profiles(player_rows: DataFrame, band_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each player with the rows of their band and the guitars they play, written out.

    ``bands`` is in order of year, hometown and name (NULLs first) and empty for an unknown or missing band.
    ``guitars`` keeps the order and repeats of the player's list without unknown guitars; a NULL list stays NULL.
    """
    of_band = band_rows.groupBy(F.col("id").alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("year", "hometown", "name"))).alias("bands")
    )
    of_band = of_band.withColumn("bands", F.transform("bands", lambda b: F.struct(b["name"], b["hometown"], b["year"])))
    listed = player_rows.select("id", F.posexplode("guitars").alias("place", "guitar"))
    known = listed.join(catalog.withColumnRenamed("id", "guitar"), "guitar")
    played = known.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("place", "make", "model", "guitar_type"))).alias("played")
    )
    played = played.withColumn("played", F.transform("played", lambda g: F.struct(g["make"], g["model"], g["guitar_type"])))
    whole = player_rows.join(of_band, "band", "left").join(played, "id", "left")
    return whole.select(
        "id", "name", F.coalesce("bands", F.array()).alias("bands"),
        F.when(F.col("guitars").isNotNull(), F.coalesce("played", F.array())).alias("guitars"),
    )


def player_profiles_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per player with their band and guitars; returns the profiles read back from the topic."""
    profiles = player_profiles(players(spark, data_dir), bands(spark, data_dir), guitars(spark, data_dir))
    topic = new_work_dir(spark, "player-profiles")
    publish(encode_records(profiles, F.col("id"), record_to_json(profiles.columns)), "player-profiles", path=topic)
    return read_topic_log(spark, topic).select(F.from_json("value", PROFILE_SCHEMA).alias("p")).select("p.*")


# ---- bands arriving as JSON lines ----


def line_members(lines: DataFrame, schema: T.StructType, player_rows: DataFrame) -> DataFrame:
    """Each JSON line of a band paired with every player who names its id; ``lines`` may be a stream."""
    parsed = parse_json_lines(lines, schema, keep=["seq"])
    known = conform(parsed, BAND_SCHEMA, keep=["seq"])  # a field that the static bands lack is NULL
    p = player_rows.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"), "guitars", "band")
    return equi_join(known, p, "id", "band").drop("band")


def start_line_members(
    lines: DataFrame, schema: T.StructType, player_table: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the players of each arriving band line; the player table is static."""
    return append_to_table(line_members(lines, schema, player_table), target, checkpoint, trigger)


def band_lines_with_players(spark: SparkSession, data_dir: str, static_json: str) -> DataFrame:
    """Stream the band lines, read with the schema of the static JSON bands, into a table with their players."""
    lines = read_table(spark, data_dir, "band_lines").select("seq", "arrival_batch", "value")
    schema, static = infer_schema(spark, static_json), players(spark, data_dir)
    job = replay_job(
        spark, lines, "arrival_batch",
        lambda s, d: start_line_members(s, schema, static, f"{d}/table", f"{d}/checkpoint"), "band-lines",
    )
    return spark.read.parquet(f"{job}/table")


# ---- streaming jobs ----


def start_stream_static_join(
    band_stream: DataFrame, player_table: DataFrame, target: str, checkpoint: str, salt: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the players of each arriving band row; the player table is static.

    Stateless: Spark broadcasts the static side when its size allows.
    """
    return append_to_table(band_members(player_table, band_stream, salt), target, checkpoint, trigger)


def start_stream_stream_join(
    player_stream: DataFrame, band_stream: DataFrame, target: str, checkpoint: str, salt: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append player-band pairs as soon as both rows have arrived, in any order.

    Both sides stay in the checkpointed state forever (no watermark), so state
    grows with the input; use the RocksDB state store for large inputs.
    """
    return append_to_table(band_members(player_stream, band_stream, salt), target, checkpoint, trigger)


# ---- SQL of the expected result (DuckDB, tables as views), for checking the results ----

PLAYER_BAND_JOIN_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.guitars, p.band,
       b.name AS band_name, b.hometown, b.year
FROM guitar_players p JOIN bands b ON p.band = b.id
"""

BAND_GUITAR_TYPES_SQL = """
WITH played AS (
  SELECT p.band, p.id AS player, unnest(p.guitars) AS guitar FROM guitar_players p
  WHERE p.band IN (SELECT id FROM bands))
SELECT band, g.guitar_type, count(DISTINCT player)::BIGINT AS players
FROM played JOIN guitars g ON played.guitar = g.id GROUP BY band, g.guitar_type
"""

BAND_PLAYER_COUNTS_SQL = """
SELECT band, count(DISTINCT id)::BIGINT AS players FROM guitar_players
WHERE band IN (SELECT id FROM bands) GROUP BY band
"""
