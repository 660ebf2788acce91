"""Purchases across channels and over time: merged sales, product names, lateness and demand."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.lateness import batch_watermarks
from streamlens.operators.windows import sort_board
from streamlens.plans.purchase_lines import parse_purchase_lines, raw_lines
from streamlens.plans.purchases import daily_board, purchases
from streamlens.plans.topics import PURCHASE_TOPIC, message_text, topic_records
from streamlens.schemas import PURCHASE_SCHEMA
from streamlens.session import new_work_dir
from streamlens.sources.topics import only_topic

_FIELDS = [f.name for f in PURCHASE_SCHEMA.fields]
_DAY, _HOUR = 86_400_000_000, 3_600_000_000

# ---- one set of sales from all channels ----


def merged_purchases(rows: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Purchases from files, JSON lines and the purchase topic, each once however often and wherever it was sent.

    Purchases equal in id, time, item and quantity are one (NULL equals NULL); those without a time are left out.
    """
    messages = only_topic(records, PURCHASE_TOPIC).select(message_text().alias("value"))
    sent = parse_purchase_lines(lines.select("value").union(messages)).select("record.*")
    return rows.select(*_FIELDS).union(sent.select(*_FIELDS)).where(F.col("time").isNotNull()).distinct()


def all_channel_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per item and UTC day over all channels; the merged purchases are kept as a table."""
    merged = merged_purchases(purchases(spark, data_dir), raw_lines(spark, data_dir), topic_records(spark, data_dir))
    table = new_work_dir(spark, "merged-purchases")
    merged.write.parquet(table)
    return sort_board(daily_board(spark.read.parquet(table)), "StartingDay", "totalQuantity", "Products")


# ---- product names ----


def spelling_key(item: str) -> str:
    """What spellings of one product have in common: no outer white space, letter case or way to write accents."""
    plain = unicodedata.normalize("NFD", item).casefold()
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", plain).strip())


def product_names(rows: DataFrame, item: str = "item") -> DataFrame:
    """Each spelling of ``item`` beside its product, named by the spelling with the most rows.

    Among equally frequent spellings the first in code point order names the product. NULL is no spelling. Only
    distinct spellings leave the aggregation, so the normalisation in Python sees each once.
    """

    @F.pandas_udf("string")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for items in batches:
            yield items.map(spelling_key)

    found = rows.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("item_rows"))
    found = found.withColumn("key", keys("item"))
    products = found.groupBy("key").agg(
        F.min_by("item", F.struct(-F.col("item_rows"), "item")).alias("product"), F.sum("item_rows").alias("product_rows")
    )
    return found.join(products, "key").select("item", "product", "item_rows", "product_rows")


def item_spelling_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product name for every spelling of an item, so that leaderboards need not split products."""
    return product_names(purchases(spark, data_dir))


# ---- what a watermark delay costs ----


def dropped_by_delay(rows: DataFrame, time: str, batch: str, quantity: str) -> DataFrame:
    """Rows and quantity that daily totals lose at each watermark delay of whole hours, up to the first that loses none.

    A row is lost if its UTC day ended at least the delay before the largest time of earlier batches. So each row
    has a longest delay that still drops it; counts per such delay, summed from the longest down, answer for all.
    """
    timed = rows.where(F.col(time).isNotNull())
    micros = F.unix_micros(time)
    parts = timed.groupBy(batch, (micros - F.pmod(micros, F.lit(_DAY)) + _DAY).alias("day_end")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.col(quantity).cast("long")), F.lit(0)).alias("quantity")
    )
    late_by = F.unix_micros("watermark") - F.col("day_end")
    marked = parts.join(batch_watermarks(rows, time, batch, "0 hours"), batch)
    lost = marked.groupBy(F.when(late_by >= 0, F.floor(late_by / _HOUR)).otherwise(-1).cast("int").alias("hours")).agg(
        F.sum("rows").alias("rows"), F.sum("quantity").alias("quantity")
    )
    longest = lost.agg(F.coalesce(F.max("hours"), F.lit(-1)).alias("longest"))
    every = longest.select(F.explode(F.sequence(F.lit(-1), F.col("longest") + 1)).alias("hours"))  # few rows
    longer = Window.orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, 0)
    sums = every.join(lost, "hours", "left").select(
        "hours", *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(c) for c in ("rows", "quantity")),
        F.sum("rows").over(Window.partitionBy()).alias("all"),
    )
    return sums.where("hours >= 0").select(
        F.col("hours").alias("delay_hours"), F.col("rows").alias("dropped_rows"), F.col("quantity").alias("dropped_quantity"),
        F.coalesce(F.try_divide("rows", "all"), F.lit(0.0)).alias("dropped_share"),
    )


def watermark_delay_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchases each watermark delay would drop from the daily totals, so that a delay can be chosen."""
    return dropped_by_delay(purchases(spark, data_dir), "time", "arrival_batch", "quantity")


# ---- demand ----

#: Forecasts to choose from: a quantile of the quantities of so many days before the week, or the week before (None).
FORECASTS = [None, *((days, q) for days in (7, 14, 28) for q in (0.4, 0.5, 0.6))]
_AHEAD = 7


def _forecast(way: tuple | None, past: Column, day: Column) -> Column:
    """The forecast for the ``day``-th day of a week from ``past`` quantities, the latest first."""
    if way is None:
        return F.get(past, F.lit(_AHEAD - 1) - day).cast("double")
    days, q = way
    known = F.array_sort(F.slice(past, 1, days))
    return F.get(known, F.floor((F.size(known) - 1) * q).cast("int")).cast("double")


def _weeks(daily: DataFrame, first: int, last: int) -> DataFrame:
    """The items sold before a week that ends on day ``last``: their past quantities, and each day of the week."""
    begin = last - _AHEAD + 1
    length = min(28, begin - first)  # days before the first one are not known to be empty
    known = daily.where(F.col("day") < begin).groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("day") >= begin - length, F.struct("day", "quantity")))).alias("by_day")
    )
    past = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda k: F.coalesce(F.try_element_at("by_day", F.lit(begin) - k), F.lit(0)))
    days = known.select("item", past.alias("past"), F.explode(F.sequence(F.lit(0), F.lit(_AHEAD - 1))).alias("k"))
    actual = daily.select("item", (F.col("day") - begin).alias("k"), F.col("quantity").alias("actual"))
    return days.join(actual, ["item", "k"], "left").fillna(0, "actual").withColumn("day", F.col("k") + begin)


def weekly_forecast(rows: DataFrame) -> DataFrame:
    """Each item's quantity on the last seven days, forecast from the days before.

    Of several simple forecasts the one is taken that would have been best, in the sum of absolute errors, for the
    week before. Only the quantities of earlier days are used. Days are UTC; rows without time or item are left
    out, except that the latest day of any row is the last one.
    """
    day = F.floor(F.unix_micros("time") / _DAY).cast("int")
    daily = rows.where("time IS NOT NULL AND item IS NOT NULL").groupBy("item", day.alias("day")).agg(
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("quantity")
    )
    first, last = rows.agg(F.min(day), F.max(day)).first()
    if last is None or last - _AHEAD < first:
        first, last = 0, _AHEAD  # no earlier day: there is no item to forecast
        daily = daily.limit(0)
    way = None
    if last - 3 * _AHEAD >= first:
        trial = _weeks(daily.where(F.col("day") <= last - _AHEAD), first, last - _AHEAD)
        errors = trial.agg(
            *(F.sum(F.abs(_forecast(w, F.col("past"), F.col("k")) - F.col("actual"))).alias(str(n)) for n, w in enumerate(FORECASTS))
        ).first()
        way = min(zip(FORECASTS, errors, strict=True), key=lambda x: float("inf") if x[1] is None else x[1])[0]
    return _weeks(daily, first, last).select(
        F.timestamp_seconds(F.col("day").cast("long") * 86_400).alias("day"), "item",
        F.coalesce(_forecast(way, F.col("past"), F.col("k")), F.lit(0.0)).alias("forecast"), "actual",
    )


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's daily quantity forecast a week ahead, beside what was sold."""
    return weekly_forecast(purchases(spark, data_dir))
