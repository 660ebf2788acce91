"""Bursts, versions, merged sales, names, delays, forecasts, profiles and reconciliation against plain Python."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from streamlens.functions.json import is_json_object, json_record
from streamlens.plans import bands, colors, purchase_lines, purchases, sales, topics
from streamlens.schemas import PURCHASE_SCHEMA
from tests.conftest import assert_same_rows, data_dir, rows_of

FOLDERS = ["sf0.001", "odd"]
EPOCH = datetime(1970, 1, 1)


def collected(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def same(df, expected: list[tuple]) -> None:
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


# ---- JSON text ----

#: Made-up lines: damaged, repeated and mistyped members. Each with id, epoch seconds of the time and quantity.
JSON_LINES = [
    ('{"id":"a","quantity":1}] junk', None), ('{"id":"a","quantity":1}]', None), ('{"id":"a"},{"id":"b"}', None),
    ('{"id":"a"} {"id":"b"}', None), ("{'id':'a'}", None), ("[]", None), ("", None), (None, None), ("null", None),
    ('{"id":"a","id":5}', (None, None, None)), ('{"id":5,"id":"a"}', ("a", None, None)),
    (' {"id":"a","time":1740787200,"quantity":3} ', ("a", 1740787200, 3)),
    ('{"id":["a"],"time":"2025-03-01T02:00:00+02:00","quantity":"3"}', (None, 1740787200, None)),
    ('{"ID":"a","time":"2025-02-30T00:00:00Z","quantity":3.5}', (None, None, None)), ("{}", (None, None, None)),
]


def test_only_whole_objects_with_right_types_are_read(spark):
    lines = spark.createDataFrame([(line,) for line, _ in JSON_LINES], "value string")
    got = lines.select(is_json_object("value").alias("ok"), json_record("value", PURCHASE_SCHEMA).alias("r")).select(
        "ok", "r.id", F.unix_seconds("r.time").alias("time"), "r.quantity"
    )
    assert [tuple(r) for r in got.collect()] == [(bool(x), *(x or (None,) * 3)) for _, x in JSON_LINES]


def test_purchase_messages_take_no_epoch_times(spark):
    values = ['{"time":1740787200,"item":"a","quantity":1}', '{"time":"2025-03-01T00:00:00Z","item":"a","quantity":1}']
    records = spark.createDataFrame([(v.encode(), "purchase-feed") for v in values], "value binary, topic string")
    assert [r.time is None for r in topics.decode_purchases(records).collect()] == [True, False]


# ---- bursts and versions ----


def test_a_burst_ends_after_more_than_two_quiet_seconds(spark):
    hour = 3_600_000  # bursts may cross the hours in which busy colours are worked off
    millis = [0, 2000, 4001, hour - 1000, hour + 1000, hour + 3001, 2 * hour - 1, 2 * hour, 4 * hour]
    lines = spark.createDataFrame([(f"{m},red",) for m in [*millis, 2000]], "value string")
    got = colors.activity_bursts(colors.parse_timed_lines(lines))
    ends = [(0, 4000, 3), (4001, 6001, 1), (hour - 1000, hour + 3000, 2), (hour + 3001, hour + 5001, 1),
            (2 * hour - 1, 2 * hour + 2000, 2), (4 * hour, 4 * hour + 2000, 1)]
    same(got, [(EPOCH + timedelta(milliseconds=a), EPOCH + timedelta(milliseconds=b), "red", n) for a, b, n in ends])


@pytest.mark.parametrize("folder", FOLDERS)
def test_bursts_match_plain_python(spark, folder):
    times = defaultdict(list)
    for r in colors.color_lines(spark, data_dir(folder)).where("Created IS NOT NULL").collect():
        times[r.color].append(r.Created)
    expected, pause = [], timedelta(seconds=2)
    for color, own in times.items():
        own.sort()
        start, last, n = own[0], own[0], 0
        for t in own:
            if t - last > pause:
                expected.append((start, last + pause, color, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((start, last + pause, color, n))
    same(colors.color_bursts(spark, data_dir(folder)), expected)


def versions(rows: list[tuple]) -> list[tuple]:
    out, own = [], defaultdict(list)
    for name, rec, power in sorted(rows, key=lambda r: r[1]):
        if name is not None:
            own[name].append((rec, power))
    for name, records in own.items():
        runs = []
        for rec, power in records:
            if not runs or runs[-1][0] != power:
                runs.append([power, rec, 0])
            runs[-1][2] += 1
        ends = [r[1] for r in runs[1:]] + [None]
        out += [(name, power, start, end, n) for (power, start, n), end in zip(runs, ends, strict=True)]
    return out


# ---- sales ----


@pytest.mark.parametrize("folder", FOLDERS)
def test_all_channels_count_each_purchase_once(spark, folder):
    d = data_dir(folder)
    sent = {(r.id, r.time, r.item, r.quantity) for r in purchases.purchases(spark, d).collect()}
    lines = purchase_lines.purchase_json_parse(spark, d)
    sent |= {(r.id, r.time, r.item, r.quantity) for r in lines.collect()}

    def decoded(value):
        try:
            found = json.loads(bytes(value).decode())
            assert isinstance(found, dict)
        except Exception:
            return None
        time = found.get("time")
        try:
            time = datetime.fromisoformat(time).astimezone(UTC).replace(tzinfo=None) if isinstance(time, str) else None
        except ValueError:
            time = None
        texts = [found.get(k) if isinstance(found.get(k), str) else None for k in ("id", "item")]
        n = found.get("quantity")
        return texts[0], time, texts[1], n if type(n) is int and abs(n) < 2**31 else None

    records = topics.topic_records(spark, d).where("topic = 'purchase-feed' AND value IS NOT NULL").collect()
    sent |= {x for r in records if (x := decoded(r.value))}
    totals = defaultdict(list)
    for _, time, item, n in sent:
        if time is not None:
            totals[time.replace(hour=0, minute=0, second=0, microsecond=0), item].append(n)
    expected = [
        (day, day + timedelta(days=1), item, sum(known) if (known := [n for n in own if n is not None]) else None)
        for (day, item), own in totals.items()
    ]
    same(sales.all_channel_daily_sales(spark, d), expected)


def test_spellings_of_one_product(spark):
    # Made-up items: case, outer white space and two ways to write an accent; inner white space matters.
    items = ["Zoë", "Zoë", "ZOË ", "zoe", "zo e", " zoë", "b", "B", None, "", " "]
    rows = spark.createDataFrame([(x,) for x in [*items, "ZOË ", "B", "b"]], "item string")
    zoe = {"Zoë": 1, "Zoë": 1, "ZOË ": 2, " zoë": 1}
    expected = [(x, "ZOË ", n, 5) for x, n in zoe.items()] + [("zoe", "zoe", 1, 1), ("zo e", "zo e", 1, 1)]
    expected += [("b", "B", 2, 4), ("B", "B", 2, 4), ("", "", 1, 2), (" ", "", 1, 2)]
    same(sales.product_names(rows), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_names_match_plain_python(spark, folder):
    d = data_dir(folder)
    counts = Counter(r.item for r in purchases.purchases(spark, d).collect() if r.item is not None)
    groups = defaultdict(list)
    for item in counts:
        groups[unicodedata.normalize("NFC", item.strip().casefold())].append(item)
    expected = []
    for own in groups.values():
        product = min(own, key=lambda x: (-counts[x], x))
        expected += [(x, product, counts[x], sum(counts[y] for y in own)) for x in own]
    same(sales.item_spelling_master(spark, d), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_delay_drops_what_its_watermark_drops(spark, folder):
    d = data_dir(folder)
    rows, latest, late = purchases.purchases(spark, d).collect(), None, []
    batches = defaultdict(list)
    for r in rows:
        batches[r.arrival_batch].append(r)
    for _, own in sorted(batches.items()):
        for r in own:
            if latest and r.time:
                end = r.time.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)
                late.append((latest - end, r.quantity or 0))
        latest = max([r.time for r in own if r.time] + ([latest] if latest else []), default=None)
    expected, timed = [], sum(r.time is not None for r in rows)
    while not expected or expected[-1][1]:
        delay = timedelta(hours=len(expected))
        dropped = [q for by, q in late if by >= delay]
        expected.append((len(expected), len(dropped), sum(dropped), len(dropped) / timed))
    assert_same_rows(rows_of(sales.watermark_delay_choice(spark, d)), sorted(expected, key=lambda r: str(r[0])))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_week_and_sees_no_test_day(spark, folder):
    table = purchases.purchases(spark, data_dir(folder)).cache()
    got = {(r.day, r.item): r for r in sales.weekly_forecast(table).collect()}
    totals, days = Counter(), set()
    for r in table.where("time IS NOT NULL").collect():
        day = r.time.replace(hour=0, minute=0, second=0, microsecond=0)
        days.add(day)
        if r.item is not None:
            totals[day, r.item] += r.quantity or 0
    week = [max(days) - timedelta(days=k) for k in range(7)]
    items = {item for day, item in totals if day < min(week)}
    assert set(got) == {(day, item) for day in week for item in items}
    assert all(r.actual == totals[key] for key, r in got.items())
    naive = sum(abs(totals[day - timedelta(days=7), item] - r.actual) for (day, item), r in got.items())
    assert sum(abs(r.forecast - r.actual) for r in got.values()) <= naive
    changed = table.withColumn("quantity", F.when(F.col("time") >= F.lit(min(week)), 999).otherwise(F.col("quantity")))
    assert {(r.day, r.item): r.forecast for r in sales.weekly_forecast(changed).collect()} == {k: r.forecast for k, r in got.items()}


# ---- players, bands and cars ----


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_match_plain_python(spark, folder):
    d = data_dir(folder)
    of_band, catalog = defaultdict(list), {g["id"]: g for g in collected(bands.guitars(spark, d))}
    for b in collected(bands.bands(spark, d)):
        of_band[b["id"]].append({k: b[k] for k in ("name", "hometown", "year")})
    for own in of_band.values():
        own.sort(key=lambda b: [(b[k] is not None, b[k]) if b[k] is not None else (False,) for k in ("year", "hometown", "name")])
    expected = []
    for p in collected(bands.players(spark, d)):
        played = p["guitars"] and [{k: catalog[g][k] for k in ("make", "model", "guitar_type")} for g in p["guitars"] if g in catalog]
        expected.append({"id": p["id"], "name": p["name"], "bands": of_band.get(p["band"], []), "guitars": played})
    got = collected(bands.player_profiles_to_topic(spark, d))
    assert sorted(got, key=lambda p: p["id"]) == sorted(expected, key=lambda p: p["id"])


def test_band_lines_meet_their_players(spark, workdir):
    # Made-up lines: a repeated one, mistyped and missing ids, and text that is no object.
    values = ['{"id":1,"name":"a","year":"7"}', '{"id":1,"name":"a","year":"7"}', '{"id":"1"}', '{"name":"b"}', '{"id":2}]', ' {"id":3,"x":[1]} ']
    batches = [(k, k % 3, v) for k, v in enumerate(values)]
    spark.createDataFrame(batches, "seq long, arrival_batch int, value string").write.parquet(f"{workdir}/band_lines.parquet")
    players = [(10, "p", [5, 5], 1), (11, None, None, 1), (12, "q", [], 3), (13, "r", [], None)]
    spark.createDataFrame(players, "id long, name string, guitars array<long>, band long").write.parquet(f"{workdir}/guitar_players.parquet")
    static = spark.createDataFrame([(1, "x", "y", 1990)], "id long, name string, hometown string, year long")
    static.write.json(f"{workdir}/bands")
    got = bands.band_lines_with_players(spark, workdir, f"{workdir}/bands")
    assert got.columns == ["seq", "id", "name", "hometown", "year", "player_id", "player_name", "guitars"]
    same(got, [(s, 1, "a", None, None, *p) for s in (0, 1) for p in ((10, "p", [5, 5]), (11, None, None))]
         + [(5, 3, None, None, None, 12, "q", [])])
