"""Column functions on hand-made edge cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.json import is_json_object, json_record, record_to_json
from streamlens.functions.numbers import lenient_int
from streamlens.functions.timed import epoch_millis_time, field_after_first_comma
from streamlens.schemas import PURCHASE_SCHEMA


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_lenient_int_accepts_what_a_lenient_cast_accepts(spark):
    values = [" 7 ", "+4", "1.9", "-1.9", ".5", "5.", "007", "\t12\r\n", "-.5", "2147483647"]
    assert _one_col(spark, values, lenient_int) == [7, 4, 1, -1, 0, 5, 7, 12, 0, 2147483647]


def test_lenient_int_rejects_everything_else(spark):
    values = ["x", "", "1e2", "3000000000", "-", ".", "0x1F", "n/a", "١٢", "1 2", "\x0b5", None,
              "2147483648", "99999999999999999999.5"]
    assert _one_col(spark, values, lenient_int) == [None] * len(values)


def test_timed_line_fields(spark):
    lines = ["7000,blue", "40000, purple", "7000,", "abc,red", "blue", "7000,red,x", "", "-5,x",
             "+7,y", "99999999999999999999,z"]
    created = _one_col(spark, lines, epoch_millis_time)
    color = _one_col(spark, lines, field_after_first_comma)
    assert created == [
        datetime(1970, 1, 1, 0, 0, 7), datetime(1970, 1, 1, 0, 0, 40), datetime(1970, 1, 1, 0, 0, 7),
        None, None, datetime(1970, 1, 1, 0, 0, 7), None, datetime(1969, 12, 31, 23, 59, 59, 995000),
        None, None,
    ]
    assert color == ["blue", " purple", "", "red", None, "red", None, "x", "y", "z"]


def test_json_record_fields_fail_one_by_one(spark):
    # Made-up purchase lines, several deliberately broken.
    lines = [
        '{"id":"a","time":"2024-01-01T01:30:00.000+02:00","item":"x","quantity":3}',
        '{"id":"b","time":1704067200,"item":"y","quantity":"3"}',
        '{"id":"c","time":"nope","Item":"z","quantity":-2}',
        '  {"id":"d","time":"2025-02-30T00:00:00Z","item":"w"}  ',
        '{"a":"z"}',
        "oops",
        '{"id":"e","time":"2025-03-01T00:00:00Z","item":"v","quan',
        '{"id":5,"item":["q"],"quantity":1}',
        '{"id":"f","id":"g","item":"u"}',
    ]
    out = _one_col(spark, lines, lambda c: json_record(c, PURCHASE_SCHEMA))
    assert [tuple(r) for r in out] == [
        ("a", datetime(2023, 12, 31, 23, 30), "x", 3),
        ("b", datetime(2024, 1, 1, 0, 0), "y", None),
        ("c", None, None, -2),
        ("d", None, "w", None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, 1),
        ("g", None, "u", None),
    ]
    assert _one_col(spark, lines, is_json_object) == [True, True, True, True, True, False, False, True, True]


def test_record_to_json_omits_nulls(spark):
    schema = T.StructType(
        [T.StructField("Name", T.StringType()), T.StructField("Cylinders", T.LongType()),
         T.StructField("Horsepower", T.LongType())]
    )
    # Made-up cars.
    df = spark.createDataFrame(
        [("abc 220", 4, 130), ("plymouth 'cuda", None, 5), (None, None, None), ('q"t', 8, None)], schema
    )
    out = [r[0] for r in df.select(record_to_json(["Name", "Cylinders", "Horsepower"])).collect()]
    assert out == [
        '{"Name":"abc 220","Cylinders":4,"Horsepower":130}',
        '{"Name":"plymouth \'cuda","Horsepower":5}',
        "{}",
        '{"Name":"q\\"t","Cylinders":8}',
    ]


def test_parse_json_lines_flattens_chosen_fields(spark):
    from streamlens.operators.records import parse_json_lines

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("z", T.StringType())])
    # Made-up lines: a good one, a malformed one and a mistyped field.
    df = spark.createDataFrame([(1, '{"id": 5, "z": "a"}'), (2, "oops"), (3, '{"id": "x", "z": "b"}')],
                               "seq int, value string")
    out = parse_json_lines(df, schema, fields=["z", "id"], keep=["seq"]).orderBy("seq").collect()
    assert [tuple(r) for r in out] == [(1, "a", 5), (2, None, None), (3, "b", None)]


def test_json_text_must_be_one_object(spark):
    good = '{"id":"a","time":"2025-03-01T00:00:00Z","item":"x","quantity":1}'
    rows = [good, good + " tail", good + good, good.replace('"', "'"), good + "," + good, "[" + good + "]", "1", "{"]
    frame = spark.createDataFrame([(r,) for r in rows], "value string")
    got = frame.select(json_record("value", PURCHASE_SCHEMA).alias("r"), is_json_object("value")).collect()
    assert [r[1] for r in got] == [True] + [False] * 7
    assert got[0].r.id == "a" and all(v is None for r in got[1:] for v in r.r)


def test_json_times(spark):
    times = {"1740787200.5": 1740787200500000, "1740787200": 1740787200000000, '"2025"': None, '"1740787200"': None,
             '"2025-03-01T00:00:00"': None, '"2025-03-01T02:00:00+02:00"': 1740787200000000, "null": None,
             '"2025-02-30T00:00:00Z"': None, "1e99": None}
    frame = spark.createDataFrame([('{"quantity":2,"time":%s}' % t,) for t in times], "value string")
    record = json_record("value", PURCHASE_SCHEMA)
    got = frame.select(F.unix_micros(record["time"]), record["quantity"]).collect()
    assert [tuple(r) for r in got] == [(t, 2) for t in times.values()]


def test_final_line_breaks_are_not_ignored(spark):
    frame = spark.createDataFrame([("7\u0085",), ("7\u2028",), ("7\n",)], "value string")
    assert [r[0] for r in frame.select(lenient_int("value")).collect()] == [None, None, 7]
    lines = spark.createDataFrame([("7000\n,blue",), ("7000,blue",)], "value string")
    assert [r[0] is None for r in lines.select(epoch_millis_time("value")).collect()] == [True, False]


def test_json_text_is_parsed_once_for_all_fields(spark):
    record = json_record("value", PURCHASE_SCHEMA)
    plan = spark.createDataFrame([("{}",)], "value string").select(record.alias("r"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
