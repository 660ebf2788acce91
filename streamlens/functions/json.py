"""JSON text to records and records to JSON text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Date, time and zone of an ISO-8601 text.
_ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)\z"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: A member put behind a text: it is read as one only if the text is one whole JSON value.
_END = "~end"


def _only_object(text: Column, names: Sequence[str] = ()) -> Column:
    """The members ``names`` of the one JSON object that ``text`` consists of, as variants, or NULL.

    The JSON reader stops where the first value of a text is complete and takes single quotes. As the first of
    two members of an array, with a known one behind it, the text has to be one object.
    """
    members = T.StructType([T.StructField(name, T.VariantType()) for name in [*names, _END]])
    found = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}":7}}]')), T.ArrayType(members), {"allowSingleQuotes": "false"}
    )

    def only(parts: Column) -> Column:
        return F.when((F.size(parts) == 2) & F.get(parts, F.lit(1))[_END].isNotNull(), F.get(parts, F.lit(0)))

    return _once(found, only)


def is_json_object(col: Column | str) -> Column:
    """True when the text is exactly one JSON object, false for anything else and NULL."""
    return _only_object(_col(col)).isNotNull()


def _typed(member: Column, wanted: T.DataType, epoch_times: bool) -> Column:
    """A member of a JSON object as a value of the wanted type, NULL if it is of another."""
    kind = F.schema_of_variant(member)
    if isinstance(wanted, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(member, "$", "string"))
    if isinstance(wanted, T.TimestampType):
        text, seconds = (F.try_variant_get(member, "$", t) for t in ("string", "decimal(18,6)"))
        time = F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))
        number = F.when(F.abs(seconds) < 10**11, F.timestamp_seconds(seconds))
        time = F.when(kind == "STRING", time)
        return time.when(_is_number(kind), number) if epoch_times else time
    value = F.try_variant_get(member, "$", wanted.simpleString())
    if isinstance(wanted, T.IntegralType):
        return F.when(kind == "BIGINT", value)
    if isinstance(wanted, T.NumericType):
        return F.when(_is_number(kind), value)
    return value


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def json_record(col: Column | str, schema: T.StructType, epoch_times: bool = True) -> Column:
    """Parse JSON text into a struct of ``schema``.

    Field names match case-sensitively and other members are ignored; of repeated ones the last counts. A
    member that is missing, null or of the wrong type is NULL on its own (the other fields keep their
    values); text that isn't exactly one JSON object gives all fields NULL. Timestamps accept ISO-8601 text
    with a zone (converted to UTC) and, with ``epoch_times``, JSON numbers of epoch seconds.
    """
    found = _only_object(_col(col), [f.name for f in schema.fields])

    def fields(members: Column) -> Column:
        return F.struct(*(_typed(members[f.name], f.dataType, epoch_times).alias(f.name) for f in schema.fields))

    return _once(found, fields)


def record_to_json(fields: Sequence[str | Column]) -> Column:
    """Compact JSON object of the given columns, in order; NULL members are omitted."""
    return F.to_json(F.struct(*[_col(f) for f in fields]))
