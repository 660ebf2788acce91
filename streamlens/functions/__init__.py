"""Column expressions (JVM-side, codegen-friendly) used by the operators."""

from streamlens.functions.json import is_json_object, json_record, record_to_json
from streamlens.functions.numbers import lenient_int
from streamlens.functions.text import utf8_text, valid_utf8
from streamlens.functions.timed import epoch_millis_time, field_after_first_comma

__all__ = [
    "epoch_millis_time",
    "field_after_first_comma",
    "is_json_object",
    "json_record",
    "lenient_int",
    "record_to_json",
    "utf8_text",
    "valid_utf8",
]
