"""Column expressions used by the readers and operators. All are built-in Spark expressions."""

from logstats.functions.fields import field, is_eight_digits, is_int32, is_int64, split_fields
from logstats.functions.text import tokens
from logstats.functions.time import hour_of, month_of
from logstats.functions.json import compact_json

__all__ = [
    "compact_json",
    "field",
    "hour_of",
    "is_eight_digits",
    "is_int32",
    "is_int64",
    "month_of",
    "split_fields",
    "tokens",
]
