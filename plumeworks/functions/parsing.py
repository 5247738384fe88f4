"""Parse strings into typed values. Malformed input returns null, even in ANSI mode.

Spark's casts accept values that are invalid in a feed ('NaN', '1d', '2024' as a date), so the
format is validated with a regex first. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = "[+-]?[0-9]++"
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"

_PATTERNS_BY_TYPE = {
    "int": _WHOLE_NUMBER,
    "bigint": _WHOLE_NUMBER,
    "double": _DECIMAL_NUMBER,
    "decimal": _DECIMAL_NUMBER,
    "date": _DATE,
    "timestamp": _DATE + _TIME,
}


def parse(column: str, data_type: str) -> Column:
    """Parse a string column as a SQL type. Timestamps are `yyyy-MM-dd HH:mm:ss` in UTC."""
    if data_type == "string":
        return F.expr(column)
    pattern = _PATTERNS_BY_TYPE[data_type.partition("(")[0]]
    cast_input = f"concat(trim({column}), 'Z')" if data_type == "timestamp" else column
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A *+{pattern} *+\z' THEN try_cast({cast_input} AS {data_type}) END"
    )
