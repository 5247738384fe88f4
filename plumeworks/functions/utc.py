"""UTC calendar arithmetic that does not depend on the session time zone.

`date_trunc` and `to_date` use the session time zone, so a cluster set to local time would shift
readings between reporting days. These functions work on microseconds since the epoch instead.
Each takes a column name or SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _floor_div(dividend: str, divisor: int | str) -> str:
    return f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}"


def _utc_date_sql(instant: str) -> str:
    return f"date_from_unix_date(int({_floor_div(f'unix_micros({instant})', DAY)}))"


def floor_div(dividend: str, divisor: int | str) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.expr(_floor_div(dividend, divisor))


def period_number(instant: str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the epoch."""
    return floor_div(f"unix_micros({instant})", period_micros)


def period_start(instant: str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    micros = f"unix_micros({instant})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, {period_micros}))")


def hour_start(instant: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(instant, HOUR)


def day_start(instant: str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return period_start(instant, DAY)


def month_start(instant: str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return midnight(f"trunc({_utc_date_sql(instant)}, 'month')")


def utc_date(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(_utc_date_sql(instant))


def month_number(instant: str) -> Column:
    """Return a sequential calendar month index (year * 12 + month)."""
    return F.expr(
        f"year({_utc_date_sql(instant)}) * 12 + month({_utc_date_sql(instant)})"
    )


def midnight(date: str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.expr(f"timestamp_micros(unix_date({date}) * {DAY})")


def later(instant: str, micros: int | str) -> str:
    """Build SQL that adds microseconds to a timestamp. An interval would be affected by DST."""
    return f"timestamp_micros(unix_micros({instant}) + {micros})"


def elapsed(start: str, end: str, unit_micros: int = SECOND) -> Column:
    """Return the fractional duration from `start` to `end` in units of `unit_micros`."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / {unit_micros}")
