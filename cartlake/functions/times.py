"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def utc_day_number(time: Column | str) -> Column:
    """Return the number of UTC calendar days since 1970-01-01."""
    micros = unix_micros(time)
    return integer_divide(micros - pmod(micros, MICROS_PER_DAY), MICROS_PER_DAY).cast(
        "int"
    )


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(utc_day_number(time))


def utc_month(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_date(time), "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count UTC calendar days from ``start`` to ``end``, ignoring the time of day."""
    return utc_day_number(end) - utc_day_number(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - _epoch_ntz()).try_cast("decimal(18,6)"))


def format_utc_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds if nonzero."""
    return timestamp_add("MICROSECOND", unix_micros(time), _epoch_ntz()).cast("string")
