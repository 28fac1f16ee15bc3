"""Casts between strings and typed values. Unparseable strings become null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when
from pyspark.sql.types import DataType

from cartlake.entities import DOUBLE, INTEGER, TIME
from cartlake.functions.times import ntz_to_utc_timestamp, format_utc_timestamp

_PADDING_PATTERN = r"[\x00-\x20]*"
_FRACTIONAL_NUMBER_PATTERN = (
    rf"\A{_PADDING_PATTERN}([+-]?)([0-9]*)\.[0-9]*{_PADDING_PATTERN}\z"
)
_DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"
_DOUBLE_PATTERN = (
    rf"\A{_PADDING_PATTERN}[+-]?(?:{_DECIMAL_PATTERN}|NaN|Infinity){_PADDING_PATTERN}\z"
)
_DATE_AND_MINUTE_PATTERN = rf"\A{_PADDING_PATTERN}([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}[ T][0-9]{{1,2}}:[0-9]{{1,2}})"
_TIME_WITH_ZONE_PATTERN = rf"{_DATE_AND_MINUTE_PATTERN}(?::[0-9.]+)? *[-+A-Za-z]"
_ZONE_AFTER_MINUTE_PATTERN = rf"{_DATE_AND_MINUTE_PATTERN}(?= *[-+A-Za-z])"
_EXPORT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def to_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer. Fractions are truncated (``'.5'`` becomes 0); exponents are invalid."""
    truncated = regexp_replace(text, _FRACTIONAL_NUMBER_PATTERN, r"$1\0$2")
    return when(text.contains("."), truncated).otherwise(text).try_cast("int")


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity. A plain cast would also accept ``0x1p3`` and ``inf``."""
    return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def to_time(text: Column) -> Column:
    """Parse an ISO-style date or timestamp, defaulting to UTC. Partial values resolve to the start of the period."""
    zoned_timestamp = regexp_replace(
        text, _ZONE_AFTER_MINUTE_PATTERN, "$1:00"
    ).try_cast("timestamp")
    return when(text.rlike(_TIME_WITH_ZONE_PATTERN), zoned_timestamp).otherwise(
        ntz_to_utc_timestamp(text.try_cast("timestamp_ntz"))
    )


def to_export_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the strict ``yyyy-MM-dd HH:mm:ss`` format required of exports."""
    return when(
        text.rlike(_EXPORT_TIME_PATTERN),
        ntz_to_utc_timestamp(text.try_cast("timestamp_ntz")),
    )


_PARSERS_BY_TYPE = {INTEGER: to_integer, DOUBLE: to_double, TIME: to_time}


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a record's string field into the given lake column type."""
    if data_type not in _PARSERS_BY_TYPE:
        return text
    # Missing values usually arrive as empty strings, and a failed cast is far more expensive than this check.
    return when(text != "", _PARSERS_BY_TYPE[data_type](text))


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a lake value as a record's string field; null becomes the empty string."""
    return coalesce(
        format_utc_timestamp(value) if data_type == TIME else value.cast("string"),
        lit(""),
    )
