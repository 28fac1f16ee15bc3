"""Column expressions for parsing a single raw CSV record.

Fields are comma-delimited. Quoted fields may contain commas, line breaks and doubled quotes. Backslashes
are literal and nothing is trimmed. Unlike ``from_csv``, these distinguish empty fields from missing ones.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,]*+'


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def get_field_value(fields: Column, index: Column | int) -> Column:
    """Return the unquoted value at a zero-based index of :func:`split_raw_fields`, or null if out of range."""
    field = get(fields, index)
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a record prefix ends inside an unterminated quoted field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def has_exact_fields(line: Column, values: Sequence[str]) -> Column:
    """Check whether a line has exactly these fields, quoted or unquoted. A trailing carriage return is allowed."""
    quoted_values = ('"' + value.replace('"', '""') + '"' for value in values)
    field_patterns = (
        f"(?:{re.escape(unquoted)}|{re.escape(quoted)})"
        for unquoted, quoted in zip(values, quoted_values)
    )
    return line.rlike(rf"\A{','.join(field_patterns)}\r?\z")
