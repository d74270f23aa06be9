"""Parse and format CSV stored in a string column, such as an archive of landed files.

The dialect matches the source database: comma-delimited fields, LF-terminated records, doubled
quotes inside quoted fields, an unquoted empty field for null and ``""`` for the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows. The closing quote is
# optional so that a file truncated inside a quoted field still yields a final (malformed) record.
RECORD_PATTERN = r'(?!\z)([^"\n]*+(?:"[^"]*+"?[^"\n]*+)*+)\n?'
FIELD_AFTER_COMMA_PATTERN = r',([^",]*+(?:"[^"]*+"?[^",]*+)*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header. Quoted line breaks do not end a record."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(FIELD_AFTER_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field. An unquoted empty field becomes null."""
    inner_text = field.substr(lit(2), length(field) - 2)
    unescaped = replace(inner_text, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_header(first_record: Column) -> Column:
    """Parse a file's first record into an array of column names."""
    return transform(split_fields(first_record), field_value)


def format_record(values: Column) -> Column:
    """Serialize an array of values as a CSV record."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(value)

    return array_join(transform(values, format_field), ",", null_replacement="")
