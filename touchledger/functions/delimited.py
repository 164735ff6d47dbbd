"""Parse and format delimited text in cases that Spark's CSV reader and writer do not cover.

A field that starts with a double quote extends to its closing quote. Inside it, delimiters and
line breaks are literal, and a doubled quote is an escaped quote. All other quotes are literal,
as are backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

from touchledger.functions.text import escape_regex

TAB = "\t"

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def split_records(text: Column, delimiter: str = TAB) -> Column:
    """Split text with LF line endings into non-empty records."""
    quoted_field_pattern = (
        rf'(?<![^{escape_regex(delimiter)}\n])"{_QUOTED_CONTENT_PATTERN}"?'
    )
    return regexp_extract_all(text, lit(rf'(?:[^"\n]++|{quoted_field_pattern}|")++'), 0)


def split_fields(record: Column, delimiter: str = TAB) -> Column:
    """Split a record into fields, preserving their quotes."""
    sep = escape_regex(delimiter)
    prefixed_record = concat(lit(delimiter), record)
    has_quoted_delimiter = record.contains('"') & prefixed_record.rlike(
        f'{sep}"(?:[^"{sep}]++|"")*+{sep}'
    )
    field_pattern = lit(f'{sep}((?:"{_QUOTED_CONTENT_PATTERN})?+[^{sep}]*+)')
    quote_aware_fields = regexp_extract_all(prefixed_record, field_pattern)
    return when(has_quoted_delimiter, quote_aware_fields).otherwise(split(record, sep))


def field_value(field: Column) -> Column:
    """Return a field's unquoted value, or null if it is empty."""
    quoted_content, trailing_text = (
        regexp_extract(field, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = replace(field, lit('"'))
    has_only_outer_quotes = field.endswith('"') & (
        octet_length(field) - octet_length(unquoted) == 2
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(~field.startswith('"'), field)
        .when(has_only_outer_quotes, unquoted)
        .otherwise(concat(replace(quoted_content, lit('""'), lit('"')), trailing_text))
    )


def is_well_quoted(line: Column, delimiter: str = TAB) -> Column:
    """Check that every quoted field is closed and has no text after its closing quote."""
    sep = escape_regex(delimiter)
    field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^{sep}]*+)'
    return ~line.contains('"') | line.rlike(
        rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"
    )


def join_fields(values: list[Column], delimiter: str = TAB) -> Column:
    """Join values into a record, quoting only those with the delimiter, a quote or a line break."""
    special_chars_pattern = rf'[{escape_regex(delimiter)}"\r\n]'

    def quote_if_needed(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(special_chars_pattern), quoted).otherwise(value)

    return concat_ws(delimiter, *map(quote_if_needed, values))
