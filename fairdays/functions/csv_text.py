"""Column expressions for parsing CSV text.

Spark's CSV reader applies one schema to all files by position. Column order varies between landed
files, so these helpers split lines into arrays and look fields up by header name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fairdays.functions.evaluation import evaluate_once
from fairdays.functions.numbers import try_double
from fairdays.functions.times import try_date
from fairdays.schemas import DATE, DOUBLE, INT, STRING

# Use possessive quantifiers so that a very long field cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_PARSERS = {
    STRING: lambda text: when(text != "", text),
    INT: lambda text: text.try_cast(INT),
    DOUBLE: try_double,
    DATE: try_date,
}


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark from ``text``."""
    return ltrim(text, lit("\ufeff"))


def is_filled(line: Column) -> Column:
    """Return whether a line contains anything other than spaces and tabs."""
    return ltrim(line, lit(" \t")) != ""


def split_lines(content: Column) -> Column:
    """Split file content into non-blank lines, header first."""
    unix_text = replace(strip_bom(content), lit("\r"), lit("\n"))
    return F.filter(split(unix_text, "\n"), is_filled)


def split_fields(line: Column) -> Column:
    """Split a line into fields, removing quoting but not trimming whitespace."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(~line.contains('""'), fields)
        .otherwise(transform(fields, lambda field: regexp_replace(field, '""', '"')))
    )


def has_open_quote(line: Column) -> Column:
    """Return whether the line has an unterminated quoted field."""
    return line.rlike(rf'^(?:{_CLOSED_FIELD},)*+"{_QUOTED_CONTENT}\z')


def get_field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Return the field for column ``name``, or null if it is missing from the header or line."""
    return get(fields, array_position(header, name).cast("int") - 1)


def get_fields_by_name(header: Column, fields: Column, names: Sequence[str]) -> Column:
    """Return the fields for several columns as an array, in the order of ``names``."""
    return evaluate_once(
        array(*(get_field_by_name(header, fields, name) for name in names))
    )


def cast_to_schema(fields: Column, schema: StructType) -> list[Column]:
    """Cast a string array to the columns of ``schema``; empty or invalid values become null."""
    return [
        _PARSERS[f.dataType](get(fields, i)).alias(f.name) for i, f in enumerate(schema)
    ]
