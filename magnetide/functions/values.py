"""Clean and parse strings and numbers. Missing or invalid values become null, never NaN."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for missing values in observatory file formats.
MISSING_SENTINEL = 99999

# All Unicode whitespace characters; the highest is the ideographic space U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'
# Prefix that `mark_strings` adds to every JSON string.
STRING_MARKER = "_"


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive expressions in a generator so downstream filters do not re-evaluate them.

    Catalyst inlines projected expressions into the filters it pushes below a projection, but does
    not do so for generator output.
    """
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return F.inline_outer(F.array(row))


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITESPACE))


def split_lines(text: Column | str) -> Column:
    """Split text into lines. CRLF endings leave a trailing CR, which `strip` removes."""
    return F.split(text, "\n")


def split_fields(line: Column) -> Column:
    """Split a line into whitespace-separated fields."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(term) for term in terms), F.lit(False))


def null_if_non_finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def null_if_missing(value: Column) -> Column:
    return F.nullif(value, F.lit(MISSING_SENTINEL))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text).cast("double")


def parse_number(text: Column) -> Column:
    """Parse like `parse_decimal`, but also return null if the value overflows to infinity."""
    return null_if_non_finite(parse_decimal(text))


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with `schema`, returning null unless `text` is exactly one complete value.

    `from_json` returns partial results for truncated input and ignores trailing characters. The
    text is therefore wrapped in an object whose final sentinel field shows whether the parser
    consumed all of it. Parsing it as a one-element array also confirms that it is a single value.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    parsed = F.from_json(
        wrapped, f"value {schema}, complete boolean", _STRICT_JSON_OPTIONS
    )
    value = F.get(F.filter(F.array(parsed), lambda document: document["complete"]), 0)[
        "value"
    ]
    return F.when(
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, value
    )


def mark_strings(json: Column) -> Column:
    """Prefix every JSON string and key with `STRING_MARKER`.

    Values of any type can then be parsed as strings while keeping "0" distinct from the number 0.
    """
    return F.regexp_replace(json, f'"{_STRING_TAIL_PATTERN}', f'"{STRING_MARKER}$1')


def unmark_strings(json: Column) -> Column:
    return F.regexp_replace(json, f'"{STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')


def format_decimal(value: Column, places: int = 4) -> Column:
    """Format a number in fixed-point notation, rounding half away from zero.

    Trailing zeros are trimmed, leaving at least one decimal place.
    """
    fixed_point = value.try_cast(f"decimal(38,{places})").cast("string")
    formatted = F.coalesce(fixed_point, F.format_string(f"%.{places}f", value))
    return F.when(
        value.isNotNull(), F.regexp_replace(formatted, f"0{{1,{places - 1}}}$", "")
    )
