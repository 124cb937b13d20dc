"""Strict RFC 4180 field parsing for individual CSV lines.

Spark's `from_csv` silently repairs malformed quoting and requires the same column order for all rows. These
expressions detect malformed lines and let the caller select fields using each file's header.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    replace,
    rint,
    substring,
    when,
)

from fitloom.functions.columns import quote, parse_boolean

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def strip_carriage_return(name: str) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    line = quote(name)
    return expr(
        f"IF(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"
    )


def split_fields(name: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    line = quote(name)
    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                 WHEN {line} RLIKE r'{LINE_PATTERN}' THEN regexp_extract_all({line} || ',', r'({FIELD_PATTERN}),', 1) END"""
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a well-formed field, preserving case and whitespace."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def field_text(field: Column) -> Column:
    """The text of a well-formed field, or null if it spells a missing value."""
    missing_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    return when(~field.isin(missing_tokens), unquoted(field))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double: infinite on overflow, null if invalid. A cast would also accept '1d'."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a 64-bit integer, returning null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Parse a string as `data_type`, returning null if invalid."""
    number = parse_decimal(text)
    match data_type:
        case "boolean":
            return parse_boolean(text)
        case "double":
            return when(F.abs(number) < math.inf, text.try_cast("double"))
        case "int" | "bigint":
            # Many tools write integers as '28.0' when the column has missing values.
            integral_value = when(number == rint(number), number).try_cast("bigint")
            return coalesce(parse_integer(text), integral_value).try_cast(data_type)
    return text.try_cast(data_type)
