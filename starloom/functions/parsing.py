"""Strict parsing of strings into numbers, dates and timestamps. Invalid input returns null.

Spark's built-in casts are too permissive for ingestion: they accept '1d' and 'NaN' as numbers and
'2024' as a timestamp. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

_INT_RANGE = (-(2**31), 2**31 - 1)
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = _INTEGER + r"(?:\.[0-9]+)?"
_EXPONENT = r"(?:[eE][+-]?[0-9]{1,3})?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET = r"[+-](?:(?:0[0-9]|1[0-7])(?::[0-5][0-9])?|18(?::00)?)"
_TIMESTAMP = f"{_DATE}{_TIME_OF_DAY}(?:{_OFFSET})?"


def is_fractional_type(type_name: str) -> bool:
    return type_name in ("float", "double") or type_name.startswith("decimal")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *{pattern} *\z")


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse an optionally signed integer within the range of the target type."""
    return F.when(_matches_pattern(text, _INTEGER), text.try_cast(type_name))


def parse_number(
    text: Column, type_name: str = "double", exponents: bool = False
) -> Column:
    """Parse a number with an optional fractional part. Decimal types round half away from zero."""
    pattern = _NUMBER + _EXPONENT if exponents else _NUMBER
    return F.when(_matches_pattern(text, pattern), text.try_cast(type_name))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(_matches_pattern(text, _DATE), text.try_cast("date"))


def parse_local_date(text: Column) -> Column:
    """Parse the local date from a timestamp string, ignoring its UTC offset."""
    return F.when(_matches_pattern(text, _TIMESTAMP), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with optional fractional seconds and offset, converting to UTC."""
    trimmed = F.trim(text)
    offset_pos = F.greatest(F.locate("+", trimmed, 20), F.locate("-", trimmed, 20))
    offset = F.substr(trimmed, offset_pos)
    local_ts = trimmed.try_cast("timestamp_ntz")
    converted_ts = F.convert_timezone(offset, F.lit("Z"), local_ts)
    utc_ts = F.when(trimmed.endswith("+00") | (offset_pos == 0), local_ts).otherwise(
        converted_ts
    )
    return F.when(_matches_pattern(text, _TIMESTAMP), utc_ts)


def narrowest_type(text: Column) -> Column:
    """Infer the type of `text`, trying int, bigint, double, timestamp_ntz and string in order."""
    number_type = (
        F.when(text.contains("."), "double")
        .when(
            (F.octet_length(text) < 10) | text.try_cast("double").between(*_INT_RANGE),
            "int",
        )
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        F.when(_matches_pattern(text, _NUMBER), number_type)
        .when(parse_local_date(text).isNotNull(), "timestamp_ntz")
        .otherwise("string")
    )


def parse_as(text: Column, type_name: str) -> Column:
    """Parse `text` as the given type. The date type accepts both date and timestamp strings."""
    if type_name in INTEGER_TYPES:
        return parse_integer(text, type_name)
    if is_fractional_type(type_name):
        return parse_number(text, type_name)
    if type_name == "timestamp_ntz":
        return parse_time(text)
    if type_name == "date":
        return F.coalesce(parse_date(text), parse_local_date(text))
    return text.try_cast(type_name)
