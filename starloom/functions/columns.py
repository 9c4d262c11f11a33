"""Helpers for columns whose names and types are known only at runtime."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    return F.col(quoted(name))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in column_types.items()
    )


def nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null, so all missing values are null."""
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(value), value)
    return value


def is_missing(field: StructField) -> Column:
    return nan_to_null(field).isNull()


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. A balanced tree limits expression depth on very wide tables."""
    nodes = list(conditions) or [F.lit(False)]
    while len(nodes) > 1:
        nodes = [
            reduce(operator.or_, nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ]
    return nodes[0]


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
