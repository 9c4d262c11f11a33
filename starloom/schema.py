"""Table schemas: columns, types, length limits, nullability, keys and partitioning."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass

MAX_TEXT_LENGTH = 256

_TYPE_ALIASES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
}


@dataclass(frozen=True)
class Field:
    """A column. `type` is a Spark SQL type name such as `bigint` or `decimal(18,0)`."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None

    def __post_init__(self) -> None:
        # Conversions dispatch on the type name, so normalize it to its canonical form.
        if "<" not in self.type:
            normalized_type = re.sub(r"\s*([(,)])\s*", r"\1", self.type.lower())
            object.__setattr__(
                self, "type", _TYPE_ALIASES.get(normalized_type, normalized_type)
            )


def text(
    name: str, *, required: bool = False, max_length: int = MAX_TEXT_LENGTH
) -> Field:
    """Create a string field with a maximum length in code points."""
    return Field(name, "string", required, max_length)


@dataclass(frozen=True)
class TableSpec:
    """A table schema. Loads enforce types, lengths and nullability; only merges enforce `key`."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.columns}) < len(self.fields):
            raise ValueError(f"{self.name} declares a column twice")
        unknown_columns = {*self.key, self.partition_by} - {*self.columns, None}
        if unknown_columns:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @classmethod
    def of_types(cls, name: str, types: Mapping[str, str], **options) -> TableSpec:
        """Build a spec of nullable columns with no length limits, e.g. from `dict(df.dtypes)`."""
        return cls(name, tuple(Field(*column) for column in types.items()), **options)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, json_str: str) -> TableSpec:
        spec = json.loads(json_str)
        fields = tuple(Field(**field) for field in spec["fields"])
        return cls(
            spec["name"], fields, tuple(spec.get("key", ())), spec.get("partition_by")
        )
