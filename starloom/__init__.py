"""PySpark jobs that turn raw files into validated, query-ready tables."""

from starloom.schema import Field, TableSpec
from starloom.session import build_session
from starloom.warehouse import Mode, StoredTable, Warehouse

__all__ = ["Field", "Mode", "StoredTable", "TableSpec", "Warehouse", "build_session"]
