"""Dataset definitions for keyed tables and landing areas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TENANT = "organisation_id"

# Used by runs and tenant reports when no tenant is specified.
DEFAULT_TENANT = "org1"

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def string_columns(*names: str) -> dict[str, str]:
    """Declare a string column for each name."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True, eq=False)
class Table:
    """An append-only table where the row with the highest ``version`` per ``key`` is current.

    Writes are therefore idempotent, and updates are appends. ``lineage`` columns are stored after
    ``columns`` but excluded from the published view. If ``is_state`` is set, superseded rows are
    never read and may be dropped at any time.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    lineage: Columns | None = None
    is_state: bool = False

    @property
    def stored_columns(self) -> Columns:
        return {**self.columns, **(self.lineage or {})}

    @property
    def view_name(self) -> str:
        return f"v_{self.name}_latest"


@dataclass(frozen=True, eq=False)
class LandingArea:
    """A landing area for raw, unmerged source rows, with one folder per batch."""

    folder: str
    columns: Columns
    partition_by: tuple[str, ...]
    format: str = "parquet"
