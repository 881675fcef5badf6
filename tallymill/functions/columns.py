"""Helpers for column references, validation and sort order."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.errors import UnknownColumnError

Names = str | Sequence[str]
Schema = str | StructType


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [column(name) for name in names]


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so downstream filters do not re-evaluate it."""
    return F.explode(F.array(expr))


def as_names(names: Names | None) -> list[str]:
    """Normalize None, a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names or ())


def as_schema(schema: Schema) -> StructType:
    """Turn DDL text such as ``"city string, sales bigint"`` into a schema."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise ``UnknownColumnError`` if any required column is missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise UnknownColumnError(missing, available)


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False

    def expression(self) -> Column:
        """Return the sort expression for ``orderBy``."""
        return column(self.name).desc() if self.descending else column(self.name).asc()


def sort_order(keys: Iterable[SortKey]) -> list[Column]:
    """Convert sort keys to expressions for ``orderBy``."""
    return [key.expression() for key in keys]


def ascending(name: str) -> SortKey:
    """Return an ascending sort key for a column."""
    return SortKey(name)


def descending(name: str) -> SortKey:
    """Return a descending sort key for a column."""
    return SortKey(name, descending=True)
