"""Helpers for exploding and unpivoting column expressions into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals, preserving argument order."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs that share a schema into one row each."""
    return F.inline(F.array(*structs))


def unpivot_values(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Unpivot `values` into one (name, value) row per entry, so a single aggregation can cover them all."""
    return explode_structs(
        build_struct(**{name_column: name, value_column: value})
        for name, value in values.items()
    )
