"""Turning columns into rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def posexplode_values(values: Sequence[Column | str]) -> Column:
    """Generator of one row per value, as ``position`` (from 0) and ``value``.

    Grouping by the position and naming it afterwards with ``name_at`` keeps a wide profile inside
    whole-stage code generation, which gives up on a hundred aggregates side by side.
    """
    return F.posexplode(F.array(*values)).alias("position", "value")


def name_at(names: Sequence[str], position: str = "position") -> Column:
    """The name that stands at a position."""
    return F.expr(f"get(array({', '.join(map(repr, names))}), {position})")
