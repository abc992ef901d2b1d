"""Dense-vector helpers on array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(arr: Column, index0: int) -> Column:
    """Element ``index0`` (0-based) as a double; NULL past the end or for a NULL array."""
    return F.get(arr, index0).cast("double")


def dot_literal(arr: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a constant vector, evaluated in the JVM."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(arr, w, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda a, b: a + b)


def all_zero(arr: Column) -> Column:
    return F.forall(arr, lambda x: x == 0)


def squared_norm(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))


def divide_by(arr: Column, divisor: Column) -> Column:
    """Every element of ``arr`` divided by a per-row ``divisor``.

    The divisor is passed in through ``array_repeat`` rather than referenced
    inside the element lambda: Catalyst would otherwise inline the divisor's
    expression into the lambda and evaluate it once per element.
    """
    return F.zip_with(arr, F.array_repeat(divisor, F.size(arr)), lambda x, d: x / d)


def unit_vector(arr: Column) -> Column:
    """``arr`` scaled to unit length; an all-zero vector stays zero."""
    norm = F.sqrt(squared_norm(arr))
    return F.when(norm > 0, divide_by(arr, norm)).otherwise(arr.cast("array<double>"))
