"""Array expressions over per-row class scores (JVM higher-order functions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_nan(scores: Column | str) -> Column:
    return F.exists(_c(scores), lambda x: F.isnan(x))


def first_argmax(scores: Column | str) -> Column:
    """1-based position of the first maximum; null when any score is NaN."""
    s = _c(scores)
    pos = F.array_position(s, F.array_max(s)).cast("int")
    return F.when(~has_nan(s), pos)


def softmax(scores: Column | str, temperature: float = 1.0) -> Column:
    """Row softmax after subtracting the maximum; null when any score is NaN."""
    s = _c(scores)
    z = F.transform(s, lambda x: x / F.lit(float(temperature))) if temperature != 1.0 else s
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    tot = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(~has_nan(s), F.transform(e, lambda x: x / tot))


def log_softmax(scores: Column | str, temperature: float = 1.0) -> Column:
    s = _c(scores)
    z = F.transform(s, lambda x: x / F.lit(float(temperature))) if temperature != 1.0 else s
    m = F.array_max(z)
    lse = F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return F.when(~has_nan(s), F.transform(z, lambda x: x - m - lse))


def positive_flags(scores: Column | str) -> Column:
    return F.transform(_c(scores), lambda x: x > 0)


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def one_hot(index: Column, width: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(i == index, 1).otherwise(0))
