"""Null- and zero-aware arithmetic and aggregate helpers, all built-in expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero(c: Column | str) -> Column:
    """Missing as 0."""
    return F.coalesce(col(c), F.lit(0.0))


def no_neg_zero(c: Column | str) -> Column:
    """Turn -0.0 into 0.0 so equal results hash and compare alike."""
    return col(c) + F.lit(0.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is 0 (never an ANSI error)."""
    n, d = col(num), col(den)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), n / d)


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL when any contributing value is NULL."""
    v = col(c)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def skip_sum(c: Column | str) -> Column:
    """Sum skipping missing values; 0 when all are missing."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def pick(label_col: Column | str, label: str, value: Column | str = "value") -> Column:
    """Value when the label matches, else NULL; for conditional aggregates."""
    return F.when(col(label_col) == F.lit(label), col(value))


def sum_cols(cols: Iterable[Column | str]) -> Column:
    out = None
    for c in cols:
        out = col(c) if out is None else out + col(c)
    return out if out is not None else F.lit(0.0)


def extraction_rate(sink_out: Column, source_in: Column, infinite_as_one: bool) -> Column:
    """Rate of sink output per unit of source processed.

    Undefined (a missing side or 0/0) and zero rates become 1. A positive output
    with no processed input is an infinite rate: it stays infinite (dividing by it
    zeroes the sinks) unless ``infinite_as_one``.
    """
    p, q = sink_out, source_in
    undefined = p.isNull() | q.isNull() | (p == 0)
    inf = F.lit(1.0) if infinite_as_one else F.lit(float("inf"))
    return F.when(undefined, F.lit(1.0)).when(q == 0, inf).otherwise(p / q)
