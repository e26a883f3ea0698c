"""Expressions for 'best row' selection and integer arithmetic.

``best_key`` builds a struct whose natural ordering ranks rows: the largest
value first, a null value below every real one, and the smallest ``seq`` on
ties. ``max`` of that struct is an associative, commutative choice, so it merges
across partial aggregates, window frames and arrival buckets alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def best_key(value: str | Column, order: str | Column | Sequence[str | Column],
             payload: dict[str, str | Column] | None = None, ties: str = "first") -> Column:
    """Struct ranking rows by ``value`` (largest wins) then arrival (earliest wins).

    ``order`` is one arrival column or a list of them (for example ``[seq, pos]``).
    With ``ties='last'`` the latest arrival wins ties instead. ``payload`` fields
    ride along so the winner's whole row can be read back with ``.getField``.
    """
    v = _col(value)
    parts = list(order) if isinstance(order, (list, tuple)) else [order]
    sign = -1 if ties == "first" else 1
    fields = [v.isNotNull().alias("_has"), v.alias("_v")]
    fields += [(_col(p) * sign).alias(f"_o{i}") for i, p in enumerate(parts)]
    for name, c in (payload or {}).items():
        fields.append(_col(c).alias(name))
    return F.struct(*fields)


def first_key(order: str | Column | Sequence[str | Column],
              payload: dict[str, str | Column] | None = None) -> Column:
    """Struct whose ``min`` is the earliest row by ``order``; ``payload`` rides along."""
    parts = list(order) if isinstance(order, (list, tuple)) else [order]
    fields = [_col(p).alias(f"_o{i}") for i, p in enumerate(parts)]
    for name, c in (payload or {}).items():
        fields.append(_col(c).alias(name))
    return F.struct(*fields)


def trunc_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Integer division truncated toward zero (-7 / 2 is -3); null for a zero or null divisor.

    Spark's integral ``div`` truncates toward zero, like Java's ``/`` on longs.
    """
    n, d = _col(numerator).cast("bigint"), _col(denominator).cast("bigint")
    return F.when(d != 0, F.call_function("div", n, d))
