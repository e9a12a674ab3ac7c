"""Exact money arithmetic.

Amounts stay decimal from end to end: ``quantity * unit_price`` of an int
and a decimal(12,2) is decimal(23,2), and sums are carried as
decimal(38,2).  Narrowing to a declared type never rounds: a value that
does not fit becomes NULL (``try_cast``) so the caller can count or reject
it instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE = T.DecimalType(38, 2)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """``quantity * unit_price``; NULL when either factor is NULL."""
    return col_of(quantity).cast(T.DecimalType(10, 0)) * col_of(unit_price)


def exact_sum(amount: Column) -> Column:
    """Aggregate: exact sum as decimal(38,2); NULL amounts add nothing, no rows give NULL."""
    return F.sum(amount).cast(WIDE)


def narrow(c: str | Column, precision: int, scale: int = 2) -> Column:
    """The value as decimal(precision, scale), or NULL when it does not fit."""
    return col_of(c).try_cast(T.DecimalType(precision, scale))


def does_not_fit(c: str | Column, precision: int, scale: int = 2) -> Column:
    """True for a non-NULL value that does not fit decimal(precision, scale)."""
    c = col_of(c)
    return c.isNotNull() & narrow(c, precision, scale).isNull()
