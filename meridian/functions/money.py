"""Repairs of sales amounts and unit prices from each other.

Both repairs read the raw amount and the raw price; neither sees the other's
result, so they must be evaluated in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import ColumnOrName, _col

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def int_or_null(value: Column) -> Column:
    """A 64-bit value as int, or NULL when it does not fit in 32 bits."""
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def line_total(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """``quantity * |price|`` in 64 bits, so it never overflows."""
    return _col(quantity).cast("long") * F.abs(_col(price).cast("long"))


def repair_amount(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """The line amount, recomputed as ``quantity * |price|`` when it is NULL,
    not positive, or disagrees with that product.

    The recomputed value is NULL when quantity or price is NULL or when it
    leaves the 32-bit range.
    """
    s, q, p = _col(amount), _col(quantity), _col(price)
    total = line_total(q, p)
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s.cast("long") != total))
    return F.when(bad, int_or_null(total)).otherwise(s)


def repair_price(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """The unit price, recomputed as ``amount / quantity`` truncated toward zero
    when it is NULL or not positive; NULL when amount is NULL or quantity is 0
    or NULL."""
    s, q, p = _col(amount), _col(quantity), _col(price)
    # div truncates toward zero; nullif keeps a zero quantity from raising.
    quotient = F.call_function("div", s.cast("long"), F.nullif(q.cast("long"), F.lit(0)))
    return F.when(p.isNull() | (p <= 0), int_or_null(quotient)).otherwise(p)
