"""Repair of sales measures.

Both repairs read only the raw row: they must be evaluated side by side in
one projection, never one after the other, or the price repair would see a
repaired amount.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from starforge.functions.text import _col


def repair_sales_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """``qty * |price|`` when sales is NULL, negative or differs from it; else sales."""
    s, q, p = _col(sales), _col(qty), _col(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s < 0) | (expected.isNotNull() & (s != expected)), expected).otherwise(s)


def repair_unit_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """When price is NULL or negative: raw sales divided by quantity, truncated; else price."""
    s, q, p = _col(sales), _col(qty), _col(price)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p < 0), derived).otherwise(p)


def default_missing_cost(c: Column | str, default: int = 0) -> Column:
    """NULL cost becomes ``default``; negative costs are kept."""
    return F.coalesce(_col(c), F.lit(default))


def sales_inconsistent(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """True when any measure is NULL or not positive, or sales differs from qty * price."""
    s, q, p = _col(sales), _col(qty), _col(price)
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s != q * p))
