"""Numeric and small text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places: scale, round ties to even, unscale.

    This is how NumPy and pandas round (1.015 -> 1.01, 2.675 -> 2.68,
    0.125 -> 0.12).  Spark's ``round`` / ``bround`` round the decimal text of
    the double instead and give 1.02 for 1.015.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def exact_mean(col: str) -> Column:
    """Mean of a column of amounts, summed as decimals (four places), so row order never changes it."""
    return F.sum(F.col(col).cast("decimal(28,4)")).cast("double") / F.count(col)


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Quantity x unit price as an exact decimal; returns and discounts net off."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)


def starts_with_c(invoice_no: str = "invoice_no") -> Column:
    """True for cancellation (credit note) invoice numbers, which start with ``C``."""
    return F.coalesce(F.col(invoice_no).startswith("C"), F.lit(False))


def log_guard_reasons(cols: Sequence[str]) -> Column:
    """Names of the columns whose value is null or not greater than 0.

    A natural log of such a value is undefined; the result is an array in
    the order of ``cols`` and empty when every column can be logged.
    """
    flags = [F.when(F.col(c).isNull() | (F.col(c) <= 0), F.lit(c)) for c in cols]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
