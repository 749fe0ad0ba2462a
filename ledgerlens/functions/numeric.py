"""Exact ratio arithmetic on money and counts.

Money is DECIMAL with two places and counts are integers, so every ratio of them is a
rational number. Rounding such a ratio half away from zero must not go through a
binary double (1.005 would become 1.0) nor through a decimal quotient already rounded
to a few places (a second rounding can move the last digit). ``round_ratio`` works on
unscaled integers instead and corrects the one-unit error of the decimal quotient, so
the result is exact for any magnitude that fits DECIMAL(38, 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def unscaled(x) -> Column:
    """The value times 100 as DECIMAL(38,0): exact for money (scale 2) and integer counts."""
    return (_col(x).cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")


def round_unscaled(n: Column, d: Column) -> Column:
    """``n / d`` rounded half away from zero to an integer, for DECIMAL(38,0) operands.

    The decimal quotient carries six places and may be off by one unit after rounding;
    the remainder test puts it right. NULL when ``d`` is 0.
    """
    approx = F.round(F.try_divide(n, d), 0).cast("decimal(38,0)")
    err = (n - approx * d).cast("decimal(38,0)")
    step = F.signum(err).cast("int") * F.signum(d).cast("int")
    return F.when(F.abs(err) * 2 > F.abs(d), approx + step).otherwise(approx)


def round_ratio(num, den, places: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``, as DOUBLE.

    NULL when either side is NULL or ``den`` is 0. ``num`` and ``den`` must be exact
    (decimal with at most two places, or integral).
    """
    n = unscaled(num) * F.lit(factor * 10**places).cast("decimal(38,0)")
    d = unscaled(den)
    return F.when(d != 0, round_unscaled(n, d).cast("double") / F.lit(10.0**places))


def money_mean(total, count) -> Column:
    """``total / count`` for money, rounded half away from zero to cents, as DECIMAL(38,2)."""
    n = unscaled(total) * F.lit(100).cast("decimal(38,0)")
    d = unscaled(count)
    return F.when(d != 0, (round_unscaled(n, d) / F.lit(100)).cast("decimal(38,2)"))


def ratio(num, den) -> Column:
    """Unrounded ``num / den`` as the DOUBLE nearest the exact quotient; NULL on a zero divisor.

    Both sides are exact integers once unscaled, so one IEEE division rounds correctly.
    """
    n = unscaled(num).cast("double")
    d = unscaled(den).cast("double")
    return F.when(d != 0, n / d)


def fratio(num, den) -> Column:
    """``num / den`` in DOUBLE arithmetic for operands that are already fractional; NULL on 0."""
    return F.when(_col(den) != 0, _col(num).cast("double") / _col(den).cast("double"))


def round_double(x, places: int) -> Column:
    """Round a DOUBLE half away from zero (on its shortest decimal form)."""
    return F.round(_col(x).cast("double"), places)


def _compare(num, den, k, op) -> Column:
    # num / den op k  <=>  num op k * den for den > 0, and the reverse for den < 0.
    n, d = _col(num), _col(den)
    kd = F.lit(str(k)).cast("decimal(20,4)") * d
    flipped = {">=": "<=", "<=": ">=", ">": "<", "<": ">"}[op]

    def cmp(a, b, o):
        return {">=": a >= b, "<=": a <= b, ">": a > b, "<": a < b}[o]

    return F.when(d > 0, cmp(n, kd, op)).when(d < 0, cmp(n, kd, flipped))


def at_least(num, den, k) -> Column:
    """Exact test ``num / den >= k``; NULL when ``den`` is 0 or NULL."""
    return _compare(num, den, k, ">=")


def at_most(num, den, k) -> Column:
    """Exact test ``num / den <= k``; NULL when ``den`` is 0 or NULL."""
    return _compare(num, den, k, "<=")


def above(num, den, k) -> Column:
    """Exact test ``num / den > k``; NULL when ``den`` is 0 or NULL."""
    return _compare(num, den, k, ">")


def below(num, den, k) -> Column:
    """Exact test ``num / den < k``; NULL when ``den`` is 0 or NULL."""
    return _compare(num, den, k, "<")


def round_fraction(n: Column, d: Column, places: int = 2) -> Column:
    """Exact ``n / d`` rounded half away from zero to ``places``, as DOUBLE.

    ``n`` and ``d`` are integral DECIMAL(38,0) expressions, typically built from
    ``unscaled`` amounts, that state a rational value exactly. NULL when ``d`` is 0.
    """
    scaled = n.cast("decimal(38,0)") * F.lit(10**places).cast("decimal(38,0)")
    dd = d.cast("decimal(38,0)")
    return F.when(dd != 0, round_unscaled(scaled, dd).cast("double") / F.lit(10.0**places))


def exact_double(n: Column, d: Column) -> Column:
    """The DOUBLE nearest to ``n / d`` for integral operands below 2**53; NULL when ``d`` is 0."""
    return F.when(d != 0, n.cast("double") / d.cast("double"))
