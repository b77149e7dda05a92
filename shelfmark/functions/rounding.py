"""Exact half-up rounding.

Rounding a double that came out of a division can fall either side of a tie
(1.005 is stored as 1.00499...). Ratios of counts are therefore rounded on
exact integers: ``round(n/d, s) = floor((2*n*10^s + d) / (2*d)) / 10^s`` for
non-negative ``n`` and positive ``d``, using 38-digit decimals so no product
overflows. Money is summed as decimal and rounded with ``F.round``, which is
half-up on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded half-up to ``scale`` places as a double.

    Both inputs are non-negative integers (or integer-valued decimals); the
    result is null when ``den`` is zero or null.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    factor = F.lit(10**scale).cast(_WIDE)
    scaled = (F.lit(2).cast(_WIDE) * n * factor + d).cast(_WIDE)
    two_d = F.when(d != 0, (F.lit(2).cast(_WIDE) * d).cast(_WIDE))
    # Exact floor division: subtract the remainder first so the quotient is an integer.
    q = ((scaled - F.pmod(scaled, two_d)).cast(_WIDE) / two_d).cast("long")
    return F.when(d != 0, q.cast("double") / F.lit(float(10**scale)))


def product_ratio_half_up(
    num_a: Column | str, num_b: Column | str, den_a: Column | str, den_b: Column | str, scale: int
) -> Column:
    """``(num_a*num_b) / (den_a*den_b)`` rounded half-up, on exact integers."""
    n = (_col(num_a).cast(_WIDE) * _col(num_b).cast(_WIDE)).cast(_WIDE)
    d = (_col(den_a).cast(_WIDE) * _col(den_b).cast(_WIDE)).cast(_WIDE)
    return ratio_half_up(n, d, scale)


def money_half_up(amount: Column | str, scale: int = 0) -> Column:
    """A decimal amount rounded half-up, kept decimal(28, scale)."""
    return F.round(_col(amount), scale).cast(f"decimal(28,{scale})")


def decimal_ratio_half_up(amount: Column | str, divisor: Column | str, scale: int) -> Column:
    """A decimal amount divided by a count, rounded half-up; null for a zero divisor."""
    d = _col(divisor)
    q = _col(amount).cast("decimal(28,4)") / d.cast("decimal(20,0)")
    return F.when(d != 0, F.round(q, scale).cast(f"decimal(28,{scale})"))


def double_half_up(value: Column | str, scale: int) -> Column:
    """Round a double half-up through its shortest decimal text, as Spark's ``round`` does."""
    return F.round(_col(value), scale)


def signed_ratio_half_up(num: Column | str, den: Column | str, scale: int) -> Column:
    """Half-up (away from zero on ties) rounding of an integer ratio of any sign.

    ``den`` must be positive; null when it is zero or null.
    """
    n = _col(num).cast(_WIDE)
    mag = ratio_half_up(F.abs(n), den, scale)
    return F.when(n < 0, -mag).otherwise(mag)


def decimal_div_half_up(amount: Column | str, amount_scale: int, divisor: Column | str, scale: int) -> Column:
    """Exact ``amount / divisor`` rounded half-up to ``scale`` places, as decimal(28, scale).

    ``amount`` is a decimal with ``amount_scale`` places (or an integer with
    ``amount_scale`` 0) and ``divisor`` a positive integer count. The division
    is done on integers - amount*10^amount_scale*10^scale over
    divisor*10^amount_scale - so no intermediate rounding can move a tie.
    Null for a zero or null divisor or a null amount.
    """
    a = _col(amount)
    d = _col(divisor)
    units = (a * F.lit(10**amount_scale)).cast(_WIDE)
    n = (units * F.lit(10**scale).cast(_WIDE)).cast(_WIDE)
    den = (d.cast(_WIDE) * F.lit(10**amount_scale).cast(_WIDE)).cast(_WIDE)
    two_d = F.when(den > 0, (F.lit(2).cast(_WIDE) * den).cast(_WIDE))
    mag_num = (F.lit(2).cast(_WIDE) * F.abs(n) + den).cast(_WIDE)
    q = ((mag_num - F.pmod(mag_num, two_d)).cast(_WIDE) / two_d).cast(_WIDE)
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed.cast(f"decimal(38,{scale})") / F.lit(10**scale)).cast(f"decimal(28,{scale})")
