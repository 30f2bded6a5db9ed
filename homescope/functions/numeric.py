"""Numeric helpers: display rounding, truncation and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are rounded as decimals: first to 8 places, which absorbs the binary
# noise of doubles (1.005 is stored as 1.00499999...), then half away from
# zero to the displayed number of places.
_DEC = "decimal(28,8)"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_decimal(x: Column | str) -> Column:
    """The value rounded to 8 decimal places, as a decimal (null if it cannot be)."""
    return _col(x).try_cast(_DEC)


def round_to(x: Column | str, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` places, after rounding to 8 places."""
    return F.round(as_decimal(x), digits).cast("double")


def r2(x: Column | str) -> Column:
    """Round to 2 places as the dashboard displays (1.005 -> 1.01, -0.125 -> -0.13)."""
    return round_to(x, 2)


def round_whole(x: Column | str) -> Column:
    """Round a double half away from zero to a whole number, kept as a double."""
    return F.round(_col(x), 0)


def decimal_delta(a: Column | str, b: Column | str) -> Column:
    """a minus b computed on their 8-place decimal values."""
    return as_decimal(a) - as_decimal(b)


def truncate(x: Column | str) -> Column:
    """Truncate toward zero to a whole number (int(x) in Python, not floor)."""
    return _col(x).try_cast("int")


def to_fraction(x: Column | str) -> Column:
    """A percent value as a fraction: 7.5 -> 0.075."""
    return _col(x) / F.lit(100.0)


def to_percent(x: Column | str) -> Column:
    """A fraction as a percent value: 0.075 -> 7.5. Decimals stay exact."""
    return _col(x) * 100


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes null, so that it neither sorts first nor takes a rank."""
    c = _col(x)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def weighted_mean(x: Column | str, weight: Column | str) -> Column:
    """Aggregate: sum(x * w) / sum(w) over rows where x is not null."""
    c, w = _col(x), _col(weight)
    return safe_ratio(F.sum(F.when(c.isNotNull(), c * w)),
                      F.sum(F.when(c.isNotNull(), w)))
