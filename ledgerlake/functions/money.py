"""Exact decimal arithmetic for amounts, ratios and their fixed-scale text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: str | Column, dtype: DecimalType) -> Column:
    """Cast to a decimal, rounding half up; values that do not fit become NULL."""
    return _col(c).try_cast(dtype)


def fit_decimal(c: str | Column, dtype: DecimalType, what: str) -> Column:
    """Cast to a decimal and fail the job, rather than return NULL, if a value does not fit."""
    c = _col(c)
    cast = c.try_cast(dtype)
    return F.when(c.isNotNull() & cast.isNull(),
                  F.raise_error(F.lit(f"{what} does not fit {dtype.simpleString()}"))
                  ).otherwise(cast).cast(dtype)


def round_half_up(c: str | Column, scale: int, dtype: DecimalType) -> Column:
    """Round a decimal half away from zero to `scale` places and cast to `dtype`."""
    return to_decimal(F.round(_col(c), scale), dtype)


def quotient_half_up(num: str | Column, den: str | Column, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` places, exactly, as decimal(38, scale).

    Uses integer division on decimal(38,0) operands, so no intermediate rounding occurs.
    NULL when den is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    twice = F.abs(n) * factor * 2 + F.abs(d)
    step = F.abs(d) * 2
    q = F.when(d != 0, ((twice - F.pmod(twice, step)) / step).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / factor).cast(DecimalType(38, scale))


def mean_half_up(total: str | Column, count: str | Column, scale: int, dtype: DecimalType,
                 input_scale: int | None = None) -> Column:
    """Exact mean total / count rounded half up to `scale` places; NULL when count is 0.

    `total` is a decimal sum with `input_scale` places (default `scale`); it is scaled to an
    integer first, so the division is exact integer arithmetic.
    """
    k = scale if input_scale is None else input_scale
    whole = (_col(total) * F.lit(10 ** k).cast("decimal(38,0)")).cast("decimal(38,0)")
    den = _col(count).cast("decimal(38,0)") * F.lit(10 ** k).cast("decimal(38,0)")
    return quotient_half_up(whole, den, scale).cast(dtype)


def decimal_text(c: str | Column) -> Column:
    """Plain decimal text with the column's full scale, e.g. 11191.00 or -5.50."""
    return _col(c).cast("string")
