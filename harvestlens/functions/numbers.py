"""Decimal types, half-up rounding and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Storage types of the warehouse: prices, volumes, percentages, coordinates.
PRICE = DecimalType(10, 2)
VOLUME = DecimalType(15, 2)
PCT = DecimalType(15, 2)
COORD = DecimalType(10, 6)
SCORE = DecimalType(3, 2)

# A finite ASCII decimal: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def half_up(col: Column, dtype: DecimalType = PRICE) -> Column:
    """Round half away from zero to ``dtype``'s scale, once, and fix the type.

    Doubles are first pinned to ten decimals so that binary noise such as
    1.00499999... rounds as the decimal 1.005 it stands for.  A value too large
    for ``dtype`` is NULL.
    """
    return F.round(col.try_cast(DecimalType(38, 10)), dtype.scale).try_cast(dtype)


def parse_number(text: Column, dtype: DecimalType = PRICE) -> Column:
    """Parse text holding a finite ASCII decimal; anything else is NULL.

    Full-width digits, thousands separators, ``nan``/``inf`` and words are
    rejected, as are numbers too large for ``dtype``.  The value is rounded
    half-up to ``dtype``'s scale, once.
    """
    rounded = F.round(text.try_cast(DecimalType(38, 18)), dtype.scale)
    return F.when(text.rlike(NUMBER_PATTERN), rounded.try_cast(dtype))


def safe_ratio_pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` rounded to a percentage, NULL unless ``den > 0``."""
    return F.when(den > 0, half_up(num * 100 / den, PCT))
