"""Exact numeric parsing. Results are never converted through binary floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, when
from pyspark.sql.types import DecimalType

from bankloom.functions.text import SPACE, as_column, null_if_empty

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
DEGREES = DecimalType(9, 6)

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def _padded_pattern(pattern: str) -> str:
    return rf"\A{SPACE}*+({pattern}){SPACE}*+\z"


_NUMBER = _padded_pattern(rf"{_MANTISSA}(?:[eE][+-]?\d++)?")
_SHORT_EXPONENT_NUMBER = _padded_pattern(rf"{_MANTISSA}(?:[eE][+-]?\d)?")


def is_number(text: Column | str) -> Column:
    """Return whether text is a number in decimal or scientific notation; ``$5``, ``1,234`` and ``NaN`` are not."""
    return as_column(text).rlike(_NUMBER)


def coerce_numeric(text: Column | str, dtype: DecimalType = MONEY) -> Column:
    """Parse a number as ``dtype``, rounding half away from zero. Return null on invalid input or overflow."""
    number = regexp_extract(text, _NUMBER, 1)
    magnitude = F.abs(number.try_cast("double"))
    # Rescaling a value such as 1e-999999999 would exhaust memory, so check the magnitude first for long exponents.
    long_exponent_value = when(magnitude < 1e-40, lit(0).cast(dtype)).when(
        magnitude < 1e40, number.try_cast(dtype)
    )
    return coalesce(
        regexp_extract(text, _SHORT_EXPONENT_NUMBER, 1).try_cast(dtype),
        long_exponent_value,
    )


def round_money(text: Column | str, default: str = "0") -> Column:
    """Parse a monetary amount, using ``default`` for null input. Return null on invalid input or overflow."""
    return coerce_numeric(coalesce(text, lit(default)), MONEY)


def strict_integer(text: Column | str, digits: int = 9) -> Column:
    """Parse an integer of at most ``digits`` digits, excluding leading zeros. Return null for anything else."""
    integer_text = regexp_extract(text, _padded_pattern(rf"[+-]?0*\d{{1,{digits}}}"), 1)
    # Spark throws internally on each failed integer cast, which is slow, so null out non-matching text first.
    return null_if_empty(integer_text).try_cast("int" if digits <= 9 else "bigint")


def as_money_total(amount: Column | str) -> Column:
    """Cast a monetary total to the decimal type used in reports, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Aggregate function: sum monetary amounts, returning 0 if there are no non-null values."""
    return as_money_total(F.sum(amount))
