"""Column expressions for parsing, casting and comparing numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_divide, when

from kpimart.schema import VALUE_TYPE

TICKS_PER_UNIT = 10**VALUE_TYPE.scale

_NUMBER_PATTERN = (
    r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def nan_as_null(number: Column) -> Column:
    return nanvl(number, lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation into a finite double, returning null for anything else.

    Spark's built-in cast would also accept ``1d``, ``0x1p3``, ``NaN`` and ``inf``.
    """
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def stored_value(number: Column) -> Column:
    """Cast to the mart's decimal type (scale 4, rounded half away from zero), or null if the cast fails."""
    return number.try_cast(VALUE_TYPE)


def is_out_of_range(number: Column) -> Column:
    """Check whether a number overflows the mart's decimal type. Null and NaN count as missing, not overflow."""
    return nan_as_null(number).isNotNull() & stored_value(number).isNull()


def ticks(value: Column) -> Column:
    """Convert a stored decimal to its unscaled integer value for fast, exact arithmetic."""
    return (value * TICKS_PER_UNIT).cast("long")


def mean_from_sum(total: Column, count: Column) -> Column:
    """Compute a mean from an exact sum. Spark's ``avg`` would limit a decimal mean to eight decimal places."""
    return try_divide(total.cast("double"), count)


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base`` as a double, or null if either input is null or the base is zero."""
    return try_divide((value - base).cast("double"), base.cast("double"))
