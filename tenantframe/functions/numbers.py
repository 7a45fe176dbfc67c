"""Overflow-safe integer expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    greatest,
    lit,
    lpad,
    octet_length,
    shiftleft,
    shiftright,
    when,
)

from tenantframe.functions import ColumnOrName, as_column


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace null with zero without widening the column's type."""
    return coalesce(number, lit(0).cast("tinyint"))


def try_narrow_cast(number: ColumnOrName, type_name: str) -> Column:
    """Cast ``number`` to a narrower integer type, returning null on overflow instead of wrapping around."""
    return as_column(number).try_cast(type_name)


def abs_remainder(number: ColumnOrName, modulus: int) -> Column:
    """Return ``abs(number) % modulus``. The remainder is taken first to avoid overflow on the minimum integer."""
    return F.abs(as_column(number) % modulus)


def excess_over_quota(count: ColumnOrName, quota: ColumnOrName) -> Column:
    """Return the amount by which ``count`` exceeds ``quota``. A null quota is unlimited; a negative one counts as 0."""
    quota = as_column(quota)
    return greatest(as_column(count) - when(quota < 0, 0).otherwise(quota), lit(0))


def bytes_to_long(value: ColumnOrName) -> Column:
    """Decode eight big-endian two's-complement bytes as a long. Return null for any other length."""
    return when(octet_length(value) == 8, conv(F.hex(value), 16, -10).cast("bigint"))


def long_to_hex(number: ColumnOrName) -> Column:
    """Format a long as 16 uppercase hex digits in big-endian order."""
    return lpad(F.hex(number), 16, "0")


def low_int(number: ColumnOrName) -> Column:
    """Return the low 32 bits of a long as a signed integer."""
    return shiftright(shiftleft(number, 32), 32).cast("int")
