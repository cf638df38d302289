"""Numeric types and expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(22, 2)

# Wide enough for any monetary sum, any count, and their quotient to 18 decimal places.
PRECISE_DECIMAL = DecimalType(38, 18)

# With this many bins per factor of e, all PRECISE_DECIMAL values fall into fewer than 100,000 bins.
BINS_PER_LOG_UNIT = 1024


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as ``MONEY`` so re-aggregation does not widen the type. Null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def precise_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as decimals so 9.75 / 3 and 3.25 / 1 compare equal, which floating point does not guarantee."""
    return F.try_divide(_to_column(numerator).cast(PRECISE_DECIMAL), denominator).cast(
        PRECISE_DECIMAL
    )


def magnitude_bin(value: Column | str) -> Column:
    """Return the index of a value's log-scale bin, about 0.1% wide. Indexes are non-decreasing in the value.

    The bins split any numeric column into ordered ranges without sampling the data. Nulls get the lowest bin.
    """
    double_value = _to_column(value).cast("double")
    log_scaled = (
        F.signum(double_value) * F.log1p(F.abs(double_value)) * BINS_PER_LOG_UNIT
    )
    return F.coalesce(F.floor(log_scaled), F.lit(-(2**62)))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
