"""Numeric parsing, rounding and aggregation helpers. Parsers return null for invalid input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column
from flightmarts.functions.text import full_match

PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

_NOISE_DECIMALS = 9


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null (Spark sorts NaN above infinity)."""
    return F.when(F.abs(number) < math.inf, to_column(number))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal like ``-12.5``; return null for other formats, such as ``6+`` or ``1e3``."""
    return F.when(
        full_match(text, PLAIN_DECIMAL_PATTERN), to_column(text).cast("double")
    )


def small_count(text: ColumnOrName) -> Column:
    """Parse a string of one to nine digits as an integer; return null for anything else."""
    return F.when(full_match(text, "[0-9]{1,9}"), to_column(text).cast("int"))


def round_half_up(number: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero, regardless of summation order.

    Depending on partitioning, floating-point error puts a distributed sum slightly above or below
    an exact half. Rounding off that error first keeps published results reproducible.
    """
    return F.round(F.round(number, _NOISE_DECIMALS), decimals)


def fraction_true_ignoring_nulls(flag: Column) -> Column:
    """Aggregate a flag into the fraction of non-null values that are true."""
    return F.avg(flag.cast("double"))


def fraction_true(flag: Column) -> Column:
    """Aggregate a flag into the fraction of all rows that are true, counting null as false."""
    return F.try_divide(F.count_if(flag), F.count("*"))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate values into a weighted mean, excluding null values and their weights."""
    value = to_column(value)
    weight = to_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
