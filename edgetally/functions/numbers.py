"""Column expressions for sampling correction, conditional sums, percentages and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    get,
    lit,
    rint,
    shiftright,
    sort_array,
    try_divide,
    when,
)

EXACT_WEIGHT_TYPE = "decimal(38, 18)"

_DECIMAL_NUMBER = r"\A\s*+[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+\s*+\z"


def sample_weight(sample_interval: Column) -> Column:
    """Return the number of requests a sampled hit represents. A null or zero interval means no sampling."""
    return when(sample_interval != 0, sample_interval).otherwise(1.0)


def exact_weight(sample_interval: Column) -> Column:
    """Return the sample weight as a decimal so that sums are independent of row order."""
    return sample_weight(sample_interval).cast(EXACT_WEIGHT_TYPE)


def correct_for_sampling(sampled_value: Column, sample_interval: Column) -> Column:
    """Scale sampled hits or bytes by their weight, rounding half to even to avoid bias in large sums."""
    return rint(sampled_value * sample_weight(sample_interval)).try_cast("bigint")


def sum_where(condition: Column, measure: str = "est_requests") -> Column:
    """Sum ``measure`` over a group's rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, col(measure)).otherwise(0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal, or null if ``total`` is 0."""
    return F.round(try_divide(part * 100.0, total), 1)


def parse_number(text: Column) -> Column:
    """Parse a decimal string to a finite double, or null. A plain cast also accepts Java's ``2d`` and ``0x1p3``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a string such as ``5``, ``5.0`` or ``5E0`` to a bigint. Return null for fractional or invalid values."""
    decimal = text.try_cast("decimal(38, 18)")
    return coalesce(
        text.try_cast("bigint"), when(decimal % 1 == 0, decimal.try_cast("bigint"))
    )


def array_sum(integers: Column | str) -> Column:
    return aggregate(integers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null values, or null if there are none."""
    sorted_values = sort_array(array_compact(values))
    size = array_size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
