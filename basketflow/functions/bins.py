"""Age calculation and binning into age groups and price tiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, when

DAYS_PER_YEAR = 365.25

# Each label maps to its inclusive upper bound. The first bin starts above zero.
AGE_GROUPS = {"18-25": 25, "26-35": 35, "36-45": 45, "46-55": 55, "55+": 100}
PRICE_TIERS = {
    "Budget": 20,
    "Mid-Range": 40,
    "Premium": 60,
    "Luxury": 100,
    "Ultra-Luxury": 1000,
}


def assign_bin(value: Column, upper_bounds: Mapping[str, int]) -> Column:
    """Return the bin label for ``value``, or null if it is out of range. Upper bounds are inclusive."""
    label = when(value <= 0, lit(None))
    for name, upper_bound in upper_bounds.items():
        label = label.when(value <= upper_bound, name)
    return label


def age_on(as_of_date: Column, date_of_birth: Column) -> Column:
    """Return the age on ``as_of_date`` in 365.25-day years, truncated toward zero."""
    return (datediff(as_of_date, date_of_birth) / DAYS_PER_YEAR).cast("int")


def age_group(age: Column) -> Column:
    """Return the marketing age group, or null for ages below 1 or above 100. Children fall in the youngest group."""
    return assign_bin(age, AGE_GROUPS)


def price_tier(cost: Column) -> Column:
    """Return the price tier for a production cost, or null if the cost is non-positive or above 1,000."""
    return assign_bin(cost, PRICE_TIERS)
