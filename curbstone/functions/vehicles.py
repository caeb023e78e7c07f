"""Derived attributes of the ticketed vehicle. Functions without arguments expect prepared ticket columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MODEL_YEAR = 0


def is_expired() -> Column:
    """Return true if the registration expired strictly before the issue date, or null if either date is null."""
    return F.col("vehicle_expiration_date") < F.col("issue_date")


def days_overdue() -> Column:
    """Return the number of days from the registration's expiry date to the issue date."""
    return F.datediff("issue_date", "vehicle_expiration_date")


def vehicle_age(model_year: Column, as_of_year: int) -> Column:
    """Return the vehicle's age in years as of ``as_of_year``, or 0 if the model year is ``UNKNOWN_MODEL_YEAR``."""
    return F.when(model_year == UNKNOWN_MODEL_YEAR, 0).otherwise(
        as_of_year - model_year.cast("bigint")
    )
