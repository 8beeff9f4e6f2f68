"""Date and age expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, floor_div, trunc_div

SECONDS_PER_DAY = 86400

# Length of each age unit in seconds.
AGE_UNITS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
    "month": 2628000,
    "year": 31536000,
}


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def age_in_units(seconds: ColumnOrName) -> Column:
    """Return the absolute duration as ``struct<amount, unit>`` in the largest unit that fits."""
    duration = F.abs(seconds)
    age = F.struct(duration.alias("amount"), F.lit("second").alias("unit"))
    for unit, length in AGE_UNITS.items():
        in_unit = F.struct(
            trunc_div(duration, length).alias("amount"), F.lit(unit).alias("unit")
        )
        age = F.when(duration >= length, in_unit).otherwise(age)
    return age
