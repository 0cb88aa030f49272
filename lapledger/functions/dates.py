"""Age and date arithmetic. Only ``today`` depends on the session time zone."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import ColumnOrName, as_column

# Year lengths in days.
DAYS_PER_COMMON_YEAR = 365
DAYS_PER_MEAN_YEAR = 365.25

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone."""
    return spark.sql("SELECT current_date()").first()[0]


def age_in_days(dob: ColumnOrName, as_of: date | None = None) -> Column:
    """Return the age in days on ``as_of`` (default: current date); negative if born later."""
    return F.datediff(F.current_date() if as_of is None else F.lit(as_of), dob)


def whole_years(
    days: ColumnOrName, days_per_year: float = DAYS_PER_MEAN_YEAR
) -> Column:
    """Convert days to years, truncating toward zero."""
    return (as_column(days) / days_per_year).cast("int")


def is_calendar_year(year: ColumnOrName) -> Column:
    """Return true for years in the valid date range, 1 to 9999."""
    return as_column(year).between(1, 9999)


def midseason_age_in_days(dob: ColumnOrName, year: ColumnOrName) -> Column:
    """Return the age in days on 1 July of ``year``, or null if the year is invalid."""
    midseason = F.make_date(
        F.when(is_calendar_year(year), as_column(year)), F.lit(7), F.lit(1)
    )
    return F.datediff(midseason, dob)


def decade(year: ColumnOrName) -> Column:
    """Round the year down to a multiple of ten."""
    return F.try_subtract(year, F.pmod(year, F.lit(10)))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
