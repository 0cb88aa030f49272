"""Drivers and their ages.

Jobs with ``as_of`` default to the run date. The others expose intermediate steps of the published
edition.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.dates import (
    DAYS_PER_COMMON_YEAR,
    DAYS_PER_MEAN_YEAR,
    age_in_days,
    whole_years,
)
from lapledger.functions.parsing import iso_date, present
from lapledger.operators.extremes import join_on_bound
from lapledger.plans.reports.analyses import (
    compute_entrant_age_bounds,
    get_driver_names_and_ages,
)
from lapledger.plans.reports.standard import EDITION_DATE
from lapledger.sources.dataset import read_typed
from lapledger.sources.tables import Source, read_table


def driver_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's id and names, without code and birth date."""
    return read_typed(spark, source, "drivers").drop("code", "dob")


def parsed_birth_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's raw and parsed birth date."""
    drivers = read_table(spark, source, "drivers")
    return drivers.select(
        "driver_id", present("dob").alias("dob"), iso_date("dob").alias("born")
    )


def births_after_today(spark: SparkSession, source: Source) -> DataFrame:
    """Flag birth dates after the run date, usually caused by a mistyped century."""
    in_future = (age_in_days("dob") < 0).alias("in_future")
    return read_typed(spark, source, "drivers").select("driver_id", "dob", in_future)


def ages_in_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's names and age in days."""
    return get_driver_names_and_ages(read_typed(spark, source, "drivers"), EDITION_DATE)


def ages_in_whole_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's names and age in whole years."""
    ages = ages_in_days(spark, source).withColumnRenamed("age_days", "age")
    return ages.withColumn("age", whole_years("age"))


def fractional_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's unrounded age in 365-day and 365.25-day years."""
    return ages_in_days(spark, source).select(
        "driver_id",
        (F.col("age_days") / DAYS_PER_COMMON_YEAR).alias("years_365"),
        (F.col("age_days") / DAYS_PER_MEAN_YEAR).alias("years_36525"),
    )


def compute_age_measures(drivers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute three age measures from typed ``drivers`` on ``as_of`` (default: the run date)."""
    age_days = age_in_days("dob", as_of)
    return drivers.select(
        "driver_id",
        F.col("dob").alias("birth_date"),
        age_days.alias("age_days"),
        whole_years(age_days, DAYS_PER_COMMON_YEAR).alias("age_365"),
        whole_years(age_days, DAYS_PER_MEAN_YEAR).alias("age_36525"),
    )


def driver_ages(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each driver's age in days and in whole 365- and 365.25-day years, which can differ."""
    return compute_age_measures(read_typed(spark, source, "drivers"), as_of)


def published_driver_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the drivers' ages as published on 1 March 2022."""
    return driver_ages(spark, source, EDITION_DATE)


def race_age_bounds(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each race's maximum and minimum entrant age in days."""
    drivers, results = (
        read_typed(spark, source, name) for name in ("drivers", "results")
    )
    return compute_entrant_age_bounds(drivers, results, as_of)


def published_race_age_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race's maximum and minimum entrant age as published on 1 March 2022."""
    return race_age_bounds(spark, source, EDITION_DATE)


def drivers_of_highest_age(spark: SparkSession, source: Source) -> DataFrame:
    """Join each race's maximum entrant age in days to every driver of exactly that age."""
    bounds = published_race_age_bounds(spark, source)
    ages = ages_in_days(spark, source)
    oldest = join_on_bound(bounds, "max_age_days", ages, "age_days")
    return oldest.select("race_id", "max_age_days", *ages.columns)
