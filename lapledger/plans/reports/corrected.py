"""Corrected versions of the standard reports, without their known quirks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import midseason_age_in_days, whole_years
from lapledger.functions.parsing import present
from lapledger.operators.extremes import value_at_max, value_at_min
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.plans.reports.analyses import (
    DRIVER_NAME_COLUMNS,
    flatten_driver_struct,
    find_most_and_fewest_wins,
)
from lapledger.sources.dataset import read_typed
from lapledger.sources.tables import Source, read_table, read_tables

CODE_LENGTH = 3


def avg_pit_stop_clock(spark: SparkSession, source: Source) -> DataFrame:
    """Average pit-stop times per driver and race, including long stops in minutes:seconds."""
    pit_times = facts.aggregate_entry_pit_times(read_table(spark, source, "pit_stops"))
    return pit_times.select("driver_id", "race_id", "avg_duration")


def pit_stops_same_race(spark: SparkSession, source: Source) -> DataFrame:
    """Join each result to the driver's mean pit time in the same race, in finishing order."""
    return (
        read_typed(spark, source, "results")
        .join(avg_pit_stop_clock(spark, source), ENTRY_KEY)
        .select("driver_id", "position_order", "race_id", "avg_duration")
        .orderBy("race_id", "position_order", "driver_id")
    )


def fill_driver_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing driver codes with the first three letters of the surname, uppercased."""
    stored_code = F.when(F.trim("code") != "", present("code"))
    letters = F.regexp_replace(present("surname"), r"\P{L}+", "")
    fallback_code = present(F.upper(F.substring(letters, 1, CODE_LENGTH)))
    drivers = read_table(spark, source, "drivers")
    return drivers.select(
        "driver_id", F.coalesce(stored_code, fallback_code).alias("code")
    )


def age_extremes_entrants(spark: SparkSession, source: Source) -> DataFrame:
    """Find each race's oldest and youngest actual entrant, with ages as of 1 July of that year."""
    drivers, results, races = (
        read_typed(spark, source, name) for name in ("drivers", "results", "races")
    )
    entrant = F.struct(*DRIVER_NAME_COLUMNS, "dob")

    def compute_age(struct_col: str) -> Column:
        return whole_years(midseason_age_in_days(f"{struct_col}.dob", "year"))

    return (
        results.join(drivers.filter(all_not_null("dob")), "driver_id")
        .groupBy("race_id")
        .agg(
            value_at_min(entrant, "dob", "driver_id").alias("oldest"),
            value_at_max(entrant, "dob", "driver_id").alias("youngest"),
        )
        .join(races, "race_id")
        .select(
            "race_id",
            compute_age("oldest").alias("max_age"),
            *flatten_driver_struct("oldest"),
            compute_age("youngest").alias("min_age"),
            *flatten_driver_struct("youngest"),
        )
    )


def wins_extremes_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Find each race's drivers with the most and fewest wins, compared numerically."""
    drivers = read_typed(spark, source, "drivers")
    standings = read_typed(spark, source, "driver_standings")
    return find_most_and_fewest_wins(drivers, standings, as_text=False)


def most_wins_and_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Find each race's entrants with the most career wins and most career losses as of its date.

    Any position other than first is a loss, and a null position is neither. Results are
    pre-aggregated per driver and date, so the number of race dates bounds each window partition.
    """
    starts = facts.get_starts_with_date(*read_tables(spark, source, "results", "races"))
    driver_date_key = ["driver_id", "race_date"]
    career_window = Window.partitionBy("driver_id").orderBy("race_date")
    running_totals = (
        starts.groupBy(driver_date_key)
        .agg(
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("position") != 1).alias("losses"),
        )
        .withColumns(
            {name: F.sum(name).over(career_window) for name in ("wins", "losses")}
        )
    )
    return (
        starts.join(running_totals, driver_date_key)
        .groupBy("race_id")
        .agg(
            value_at_max("driver_id", "wins", "driver_id").alias("wins_driver_id"),
            F.max("wins").alias("most_wins"),
            value_at_max("driver_id", "losses", "driver_id").alias("losses_driver_id"),
            F.max("losses").alias("most_losses"),
        )
    )


def mean_age_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean entrant age per year, to show whether drivers are getting younger."""
    drivers, results, races = read_tables(spark, source, "drivers", "results", "races")
    entrants = facts.compute_entrant_ages(
        results, races, facts.get_birth_dates(drivers)
    )
    return entrants.groupBy("year").agg(
        F.count("*").alias("n_drivers"), facts.mean_age().alias("avg_age")
    )
