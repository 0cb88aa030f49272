"""The six standard reports. Ages are calculated at ``as_of``, which defaults to the run date.

The ``published_`` jobs reproduce the published edition used as the baseline for comparisons.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.reports import analyses
from lapledger.sources.dataset import read_typed
from lapledger.sources.tables import Source

EDITION_DATE = date(2022, 3, 1)


def avg_pit_stop(spark: SparkSession, source: Source) -> DataFrame:
    """Report 1: each driver's mean pit-stop time in each race."""
    return analyses.mean_pit_times(read_typed(spark, source, "pit_stops"))


def pit_stops_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Report 2: each driver's positions joined to their mean pit times from every race."""
    results = read_typed(spark, source, "results")
    return analyses.join_positions_with_means(results, avg_pit_stop(spark, source))


def pit_stops_with_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Report 3: positions and mean pit times with each driver's stored code."""
    drivers, results = (
        read_typed(spark, source, name) for name in ("drivers", "results")
    )
    return analyses.join_coded_positions_with_means(
        drivers, results, avg_pit_stop(spark, source)
    )


def age_extremes(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report 4: each race's maximum and minimum entrant age, with all drivers of those ages."""
    drivers, results = (
        read_typed(spark, source, name) for name in ("drivers", "results")
    )
    return analyses.find_oldest_and_youngest(drivers, results, as_of)


def wins_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Report 5: each race's drivers with the most and fewest wins, compared lexicographically."""
    drivers = read_typed(spark, source, "drivers")
    return analyses.find_most_and_fewest_wins(
        drivers, read_typed(spark, source, "driver_standings")
    )


def age_range(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Report 6: the maximum age, minimum age and age range per race."""
    tables = ("drivers", "races", "results", "pit_stops")
    return analyses.compute_age_ranges(
        *(read_typed(spark, source, name) for name in tables), as_of
    )


def published_age_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Report 4 as published on 1 March 2022."""
    return age_extremes(spark, source, EDITION_DATE)


def published_age_range(spark: SparkSession, source: Source) -> DataFrame:
    """Report 6 as published on 1 March 2022."""
    return age_range(spark, source, EDITION_DATE)
