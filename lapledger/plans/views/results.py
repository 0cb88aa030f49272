"""Race entries and finishing positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.parsing import parse_decimal, lexicographic_sort_key
from lapledger.operators.extremes import compute_group_bounds, join_roles
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import with_row_number
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.plans.reports.analyses import DRIVER_NAME_COLUMNS
from lapledger.sources.dataset import read_typed
from lapledger.sources.tables import Source, read_table


def race_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the race and driver of every result, keeping duplicates."""
    return read_table(spark, source, "results").select(ENTRY_KEY)


def plain_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw pit-stop duration with the parsed seconds that the standard reports use."""
    pit_stops = read_typed(spark, source, "pit_stops")
    return pit_stops.withColumn("seconds", parse_decimal("duration"))


def results_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return all results sorted by position, race and driver, with nulls first."""
    return _load_positions(spark, source).orderBy("position", *ENTRY_KEY, "result_id")


def results_in_text_order(spark: SparkSession, source: Source) -> DataFrame:
    """Number each race's results in lexicographic order of position: 1, 10, 2."""
    positions = _load_positions(spark, source).withColumn(
        "text", lexicographic_sort_key("position")
    )
    return with_row_number(
        positions, ["race_id"], ["text", "result_id"], "line_no"
    ).drop("text")


def winning_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return the results with position 1, keeping ties and duplicates."""
    return (
        _load_positions(spark, source).filter(F.col("position") == 1).drop("position")
    )


def race_winners(spark: SparkSession, source: Source) -> DataFrame:
    """List the winner of every race with the race and driver names."""
    return (
        winning_results(spark, source)
        .join(read_typed(spark, source, "races"), "race_id")
        .join(read_typed(spark, source, "drivers"), "driver_id")
        .select("result_id", "race_id", "year", "name", *DRIVER_NAME_COLUMNS)
    )


def first_and_last_finisher(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each race's best-placed and last-placed drivers; ties yield one row per combination."""
    positions = facts.get_starts_with_position(
        read_table(spark, source, "results")
    ).select(*ENTRY_KEY, "position")
    bounds = compute_group_bounds(positions, ["race_id"], "position")
    join_keys = ["race_id", "position"]
    first, last = (
        join_lookup(
            positions,
            bounds.select("race_id", bound).toDF(*join_keys),
            join_keys,
            "semi",
        )
        for bound in ("min_position", "max_position")
    )
    return join_roles(["race_id"], first=first, last=last).select(
        "race_id",
        "first_driver_id",
        "first_position",
        "last_driver_id",
        "last_position",
    )


def mean_position_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's mean finishing position per year; null if no position can be parsed."""
    return (
        _load_positions(spark, source)
        .join(read_typed(spark, source, "races"), "race_id")
        .groupBy("driver_id", "year")
        .agg(F.avg("position").alias("mean_position"))
    )


def _load_positions(spark: SparkSession, source: Source) -> DataFrame:
    results = read_table(spark, source, "results")
    return results.select("result_id", *ENTRY_KEY, facts.position().alias("position"))
