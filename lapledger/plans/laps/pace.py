"""Pace metrics: lap records, qualifying gaps and tyre degradation."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.parsing import parse_clock_millis
from lapledger.operators.extremes import top_per_group
from lapledger.operators.joins import join_lookup
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, LAP_KEY
from lapledger.sources.tables import Source, read_tables

SESSIONS = ("q1", "q2", "q3")

CLEAN_LAP_LIMIT = Fraction("1.1")
"""Maximum ratio of a clean lap's time to its stint's best; slower laps are treated as outliers."""

MIN_CLEAN_LAPS = 5


def circuit_lap_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lap record history of each circuit.

    Laps are first reduced to one per circuit and day, so the number of race days bounds the size
    of each window partition.
    """
    lap_times, races = read_tables(spark, source, "lap_times", "races")
    circuit_day_key = ["circuit_id", "race_date"]
    personal_bests = (
        facts.filter_valid_times(lap_times.filter(all_not_null(*LAP_KEY)), "lap_time")
        .groupBy(ENTRY_KEY)
        .agg(F.min("ms").alias("lap_ms"))
        .join(
            races.select("race_id", *circuit_day_key).filter(
                all_not_null(*circuit_day_key)
            ),
            "race_id",
        )
    )
    circuit_window = Window.partitionBy("circuit_id").orderBy("race_date")
    previous_record = F.min("lap_ms").over(
        circuit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        top_per_group(personal_bests, circuit_day_key, ["lap_ms", *ENTRY_KEY])
        .select(
            *circuit_day_key,
            *ENTRY_KEY,
            "lap_ms",
            (previous_record - F.col("lap_ms")).alias("gain_ms")
        )
        .filter(F.col("gain_ms").isNull() | (F.col("gain_ms") > 0))
    )


def compute_qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Return ``best_ms``, ``best_session`` and ``gap_ms`` to pole per entry with a valid time."""
    best_ms = F.least(*SESSIONS)
    best_session = F.coalesce(
        *(F.when(F.col(name) == best_ms, name) for name in SESSIONS)
    )
    best_laps = (
        qualifying.filter(all_not_null(*ENTRY_KEY))
        .groupBy(ENTRY_KEY)
        .agg(*(F.min(parse_clock_millis(name)).alias(name) for name in SESSIONS))
        .select(
            *ENTRY_KEY, best_ms.alias("best_ms"), best_session.alias("best_session")
        )
        .filter(all_not_null("best_ms"))
    )
    pole_times = best_laps.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    gap = (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms")
    return join_lookup(best_laps, pole_times, ["race_id"]).select(
        *best_laps.columns, gap
    )


def qualifying_gap_to_pole(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's best qualifying lap, gap to pole and finishing position per race."""
    qualifying, results = read_tables(spark, source, "qualifying", "results")
    finish_positions = facts.starts(results).select(*ENTRY_KEY, "position")
    return compute_qualifying_gaps(qualifying).join(finish_positions, ENTRY_KEY, "left")


def tyre_wear_slopes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each stint's tyre degradation in milliseconds per lap using linear regression.

    The fit excludes the opening lap, pit stop laps and laps exceeding ``CLEAN_LAP_LIMIT``.
    """
    lap_times, pit_stops = read_tables(spark, source, "lap_times", "pit_stops")
    lap = F.col("lap")
    stint_key = [*ENTRY_KEY, "stint_no"]
    laps = facts.get_timed_laps(lap_times).filter(lap > 1)
    return (
        facts.with_stop_laps(laps, facts.filter_to_reported_races(pit_stops, lap_times))
        .filter(~F.array_contains("stop_laps", lap))
        .withColumn(
            "stint_no",
            F.size(F.filter("stop_laps", lambda stop_lap: stop_lap < lap)) + 1,
        )
        .withColumn("best_ms", F.min("ms").over(Window.partitionBy(stint_key)))
        .filter(
            F.col("ms") * CLEAN_LAP_LIMIT.denominator
            <= F.col("best_ms") * CLEAN_LAP_LIMIT.numerator
        )
        .groupBy(stint_key)
        .agg(
            F.count("*").alias("n_laps"),
            F.avg("ms").alias("mean_ms"),
            F.regr_slope(F.col("ms") - F.col("best_ms"), lap).alias("slope_ms"),
        )
        .filter(F.col("n_laps") >= MIN_CLEAN_LAPS)
    )
