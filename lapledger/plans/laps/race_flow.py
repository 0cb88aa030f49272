"""Race progression: gaps to the leader, spells in the lead and caution periods."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.operators.joins import join_lookup
from lapledger.operators.quantiles import is_median_at_least, compute_group_medians
from lapledger.operators.timelines import group_consecutive_runs
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, LAP_KEY
from lapledger.sources.tables import Source, read_table, read_tables

CAUTION_LAP_TIME_RATIO = Fraction("1.2")
"""A lap is under caution if its median time is at least this multiple of the race median."""

_RACE_LAP_KEY = ["race_id", "lap"]


def gap_to_leader(spark: SparkSession, source: Source) -> DataFrame:
    """Build each race's lap chart: elapsed time and gap to the leader after every lap.

    A driver's rows end before their first missing or unparseable lap time.
    """
    laps = facts.get_timed_laps(read_table(spark, source, "lap_times")).filter(
        F.col("lap") >= 1
    )
    running_window = (
        Window.partitionBy(ENTRY_KEY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    elapsed_times = (
        laps.withColumns(
            {
                "elapsed_ms": F.sum("ms").over(running_window),
                "n_timed": F.row_number().over(running_window),
            }
        )
        .filter(F.col("n_timed") == F.col("lap"))
        .select(*LAP_KEY, "elapsed_ms")
    )
    leader_times = elapsed_times.groupBy(_RACE_LAP_KEY).agg(
        F.min("elapsed_ms").alias("leader_ms")
    )
    gap = (F.col("elapsed_ms") - F.col("leader_ms")).alias("gap_ms")
    return join_lookup(elapsed_times, leader_times, _RACE_LAP_KEY).select(
        *elapsed_times.columns, gap
    )


def lead_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run of consecutive laps in the lead and whether a pit stop ended it."""
    lap_times, pit_stops = read_tables(spark, source, "lap_times", "pit_stops")
    # Filtering at the scan is safe: positions above 1 cannot affect whether a lap's minimum is 1.
    lead_laps = facts.get_lap_positions(lap_times.filter(F.col("track_position") <= 1))
    spells = group_consecutive_runs(
        lead_laps.filter(F.col("place") == 1), ENTRY_KEY, "lap"
    ).agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").cast("int").alias("n_laps"),
    )
    last_lap = F.col("last_lap").cast("bigint")
    ended_at_stop = F.exists(
        "stop_laps", lambda lap: lap.between(last_lap, last_lap + 1)
    )
    return facts.with_stop_laps(
        spells, facts.filter_to_reported_races(pit_stops, lap_times)
    ).select(
        *ENTRY_KEY,
        "first_lap",
        "last_lap",
        "n_laps",
        ended_at_stop.alias("ended_at_stop")
    )


def caution_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Detect runs of laps where the whole field slowed down, and count the pit stops in each."""
    lap_times, pit_stops = read_tables(spark, source, "lap_times", "pit_stops")
    laps = facts.get_timed_laps(lap_times)
    is_slow = is_median_at_least(
        F.col("ms") * CAUTION_LAP_TIME_RATIO.denominator,
        F.col("usual_ms") * CAUTION_LAP_TIME_RATIO.numerator,
    )
    slow_laps = scratch.materialize(
        join_lookup(
            laps,
            compute_group_medians(laps, ["race_id"], "ms", "usual_ms"),
            ["race_id"],
        )
        .groupBy(_RACE_LAP_KEY)
        .agg(is_slow.alias("is_slow"))
        .filter("is_slow")
    )
    stops = facts.deduplicate_stops(pit_stops.join(slow_laps, _RACE_LAP_KEY, "semi"))
    stop_counts = stops.groupBy(_RACE_LAP_KEY).count()
    return (
        group_consecutive_runs(
            slow_laps.join(stop_counts, _RACE_LAP_KEY, "left"), ["race_id"], "lap"
        )
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_stops"),
        )
        .drop("run")
    )
