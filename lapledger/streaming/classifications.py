"""Streaming metrics for race results and driver standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import whole_years
from lapledger.functions.parsing import whole_number
from lapledger.operators.extremes import value_at_max, value_at_min
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.sources.tables import read_tables
from lapledger.streaming.job import (
    CATCH_UP_TRIGGER,
    Pace,
    StreamJob,
    with_shifted_watermark,
)

RESULT_TIMEOUT_HOURS = 72


def stream_wins_extremes(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each race's maximum and minimum wins as standings are published and corrected.

    A correction can lower the leader's count, so the extremes cannot be updated incrementally.
    Each driver's latest row is stored, and the races affected by a batch are re-aggregated.
    """
    job = StreamJob(spark, folder, pace)
    standings = (
        job.feed(source, "driver_standings")
        .select(
            *ENTRY_KEY, whole_number("wins").alias("wins"), "loaded_at", "standing_id"
        )
        .filter(all_not_null(*ENTRY_KEY, "wins"))
    )
    latest_standings = job.table(
        "current", standings.schema, ENTRY_KEY, ["loaded_at", "standing_id"]
    )
    extremes = job.table(
        "result", _aggregate_wins_extremes(standings).schema, ["race_id"]
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        latest_standings.merge(batch_df)
        extremes.upsert(
            _aggregate_wins_extremes(
                latest_standings.read_matching(batch_df.select("race_id"))
            )
        )

    job.for_each_batch(standings, merge_batch)
    return extremes.read()


def _aggregate_wins_extremes(standings: DataFrame) -> DataFrame:
    return standings.groupBy("race_id").agg(
        F.count("*").alias("n_drivers"),
        value_at_max("driver_id", "wins", "driver_id").alias("top_driver_id"),
        F.max("wins").alias("top_wins"),
        value_at_min("driver_id", "wins", "driver_id").alias("worst_driver_id"),
        F.min("wins").alias("fewest_wins"),
    )


def stream_stops_with_results(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Join each pit stop to its driver's finishing position, if loaded in the following 72 hours.

    The time bound lets Spark evict state on both sides of the join as the watermark advances.
    """
    job = StreamJob(spark, folder, pace)
    stops = job.feed(source, "pit_stops").select(
        *ENTRY_KEY, "stop_no", "duration", "loaded_at"
    )
    results = job.feed(source, "results").select(
        "result_id", *ENTRY_KEY, facts.position().alias("position"), "loaded_at"
    )
    stops, results = (
        with_shifted_watermark(
            df.filter(all_not_null(*ENTRY_KEY)), "loaded_at", "clock"
        )
        .drop("loaded_at")
        .alias(name)
        for name, df in (("stop", stops), ("result", results))
    )
    key_conditions = [
        F.col(f"stop.{key}") == F.col(f"result.{key}") for key in ENTRY_KEY
    ]
    deadline = F.col("stop.clock") + F.expr(f"INTERVAL {RESULT_TIMEOUT_HOURS} HOURS")
    time_condition = F.col("result.clock").between(F.col("stop.clock"), deadline)
    matches = stops.join(results, [*key_conditions, time_condition]).select(
        "result_id", "stop.race_id", "stop.driver_id", "stop_no", "duration", "position"
    )
    return job.append(matches=matches)["matches"]


def stream_race_ages(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each race's maximum and minimum driver age on race day as results arrive.

    A result may arrive decades late, so no race could ever be evicted from a state store. The
    output table holds the state instead.
    """
    job = StreamJob(spark, folder, pace)
    drivers, races = read_tables(spark, source, "drivers", "races")
    schema = "race_id bigint, n_results bigint, max_age int, min_age int, age_range int"
    age = whole_years(F.datediff("race_date", "born"))

    def compute_age_changes(stored: DataFrame, results: DataFrame) -> DataFrame:
        incoming = (
            results.join(facts.get_birth_dates(drivers), "driver_id")
            .join(facts.get_race_dates(races), "race_id")
            .select("race_id", F.lit(1), age, age)
        )
        return (
            stored.drop("age_range")
            .union(incoming)
            .groupBy("race_id")
            .agg(
                F.sum("n_results").alias("n_results"),
                F.max("max_age").alias("max_age"),
                F.min("min_age").alias("min_age"),
                (F.max("max_age") - F.min("min_age")).alias("age_range"),
            )
        )

    results = (
        job.feed(source, "results").select(ENTRY_KEY).filter(all_not_null(*ENTRY_KEY))
    )
    ages = job.table("result", schema, ["race_id"])
    return job.accumulate(results, ages, "race_id", compute_age_changes)
