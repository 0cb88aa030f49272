"""Pit stop times: rankings, summary statistics, outliers and pit lane traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import MICROS_PER_SECOND
from lapledger.operators.grouping import summarize_groups
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import with_rank_counts
from lapledger.operators.quantiles import build_distribution, quantile, count_values
from lapledger.operators.timelines import with_overlap_counts
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, SEASON_KEY, STOP_KEY
from lapledger.sources.tables import Source, read_table, read_tables

MIN_DRIVERS_FOR_CORRELATION = 3
OUTLIER_IQR_MULTIPLIER = 3


def pit_time_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each race's drivers by mean pit time, with finishing positions; ties share a rank."""
    timed_starts = _load_starts_with_pit_times(spark, source)
    rank = (F.col("n_lower") + 1).cast("int").alias("pit_rank")
    rank_counts = with_rank_counts(
        timed_starts, ["race_id"], "avg_duration", ["driver_id"]
    )
    return rank_counts.select(*timed_starts.columns, rank)


def pit_time_finish_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Spearman correlation between mean pit time and finishing position per race."""
    ranked = (
        _load_starts_with_pit_times(spark, source)
        .filter(all_not_null("position"))
        .drop("n_stops")
    )
    for metric in ("avg_duration", "position"):
        # Twice the offset of a tie's average rank from the middle rank: an integer centred on 0.
        centred_rank = (F.col("n_lower") - F.col("n_higher")).cast("double")
        rank_counts = with_rank_counts(ranked, ["race_id"], metric, ["driver_id"])
        ranked = rank_counts.withColumn(metric, centred_rank).select(ranked.columns)
    pit_rank = F.col("avg_duration")
    finish_rank = F.col("position")
    rho = F.try_divide(
        F.sum(pit_rank * finish_rank),
        F.sqrt(F.sum(pit_rank * pit_rank) * F.sum(finish_rank * finish_rank)),
    )
    return (
        ranked.groupBy("race_id")
        .agg(
            F.count("*").alias("n_drivers"),
            F.when(F.abs(rho) > 1, F.signum(rho)).otherwise(rho).alias("rho"),
        )
        .filter(F.col("n_drivers") >= MIN_DRIVERS_FOR_CORRELATION)
    )


def _load_starts_with_pit_times(spark: SparkSession, source: Source) -> DataFrame:
    results, pit_stops = read_tables(spark, source, "results", "pit_stops")
    pit_times = facts.aggregate_entry_pit_times(pit_stops).filter(
        F.col("n_readable") > 0
    )
    return (
        facts.starts(results)
        .join(pit_times, ENTRY_KEY)
        .select(
            *ENTRY_KEY, "position", F.col("n_readable").alias("n_stops"), "avg_duration"
        )
    )


def fastest_stops_with_ties(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race's fastest pit stop, with one row per tied driver."""
    timed_stops = facts.get_timed_stops(read_table(spark, source, "pit_stops")).filter(
        all_not_null(*ENTRY_KEY)
    )
    sort_key = F.struct("ms", F.col("lap").isNull(), "lap")
    personal_bests = (
        timed_stops.groupBy(ENTRY_KEY)
        .agg(F.min(sort_key).alias("best"))
        .select(*ENTRY_KEY, "best.ms", "best.lap")
    )
    race_bests = personal_bests.groupBy("race_id").agg(F.min("ms").alias("ms"))
    return join_lookup(personal_bests, race_bests, ["race_id", "ms"], "semi").select(
        *ENTRY_KEY,
        (F.col("ms") / 1000).alias("seconds"),
        F.col("lap").alias("first_lap"),
    )


def pit_time_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact min, mean and median pit time per year and circuit, per year, and overall."""
    pit_stops, races = read_tables(spark, source, "pit_stops", "races")
    timed_stops = (
        facts.get_timed_stops(pit_stops).select("race_id", "ms").join(races, "race_id")
    )
    level = F.when(F.grouping("year") == 1, "all").when(
        F.grouping("circuit_id") == 1, "year"
    )
    grouping_cols = ["year", "circuit_id", "ms"]
    counts = timed_stops.groupingSets(
        [grouping_cols, ["year", "ms"], ["ms"]], *grouping_cols
    ).agg(level.otherwise("year_circuit").alias("level"), F.count("*").alias("n"))
    rollup_key = ["level", "year", "circuit_id"]
    return (
        build_distribution(counts, rollup_key, "ms")
        .groupBy(rollup_key)
        .agg(
            F.sum("n").alias("n_stops"),
            (F.min("ms") / 1000).alias("min_seconds"),
            (F.sum(F.col("ms") * F.col("n")) / F.sum("n") / 1000).alias("mean_seconds"),
            (quantile("ms", 0.5) / 1000).alias("median_seconds"),
        )
    )


def pit_crew_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each season's teams by median pit stop time; ties share a rank."""
    pit_stops, results, races = read_tables(
        spark, source, "pit_stops", "results", "races"
    )
    crew_key = [*SEASON_KEY, "constructor_id"]
    entry_crews = (
        facts.starts(results)
        .join(races, "race_id")
        .select(*ENTRY_KEY, *crew_key)
        .filter(all_not_null(*crew_key))
    )
    timed_stops = (
        facts.get_timed_stops(pit_stops)
        .select(*ENTRY_KEY, "ms")
        .join(entry_crews, ENTRY_KEY)
    )
    crew_medians = (
        build_distribution(count_values(timed_stops, crew_key, "ms"), crew_key, "ms")
        .groupBy(crew_key)
        .agg(
            F.sum("n").alias("n_stops"),
            (quantile("ms", 0.5) / 1000).alias("median_seconds"),
        )
    )
    rank = (F.col("n_lower") + 1).cast("int").alias("crew_rank")
    rank_counts = with_rank_counts(
        crew_medians, SEASON_KEY, "median_seconds", ["constructor_id"]
    )
    return rank_counts.select(*crew_medians.columns, rank)


def slow_stop_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find stops above each race's outer Tukey fence: repairs and stoppages that skew the mean."""
    pit_stops = read_table(spark, source, "pit_stops").filter(all_not_null("race_id"))
    timed_stops = facts.get_timed_stops(pit_stops).select(*STOP_KEY, "ms")
    q1 = quantile("ms", 0.25)
    q3 = quantile("ms", 0.75)
    upper_fences = (
        build_distribution(
            count_values(timed_stops, ["race_id"], "ms"), ["race_id"], "ms"
        )
        .groupBy("race_id")
        .agg((q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1)).alias("fence_ms"))
    )
    return (
        join_lookup(timed_stops, upper_fences, ["race_id"])
        .filter(F.col("ms") > F.col("fence_ms"))
        .select(
            *STOP_KEY,
            (F.col("ms") / 1000).alias("seconds"),
            (F.col("fence_ms") / 1000).alias("fence"),
        )
    )


def pit_lane_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """For each pit lane visit, count other visits active at its start and all that overlap it."""
    visit_key = [*ENTRY_KEY, "stopped_at"]
    start_micros = F.unix_micros("stopped_at")

    def aggregate_max_duration(stops: DataFrame) -> DataFrame:
        return (
            facts.get_timed_stops(stops).groupBy(visit_key).agg(F.max("ms").alias("ms"))
        )

    pit_stops = read_table(spark, source, "pit_stops").filter(all_not_null(*visit_key))
    visits = (
        summarize_groups(pit_stops, visit_key, aggregate_max_duration)
        .filter(F.col("ms") > 0)
        .select(
            *ENTRY_KEY,
            start_micros.alias("entered"),
            (start_micros + F.col("ms") * 1000).alias("left"),
        )
    )
    return with_overlap_counts(visits, ["race_id"], "entered", "left").select(
        *ENTRY_KEY,
        F.timestamp_micros("entered").alias("stopped_at"),
        ((F.col("left") - F.col("entered")) / MICROS_PER_SECOND).alias("seconds"),
        F.col("n_open").alias("n_in_lane"),
        "n_overlapping",
    )
