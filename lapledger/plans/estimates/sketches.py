"""Approximate aggregates from sketches that are built per task and merged after the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import decade
from lapledger.plans import facts
from lapledger.sources.tables import Source, read_table, read_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

QUANTILE_ACCURACY = 2000
"""Approximate quantiles have a relative rank error of about ``1 / QUANTILE_ACCURACY``."""

DISTINCT_SKETCH_BITS = 14
"""HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%."""

HEAVY_HITTER_ONE_IN = 1000
"""A race is a heavy hitter if it has at least ``1 / HEAVY_HITTER_ONE_IN`` of all pit-stop rows."""


def approx_pit_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of pit-stop duration per circuit, in seconds."""
    pit_stops, races = read_tables(spark, source, "pit_stops", "races")
    percentiles = F.percentile_approx("ms", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        facts.get_timed_stops(pit_stops)
        .select("race_id", "ms")
        .join(races, "race_id")
        .groupBy("circuit_id")
        .agg(F.count("*").alias("n_stops"), percentiles.alias("ms"))
        .select(
            "circuit_id",
            "n_stops",
            *(
                (F.col("ms")[index] / 1000).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_distinct_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct drivers per year, per decade and overall.

    The results are scanned once; the rollup levels are unions of the yearly sketches.
    """
    results, races = read_tables(spark, source, "results", "races")
    level = F.when(F.grouping("decade") == 1, "all").when(
        F.grouping("year") == 1, "decade"
    )
    return (
        results.filter(all_not_null("driver_id"))
        .join(facts.get_race_years(races), "race_id")
        .groupBy("year")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("driver_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .withColumn("decade", decade("year"))
        .rollup("decade", "year")
        .agg(
            level.otherwise("year").alias("level"),
            F.sum("n").alias("n_results"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_drivers"),
        )
        .select(
            "level",
            F.coalesce("year", "decade").alias("period"),
            "n_results",
            "n_drivers",
        )
    )


def approx_busiest_races(spark: SparkSession, source: Source) -> DataFrame:
    """Find the heavy-hitter races that account for a large share of all pit-stop rows.

    Each task shuffles only one partial count per race. A sketch would be no cheaper, so the
    counts are exact.
    """
    pit_stops = read_table(spark, source, "pit_stops").filter(all_not_null("race_id"))
    stop_counts = pit_stops.groupBy("race_id").agg(F.count("*").alias("n_stops"))
    total_stops = stop_counts.select(F.sum("n_stops")).scalar()
    return stop_counts.withColumn("total_stops", total_stops).filter(
        F.col("n_stops") * HEAVY_HITTER_ONE_IN >= F.col("total_stops")
    )
