"""Seeded random sampling that is reproducible regardless of row order or partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.dates import DAYS_PER_MEAN_YEAR
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import with_row_number
from lapledger.operators.quantiles import count_values
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.sources.tables import Source, read_tables

INTERVAL_PERCENTILES = (2.5, 97.5)


def sample_results_by_year(
    spark: SparkSession, source: Source, seed: int = 42, one_in: int = 10
) -> DataFrame:
    """Sample ``1 / one_in`` of each year's races, rounded up, and return all their results.

    ``weight`` is the number of races that each sampled race represents.
    """
    results, races = read_tables(spark, source, "results", "races")
    races_with_results = races.join(
        results.select("race_id").distinct(), "race_id"
    ).select("race_id", "year", F.xxhash64(F.lit(seed), "race_id").alias("lot"))
    ranked = with_row_number(races_with_results, ["year"], ["lot", "race_id"], "turn")
    sample_size = F.ceil(F.col("count") / one_in)
    sampled_races = (
        join_lookup(ranked, ranked.groupBy("year").count(), ["year"])
        .where(F.col("turn") <= sample_size)
        .withColumn("weight", F.col("count") / sample_size)
    )
    return results.join(sampled_races, "race_id").select(
        "result_id", *ENTRY_KEY, "year", "weight"
    )


def mean_age_bootstrap(
    spark: SparkSession, source: Source, seed: int = 42, n_resamples: int = 1000
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each year's mean driver age.

    The interval helps distinguish trend from noise. Sampling n drivers with replacement is
    equivalent to a multinomial draw over the counts per age in days, so each year's task holds
    one row per birth date regardless of the driver count.
    """
    drivers, results, races = read_tables(spark, source, "drivers", "results", "races")
    entrants = facts.compute_entrant_ages(
        results, races, facts.get_birth_dates(drivers)
    )
    age_counts = count_values(
        entrants.where(F.col("age_days") >= 0), ["year"], "age_days"
    )

    def bootstrap_year(key: tuple, year_counts: pd.DataFrame) -> pd.DataFrame:
        sorted_counts = year_counts.sort_values("age_days")
        age_days, weights = (
            sorted_counts[name].to_numpy("int64") for name in ("age_days", "n")
        )
        n_drivers = weights.sum()
        rng = np.random.default_rng([seed, *key])
        probabilities = weights / n_drivers
        totals = [
            rng.multinomial(n_drivers, probabilities) @ age_days
            for _ in range(n_resamples)
        ]
        stats = np.array(
            [weights @ age_days, *np.percentile(totals, INTERVAL_PERCENTILES)]
        )
        return pd.DataFrame(
            [(*key, n_drivers, *(stats / n_drivers / DAYS_PER_MEAN_YEAR))]
        )

    schema = "year int, n_drivers bigint, avg_age double, low double, high double"
    return age_counts.groupBy("year").applyInPandas(bootstrap_year, schema)
