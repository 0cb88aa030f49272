"""Driver age trends and race performance by age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.dates import DAYS_PER_MEAN_YEAR, decade, whole_years
from lapledger.operators.quantiles import build_distribution, quantile, count_values
from lapledger.plans import facts
from lapledger.sources.tables import Source, read_tables

TREND_BASE_YEAR = 2000


def performance_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Compute win rate and median position by decade and driver age on race day."""
    drivers, results, races = read_tables(spark, source, "drivers", "results", "races")
    group_keys = ["decade", "age"]
    starts = (
        facts.get_starts_with_date(results, races)
        .filter(all_not_null("position"))
        .join(facts.get_birth_dates(drivers), "driver_id")
        .filter(F.col("born") <= F.col("race_date"))
        .select(
            decade(F.year("race_date")).alias("decade"),
            whole_years(F.datediff("race_date", "born")).alias("age"),
            "driver_id",
            "position",
        )
    )
    position_stats = (
        build_distribution(
            count_values(starts, group_keys, "position"), group_keys, "position"
        )
        .groupBy(group_keys)
        .agg(
            F.sum("n").alias("n_starts"),
            F.sum(F.when(F.col("position") == 1, F.col("n")).otherwise(0)).alias(
                "n_wins"
            ),
            quantile("position", 0.5).alias("median_position"),
        )
    )
    driver_counts = starts.groupBy(group_keys).agg(
        F.count_distinct("driver_id").alias("n_drivers")
    )
    win_rate = (F.col("n_wins") / F.col("n_starts")).alias("win_rate")
    return position_stats.join(driver_counts, group_keys).select(
        *group_keys, "n_starts", "n_drivers", "n_wins", win_rate, "median_position"
    )


def age_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear regression of driver age on year, overall and per nationality."""
    drivers, results, races = read_tables(spark, source, "drivers", "results", "races")
    birth_dates = facts.get_birth_dates(drivers, "nationality")
    observations = facts.compute_entrant_ages(results, races, birth_dates).filter(
        F.col("age_days") >= 0
    )
    age = F.col("age_days") / DAYS_PER_MEAN_YEAR
    year = F.col("year") - TREND_BASE_YEAR
    has_multiple_years = F.max("year") > F.min("year")
    regression_aggs = [
        F.count("*").alias("n_obs"),
        F.when(has_multiple_years, F.regr_slope(age, year)).alias("slope"),
        F.when(has_multiple_years, F.regr_intercept(age, year)).alias(
            f"age_in_{TREND_BASE_YEAR}"
        ),
    ]
    overall = observations.agg(
        F.lit(None).cast("string").alias("nationality"), *regression_aggs
    )
    by_nationality = observations.groupBy("nationality").agg(*regression_aggs)
    return overall.select(F.lit("all").alias("level"), "*").unionByName(
        by_nationality.select(F.lit("nationality").alias("level"), "*")
    )
