"""Season length, travel distance and car reliability metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions import is_finite, all_not_null
from lapledger.functions.dates import is_calendar_year
from lapledger.functions.geo import great_circle_km
from lapledger.plans import facts
from lapledger.plans.facts import SEASON_KEY
from lapledger.sources.tables import Source, read_tables

STATUS_CATEGORIES = ("finished", "mechanical", "accident", "excluded", "withdrawn")


def season_length_and_travel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each season's race count, travel distance in kilometres and mean driver age.

    Used to test whether longer seasons with more travel correlate with younger drivers.
    """
    races, circuits, results, drivers = read_tables(
        spark, source, "races", "circuits", "results", "drivers"
    )
    calendar = races.filter(all_not_null("series_id") & is_calendar_year("year"))
    coords = circuits.filter(is_finite("lat") & is_finite("lng")).select(
        "circuit_id", "lat", "lng"
    )
    on_route = F.col("on_route")
    route_window = Window.partitionBy(*SEASON_KEY, on_route).orderBy(
        "race_date", "race_id"
    )
    leg_km = great_circle_km(
        F.lag("lat").over(route_window),
        F.lag("lng").over(route_window),
        F.col("lat"),
        F.col("lng"),
    )
    travel = (
        calendar.join(coords, "circuit_id", "left")
        .withColumn("on_route", all_not_null("race_date", "lat"))
        .select(*SEASON_KEY, F.when(on_route, leg_km).alias("leg_km"))
        .groupBy(SEASON_KEY)
        .agg(F.count("*").alias("n_races"), F.sum("leg_km").alias("travel_km"))
    )
    ages = (
        facts.compute_entrant_ages(
            results, calendar, facts.get_birth_dates(drivers), SEASON_KEY
        )
        .groupBy(SEASON_KEY)
        .agg(F.count("*").alias("n_drivers"), facts.mean_age().alias("avg_age"))
    )
    return travel.join(ages, SEASON_KEY, "left").fillna(0, ["travel_km", "n_drivers"])


def retirement_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Count results per year by finish status category and compute the finish rate."""
    results, races, statuses = read_tables(
        spark, source, "results", "races", "finish_statuses"
    )
    n_results = F.sum("count")
    category_counts = {
        category: F.sum(
            F.when(F.col("category") == category, F.col("count")).otherwise(0)
        )
        for category in STATUS_CATEGORIES
    }
    return (
        results.join(races, "race_id")
        .groupBy("year", "status_id")
        .count()
        .join(statuses, "status_id", "left")
        .groupBy("year")
        .agg(
            n_results.alias("n_results"),
            *(
                count.alias(f"n_{category}")
                for category, count in category_counts.items()
            ),
            (n_results - sum(category_counts.values())).alias("n_other"),
            (category_counts["finished"] / n_results).alias("finish_rate"),
        )
    )
