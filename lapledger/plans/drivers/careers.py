"""Career summaries and point-in-time driver statistics before each race."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.functions.dates import decade, utc_date
from lapledger.functions.parsing import whole_number
from lapledger.operators.ordering import (
    count_preceding,
    last_n_preceding,
    with_running_aggregates,
)
from lapledger.operators.timelines import join_as_of
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY
from lapledger.sources.tables import Source, read_tables

RECENT_FORM_STARTS = 5

_CAREER_ORDER = ["race_date", "race_id"]


def driver_careers(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each driver's career: starts, wins, podiums, date range and longest win streak."""
    drivers, results, races = read_tables(spark, source, "drivers", "results", "races")
    position = F.col("position")
    # Wins in one streak share the same count of preceding non-wins, which serves as the streak id.
    starts = with_running_aggregates(
        facts.get_starts_with_date(results, races),
        ["driver_id"],
        _CAREER_ORDER,
        streak=count_preceding(~facts.is_win(position)),
    )
    streaks = starts.groupBy("driver_id", "streak").agg(
        F.count("*").alias("n_starts"),
        F.count_if(facts.is_win(position)).alias("n_wins"),
        F.count_if(facts.is_podium(position)).alias("n_podiums"),
        F.min("race_date").alias("first_date"),
        F.max("race_date").alias("last_date"),
    )
    count_cols = ["n_starts", "n_wins", "n_podiums"]
    careers = streaks.groupBy("driver_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("n_wins").alias("longest_win_streak"),
    )
    all_drivers = drivers.select("driver_id").join(careers, "driver_id", "left")
    return all_drivers.fillna(0, [*count_cols, "longest_win_streak"])


def driver_form(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each driver's experience, recent mean position and rest days before every race."""
    starts = with_running_aggregates(
        facts.get_starts_with_date(*read_tables(spark, source, "results", "races")),
        ["driver_id"],
        _CAREER_ORDER,
        prior_starts=count_preceding(),
        prior_wins=count_preceding(facts.is_win(F.col("position"))),
        recent=last_n_preceding(RECENT_FORM_STARTS, "position", "race_date"),
    )
    recent_positions = F.array_compact("recent.position")
    position_sum = F.aggregate(
        recent_positions, F.lit(0.0), lambda acc, position: acc + position
    )
    return starts.select(
        *ENTRY_KEY,
        "prior_starts",
        "prior_wins",
        F.try_divide(position_sum, F.size(recent_positions)).alias("form"),
        F.datediff("race_date", F.array_max("recent.race_date")).alias("rest_days"),
    )


def standing_before_race(spark: SparkSession, source: Source) -> DataFrame:
    """Join each entry to the driver's latest standing loaded before race day (UTC)."""
    results, races, standings = read_tables(
        spark, source, "results", "races", "driver_standings"
    )
    race_dates = races.select("race_id", F.col("race_date").alias("day"))
    entries = results.select("result_id", *ENTRY_KEY).join(
        race_dates, "race_id", "left"
    )
    standing = F.struct(
        "loaded_at", "standing_id", "points", whole_number("wins").alias("wins")
    )
    updates = standings.select(
        "driver_id", utc_date("loaded_at").alias("day"), standing.alias("standing")
    )
    return join_as_of(entries, updates, ["driver_id"], "day", "standing").select(
        "result_id",
        *ENTRY_KEY,
        "standing.standing_id",
        "standing.points",
        "standing.wins",
    )


def career_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of career length by debut decade.

    A career that reaches the latest year on record is right-censored: at risk, but never ended.
    """
    results, races = read_tables(spark, source, "results", "races")
    career_spans = (
        results.filter(all_not_null("driver_id"))
        .join(facts.get_race_years(races), "race_id")
        .groupBy("driver_id")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .groupBy("first_year", "last_year")
        .count()
    )
    snapshot = scratch.snapshot(career_spans, latest_year=F.max("last_year"))
    is_censored = F.col("last_year") == snapshot.figures["latest_year"]
    n_censored = F.when(is_censored, F.col("count")).otherwise(0)
    # From here on there is one row per decade and career length, regardless of the driver count.
    career_lengths = snapshot.rows.groupBy(
        decade("first_year").alias("debut_decade"),
        (F.col("last_year") - F.col("first_year") + 1).alias("career_years"),
    ).agg(
        F.sum(F.col("count") - n_censored).alias("n_ended"),
        F.sum(n_censored).alias("n_open"),
    )

    cohort_window = Window.partitionBy("debut_decade")
    longest_first, shortest_first = (
        cohort_window.orderBy(sort_fn("career_years")) for sort_fn in (F.desc, F.asc)
    )
    n_at_risk = (
        F.sum(F.col("n_ended") + F.col("n_open")).over(longest_first).alias("n_at_risk")
    )
    survival = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(shortest_first)
    risk_table = career_lengths.select(
        "debut_decade", "career_years", n_at_risk, "n_ended", "n_open"
    )
    return risk_table.withColumn("survival", survival)
