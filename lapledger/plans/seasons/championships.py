"""Championship standings for drivers and teams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.parsing import whole_number
from lapledger.operators.extremes import top_n_per_group, top_per_group
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import with_rank_counts
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, SEASON_KEY
from lapledger.sources.tables import Source, read_tables

# Round point totals so that floating-point summation order cannot break a tie.
_POINT_DECIMALS = 9


def season_champions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's champion and runner-up from its latest published standings."""
    standings, races = read_tables(spark, source, "driver_standings", "races")
    standings = standings.filter(all_not_null(*ENTRY_KEY))
    published_rounds = facts.get_season_rounds(races).join(
        standings.select("race_id").distinct(), "race_id"
    )
    final_rounds = top_per_group(
        published_rounds, SEASON_KEY, [F.desc("round_no"), F.desc("race_id")]
    )
    final_standings = top_per_group(
        join_lookup(standings, final_rounds, ["race_id"]),
        ENTRY_KEY,
        [F.desc("loaded_at"), F.desc("standing_id")],
    ).withColumns({"points": facts.points_or_zero(), "wins": whole_number("wins")})
    rank_order = [F.desc("points"), F.desc_nulls_last("wins"), F.asc("driver_id")]

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    return (
        top_n_per_group(final_standings, SEASON_KEY, rank_order, 2, "place")
        .groupBy(*SEASON_KEY, "race_id")
        .agg(
            value_at_rank(1, "driver_id").alias("champion_id"),
            value_at_rank(1, "points").alias("points"),
            value_at_rank(1, "wins").alias("wins"),
            value_at_rank(2, "driver_id").alias("runner_up_id"),
            (value_at_rank(1, "points") - value_at_rank(2, "points")).alias("margin"),
        )
    )


def constructor_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the constructor standings after each ``round_no`` from the race results.

    A team stays listed from its first entry to the end of the season. Ties on points share a rank.
    """
    results, races = read_tables(spark, source, "results", "races")
    team_key = [*SEASON_KEY, "constructor_id"]
    round_key = [*SEASON_KEY, "round_no"]
    entries = results.filter(all_not_null("constructor_id")).join(
        facts.get_season_rounds(races), "race_id"
    )
    season_window = Window.partitionBy(team_key).orderBy("round_no")
    running_totals = (
        entries.groupBy(*team_key, "round_no")
        .agg(
            F.sum(facts.points_or_zero()).alias("points"),
            F.count_if(facts.is_win(facts.position())).alias("wins"),
        )
        .select(
            *team_key,
            F.col("round_no").alias("held_from"),
            F.lead("round_no").over(season_window).alias("held_until"),
            F.round(F.sum("points").over(season_window), _POINT_DECIMALS).alias(
                "points"
            ),
            F.sum("wins").over(season_window).alias("wins"),
        )
    )
    round_no = F.col("round_no")
    valid_until = F.col("held_until")
    standings = (
        running_totals.join(entries.select(round_key).distinct(), SEASON_KEY)
        .filter(
            (round_no >= F.col("held_from"))
            & (valid_until.isNull() | (round_no < valid_until))
        )
        .select(*round_key, "constructor_id", "points", "wins")
    )
    rank = (F.col("n_higher") + 1).cast("int").alias("place")
    return with_rank_counts(standings, round_key, "points", ["constructor_id"]).select(
        *standings.columns, rank
    )
