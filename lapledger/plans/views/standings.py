"""The published standings. As in the standard report, wins sort lexicographically: "9" > "10"."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.parsing import lexicographic_sort_key, whole_number
from lapledger.operators.extremes import compute_group_bounds, top_per_group
from lapledger.operators.joins import with_prefix
from lapledger.operators.ordering import with_rank_counts
from lapledger.plans.reports.analyses import DRIVER_NAME_COLUMNS
from lapledger.sources.dataset import read_typed
from lapledger.sources.tables import Source, read_table

_TIE_BREAK_COLUMNS = ["driver_id", "standing_id"]


def standings_with_names(spark: SparkSession, source: Source) -> DataFrame:
    """Join driver names to the standings, dropping rows with no matching driver."""
    return (
        read_table(spark, source, "driver_standings")
        .join(read_typed(spark, source, "drivers"), "driver_id")
        .select(
            "standing_id",
            "race_id",
            *DRIVER_NAME_COLUMNS,
            whole_number("wins").alias("wins"),
        )
    )


def standings_numbered(spark: SparkSession, source: Source) -> DataFrame:
    """Number each race's standings by wins, in both descending and ascending order.

    Both numberings break ties the same way, so a single sort yields both.
    """
    columns = ["standing_id", "race_id", "driver_id", "wins"]
    standings = standings_with_names(spark, source).select(
        *columns, lexicographic_sort_key("wins").alias("text")
    )
    return with_rank_counts(standings, ["race_id"], "text", _TIE_BREAK_COLUMNS).select(
        *columns,
        (F.col("n_higher") + F.col("tie_no")).cast("int").alias("top_no"),
        (F.col("n_lower") + F.col("tie_no")).cast("int").alias("worst_no"),
    )


def top_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race's standings row with the most wins; unparseable wins sort last."""
    order_by = [lexicographic_sort_key("wins").desc_nulls_last(), *_TIE_BREAK_COLUMNS]
    return top_per_group(standings_with_names(spark, source), ["race_id"], order_by)


def worst_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race's standings row with the fewest wins; unparseable wins sort first."""
    order_by = [lexicographic_sort_key("wins").asc_nulls_first(), *_TIE_BREAK_COLUMNS]
    return top_per_group(standings_with_names(spark, source), ["race_id"], order_by)


def top_standings_labelled(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race's top standings row, prefixing non-key columns with ``top_`` for joins."""
    return with_prefix(top_standings(spark, source), "top_", keep=["race_id"])


def wins_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the difference between each race's numeric maximum and minimum win counts."""
    bounds = compute_group_bounds(
        read_typed(spark, source, "driver_standings"), ["race_id"], "wins"
    )
    return bounds.withColumn("wins_range", F.col("max_wins") - F.col("min_wins"))
