"""Teammate networks and constructor lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.operators.graphs import (
    symmetrize_edges,
    connected_components,
    find_nearest_origins,
    trace_to_roots,
)
from lapledger.operators.joins import join_lookup
from lapledger.plans import facts
from lapledger.sources.tables import Source, read_table, read_tables

FREQUENT_WINNER_MIN_WINS = 5

_LINEUP_KEY = ["race_id", "constructor_id"]


def teammate_head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each driver in a pair of teammates finished ahead of the other."""
    position = F.col("position")
    rival_position = F.col("rival_position")
    pair_key = F.col("driver_id").alias("driver_id_a"), F.col("rival_driver_id").alias(
        "driver_id_b"
    )
    return (
        facts.build_teammate_pairs(read_table(spark, source, "results"))
        .groupBy(*pair_key)
        .agg(
            F.count("*").alias("n_races"),
            F.count_if(position < rival_position).alias("a_ahead"),
            F.count_if(rival_position < position).alias("b_ahead"),
        )
    )


def teammate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the teammate graph, labelled by their lowest driver id.

    Linking each line-up member to the first member gives the same components as linking all pairs.
    """
    results = read_table(spark, source, "results").filter(all_not_null("driver_id"))
    drivers = results.select(F.col("driver_id").alias("node")).distinct()
    edges = _get_lineup_members(results).select(
        F.col("driver_id").alias("source"), F.col("first_id").alias("target")
    )
    return connected_components(drivers, edges).toDF(
        "driver_id", "group_id", "group_size"
    )


def teammate_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Count the hops in the teammate graph from each driver to the nearest frequent winner.

    Edge lengths are in half hops. Members of a small line-up are connected directly. A larger
    line-up becomes a hub node half a hop from each member, which avoids generating all pairs.
    """
    results = read_table(spark, source, "results").filter(all_not_null("driver_id"))
    n_wins = F.count_distinct(F.when(facts.position() == 1, F.col("race_id")))
    drivers = (
        results.groupBy("driver_id")
        .agg(
            F.when(n_wins >= FREQUENT_WINNER_MIN_WINS, F.col("driver_id")).alias(
                "origin"
            )
        )
        .select(facts.build_graph_node("driver_id").alias("node"), "origin")
    )

    def build_edge(length: int, *target_cols: str) -> Column:
        return F.struct(
            facts.build_graph_node("driver_id").alias("source"),
            facts.build_graph_node(*target_cols).alias("target"),
            F.lit(length).alias("length"),
        )

    # With at most three members, every pair includes the first or the last member.
    direct_edges = F.array(build_edge(2, "first_id"), build_edge(2, "last_id"))
    member_edges = F.when(F.col("n_rows") <= 3, direct_edges).otherwise(
        F.array(build_edge(1, *_LINEUP_KEY))
    )
    edges = (
        _get_lineup_members(results)
        .select(F.inline(member_edges))
        .filter("source <> target")
    )
    return (
        find_nearest_origins(drivers, symmetrize_edges(edges).distinct())
        .filter(F.col("node.detail").isNull())
        .select(
            F.col("node.id").alias("driver_id"),
            (F.col("distance") / 2).cast("int").alias("hops"),
            F.col("origin").alias("winner_id"),
        )
    )


def _get_lineup_members(results: DataFrame) -> DataFrame:
    """Join each entry that has a team to its line-up's ``first_id``, ``last_id`` and ``n_rows``."""
    members = results.filter(all_not_null(*_LINEUP_KEY)).select(
        *_LINEUP_KEY, "driver_id"
    )
    lineups = members.groupBy(_LINEUP_KEY).agg(
        F.min("driver_id").alias("first_id"),
        F.max("driver_id").alias("last_id"),
        F.count("*").alias("n_rows"),
    )
    return join_lookup(members, lineups, _LINEUP_KEY)


def constructor_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each team through renames and takeovers to its root, and total each lineage's wins.

    Origin, depth and wins are null for a team whose predecessor chain reaches a cycle.
    """
    constructors, results = read_tables(spark, source, "constructors", "results")
    parent_edges = constructors.select("constructor_id", "predecessor_id").toDF(
        "node", "parent"
    )
    lineage = trace_to_roots(parent_edges).toDF("constructor_id", "origin_id", "depth")
    wins = results.filter(facts.position() == 1).groupBy("constructor_id").count()
    wins_by_origin = (
        lineage.filter(all_not_null("origin_id"))
        .join(wins, "constructor_id", "left")
        .groupBy("origin_id")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("line_wins"))
    )
    lineage_with_wins = join_lookup(lineage, wins_by_origin, ["origin_id"], "left")
    return lineage_with_wins.withColumn("depth", F.col("depth").cast("int"))
