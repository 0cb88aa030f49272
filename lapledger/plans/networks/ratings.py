"""Iterative graph-based driver ratings across series and eras: PageRank, ridge regression, Elo."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.operators.graphs import symmetrize_edges
from lapledger.operators.iteration import CHAINED_STEPS, StoredLinks, solve_linear
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import with_rank_counts
from lapledger.plans import facts
from lapledger.sources.tables import Source, read_table, read_tables

DAMPING = 0.85
PAGERANK_TOLERANCE = 0.001
"""Maximum relative error of a PageRank score."""

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 16
ELO_SCALE = 400
_ELO_HISTORY_TYPE = "array<struct<year: int, n_duels: bigint, rating: double>>"

RIDGE_PENALTY = 5
EFFECT_TOLERANCE = 0.0003
"""Maximum absolute error of a driver or team effect."""

# Near-optimal for drivers and teams with a few dozen starts. Any value below 1 converges.
_EFFECT_MOMENTUM = 0.42

_POSITION_KEY = ["race_id", "position"]


def driver_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute driver PageRank from finishing order, normalized to a mean score of 1.

    Each start links to every start that finished one position ahead. Redistributing the scores of
    dangling nodes uniformly would only scale the solution, so the final normalization covers it.
    """
    results = read_table(spark, source, "results")
    starts = scratch.materialize(
        facts.get_starts_with_position(results).drop("constructor_id")
    )
    positions = starts.groupBy(_POSITION_KEY).agg(
        F.count("*").alias("n"),
        F.min("driver_id").alias("first"),
        F.max("driver_id").alias("last"),
    )
    # A bound on the residuals relative to the constant term also bounds each score's relative
    # error. Normalization can double it, and the hub nodes for ties get their own error budget.
    tolerance = F.lit((1 - DAMPING) * PAGERANK_TOLERANCE / 3).alias("tolerance")
    drivers = starts.select(
        facts.build_graph_node("driver_id").alias("node")
    ).distinct()
    unknowns = drivers.select(
        "node", F.lit(1 - DAMPING).alias("constant"), tolerance
    ).union(
        positions.filter(F.col("n") > 2).select(
            facts.build_graph_node(*_POSITION_KEY), F.lit(0.0), tolerance
        )
    )
    solution = solve_linear(
        unknowns, _build_pagerank_edges(starts, positions), start=1.0
    )
    scores = solution.filter(F.col("node.detail").isNull())
    score = F.col("value") / scores.select(F.avg("value")).scalar()
    return scores.select(F.col("node.id").alias("driver_id"), score.alias("score"))


def _build_pagerank_edges(starts: DataFrame, positions: DataFrame) -> DataFrame:
    """Build edges weighted by the fraction of the source's score that goes to the target.

    If a position has one or two drivers, edges point directly to them. A larger tie becomes a hub
    node that distributes its score evenly, which avoids a cross join between two large ties.
    """
    n = F.col("n")
    driver_node = facts.build_graph_node("driver_id")
    hub_node = facts.build_graph_node(*_POSITION_KEY)
    direct_targets = F.array_distinct(
        F.array(facts.build_graph_node("first"), facts.build_graph_node("last"))
    )
    targets_by_position = positions.select(
        "race_id",
        (F.col("position") + 1).alias("position"),
        F.when(n > 2, F.array(hub_node)).otherwise(direct_targets).alias("targets"),
        F.when(n > 2, n).otherwise(1).alias("n_votes"),
    )
    edges = (
        join_lookup(starts, targets_by_position, _POSITION_KEY)
        .select(
            driver_node.alias("source"), F.explode("targets").alias("target"), "n_votes"
        )
        .groupBy("source", "target")
        .agg(F.sum("n_votes").alias("n_votes"))
    )
    out_degrees = edges.groupBy("source").agg(F.sum("n_votes").alias("n_cast"))
    weighted_edges = join_lookup(edges, out_degrees, ["source"]).select(
        "source",
        "target",
        (DAMPING * F.col("n_votes") / F.col("n_cast")).alias("weight"),
    )
    return weighted_edges.union(
        join_lookup(starts, positions.filter(n > 2), _POSITION_KEY).select(
            hub_node, driver_node, 1 / n
        )
    )


def driver_and_car_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate driver and team effects on race results using ridge regression.

    The response is the fraction of other starters beaten, minus 0.5, modelled as a driver effect
    plus a team effect. ``rating`` is 0.5 plus the effect.
    """
    pairs = scratch.materialize(
        symmetrize_edges(
            _aggregate_driver_team_pairs(read_table(spark, source, "results"))
        )
    )
    entities = pairs.groupBy("target").agg(
        F.sum("n").alias("n_starts"), F.sum("above_half").alias("total")
    )
    # Divide each normal equation by its diagonal. The system is diagonally dominant by a margin
    # of the ridge penalty, so the residuals bound the error of the effects.
    diagonal = F.col("n_starts") + RIDGE_PENALTY
    unknowns = entities.select(
        F.col("target").alias("node"),
        (F.col("total") / diagonal).alias("constant"),
        (EFFECT_TOLERANCE * RIDGE_PENALTY / diagonal).alias("tolerance"),
    )
    edges = join_lookup(pairs, entities, ["target"]).select(
        "source", "target", (-F.col("n") / diagonal).alias("weight")
    )
    effects = solve_linear(unknowns, edges, start=0.0, momentum=_EFFECT_MOMENTUM)
    return effects.join(entities, F.col("node") == F.col("target")).select(
        "node.kind",
        "node.entity_id",
        "n_starts",
        (0.5 + F.col("value")).alias("rating"),
    )


def _aggregate_driver_team_pairs(results: DataFrame) -> DataFrame:
    """Count starts (``n``) and sum the centred response (``above_half``) per driver and team."""

    def build_node(kind: str) -> Column:
        return F.struct(
            F.col(f"{kind}_id").alias("entity_id"), F.lit(kind).alias("kind")
        )

    n_opponents = F.col("n_lower") + F.col("n_tied") + F.col("n_higher") - 1
    centred_response = (F.col("n_higher") - F.col("n_lower")) / (2 * n_opponents)
    return (
        with_rank_counts(
            facts.get_starts_with_position(results),
            ["race_id"],
            "position",
            ["driver_id"],
        )
        .filter(all_not_null("constructor_id") & (n_opponents > 0))
        .groupBy(
            build_node("driver").alias("source"),
            build_node("constructor").alias("target"),
        )
        .agg(F.count("*").alias("n"), F.sum(centred_response).alias("above_half"))
    )


def driver_elo_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly Elo ratings from teammate head-to-heads, which controls for the car.

    Ratings update only at year end. Each driver's state tracks their next unrated year. A pair of
    teammates is scored once both reach that year, and a driver advances once all their pairs are
    scored. The iteration count depends on the longest teammate dependency chain, not on the
    number of calendar years.
    """
    with StoredLinks(
        _build_elo_edges(*read_tables(spark, source, "results", "races"))
    ) as edges:
        state = edges.rows.filter("is_debut").select(
            F.col("source").alias("node"),
            _init_elo_year_state(F.lit(ELO_INITIAL_RATING)).alias("account"),
        )
        step, rating_batches, n_active = _make_elo_step(edges), [], None
        while n_active != 0:
            state = state.withColumn("history", F.array().cast(_ELO_HISTORY_TYPE))
            for _ in range(CHAINED_STEPS):
                state = step(state)
            is_active = all_not_null("node.detail")
            snapshot = scratch.snapshot(state, n=F.count_if(is_active))
            rating_batches.append(snapshot.rows.select("node.id", F.inline("history")))
            state, n_active = snapshot.rows.filter(is_active), snapshot.figures["n"]
    return reduce(DataFrame.union, rating_batches).withColumnRenamed("id", "driver_id")


def _build_elo_edges(results: DataFrame, races: DataFrame) -> DataFrame:
    """Build edges between the driver-year nodes of teammates.

    Each edge holds the head-to-head count ``n`` and the ``score`` of the driver with the lower id.
    Each driver-year also has a self-loop with its ``n_duels`` and ``next_year``, as does the
    null-year sentinel node that marks the end of a career.
    """
    score = (F.signum(F.col("rival_position") - F.col("position")) + 1) / 2
    driver_node, rival_node = (
        facts.build_graph_node(name, "year")
        for name in ("driver_id", "rival_driver_id")
    )
    pairs = scratch.materialize(
        symmetrize_edges(
            facts.build_teammate_pairs(results)
            .join(facts.get_race_years(races), "race_id")
            .groupBy(driver_node.alias("source"), rival_node.alias("target"))
            .agg(F.count("*").alias("n"), F.sum(score).alias("score"))
        )
    )
    career_window = Window.partitionBy("source.id").orderBy("source.detail")
    driver_years = (
        pairs.groupBy("source")
        .agg(F.sum("n").alias("n_duels"))
        .withColumns(
            {
                "next_year": F.lead("source.detail").over(career_window),
                "is_debut": F.row_number().over(career_window) == 1,
            }
        )
    )
    sentinel_nodes = pairs.select(
        facts.build_graph_node("source.id").alias("source")
    ).distinct()
    self_loops = driver_years.unionByName(
        sentinel_nodes, allowMissingColumns=True
    ).withColumn("target", F.col("source"))
    return pairs.unionByName(self_loops, allowMissingColumns=True)


def _init_elo_year_state(rating: Column) -> Column:
    return _build_elo_state(rating, rating, F.lit(0).cast("bigint"), is_new=True)


def _build_elo_state(
    start_rating: Column, rating: Column, n_scored: Column, is_new: bool
) -> Column:
    """Build a driver's state struct with their start-of-year rating and running rating."""
    fields = {
        "start": start_rating,
        "rating": rating,
        "n_scored": n_scored,
        "is_new": F.lit(is_new),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _make_elo_step(edges: StoredLinks) -> Callable[[DataFrame], DataFrame]:
    """Build the Elo step: one join, then per-pair and per-driver sums with map-side aggregation."""
    pair_key = F.array_distinct(F.sort_array(F.array("source", "target"))).alias("pair")
    start_rating = F.col("account.start")
    rating_diff = F.sum(
        F.when(F.col("source") < F.col("target"), start_rating).otherwise(-start_rating)
    )
    rating_gain = ELO_K_FACTOR * (
        F.max("score") - F.max("n") / (1 + F.pow(10, -rating_diff / ELO_SCALE))
    )
    is_newly_ready = (F.count("*") == 2) & F.bool_or("account.is_new")
    self_loop_state = F.when(
        ~all_not_null("n"), F.struct("account", "history", "n_duels", "next_year")
    )
    pair_aggs = [
        rating_gain.alias("gain"),
        F.max("n").alias("n"),
        F.first(self_loop_state).alias("own"),
        (is_newly_ready | F.max("n").isNull()).alias("counts_now"),
    ]

    endpoints = F.posexplode("pair").alias("side", "node")
    previous_state = F.first("own", ignorenulls=True)
    driver_aggs = [
        previous_state.alias("own"),
        F.sum(F.expr("coalesce(own.account.rating, (1 - 2 * side) * gain)")).alias(
            "rating"
        ),
        F.sum(F.coalesce("own.account.n_scored", "n")).alias("n_duels"),
    ]

    rating = F.col("rating")
    is_year_complete = F.col("n_duels") == F.col("own.n_duels")
    history_entry = F.struct(
        F.col("node.detail").cast("int").alias("year"), "n_duels", rating
    )
    pending_state = _build_elo_state(
        F.col("own.account.start"), rating, F.col("n_duels"), is_new=False
    )
    transitions = {
        "node": (facts.build_graph_node("node.id", "own.next_year"), F.col("node")),
        "account": (_init_elo_year_state(rating), pending_state),
        "history": (F.array_append("own.history", history_entry), F.col("own.history")),
    }
    next_state_cols = [
        F.when(is_year_complete, a).otherwise(b).alias(name)
        for name, (a, b) in transitions.items()
    ]

    def step(state: DataFrame) -> DataFrame:
        scored_pairs = (
            edges.with_sources(state)
            .groupBy(pair_key)
            .agg(*pair_aggs)
            .filter("counts_now")
        )
        return (
            scored_pairs.select("*", endpoints)
            .groupBy("node")
            .agg(*driver_aggs)
            .select(next_state_cols)
        )

    return step
