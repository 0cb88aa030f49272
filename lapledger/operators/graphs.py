"""Graph algorithms built on joins and partial aggregates, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.operators.iteration import CHAINED_STEPS, StoredLinks, iterate
from lapledger.operators.joins import join_lookup, with_prefix

# Maximum hops a node is contracted across in one pass. More hops mean fewer passes to materialize.
_MAX_CONTRACTION_HOPS = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge from ``source`` to ``target`` along with its reverse."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the lowest node id) and the component's ``size``.

    ``edges`` has ``source`` and ``target`` and is undirected. Each pass contracts every node into
    the node with the lowest hash within a few hops, and drops the resulting self-loops.
    The graph shrinks by a constant factor, so even a long chain takes logarithmically many passes
    (after Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    while (neighbourhoods := StoredLinks(_build_neighbourhoods(edges))).count:
        with neighbourhoods:
            mapping = scratch.snapshot(
                _compute_contractions(neighbourhoods, seed=len(contractions))
            )
        canonical_edges = neighbourhoods.rows.filter("source < target")
        edges = _relabel_nodes(
            _relabel_nodes(canonical_edges, "source", mapping.rows),
            "target",
            mapping.rows,
        )
        contractions.append(mapping)

    # Later mappings are smaller, so composing them in reverse order reads each only once.
    labelled = nodes.withColumn("label", F.col("node"))
    if contractions:
        composed = contractions.pop().rows
        while contractions:
            composed = _relabel_nodes(contractions.pop().rows, "moved_to", composed)
        labelled = scratch.materialize(_relabel_nodes(labelled, "label", composed))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labelled, components, ["label"]).drop("label")


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, plus a self-loop for each non-isolated node."""
    endpoints = edges.filter("source <> target").select(
        F.array("source", "target").alias("ends")
    )
    sources = endpoints.withColumn("source", F.explode("ends"))
    return sources.select("source", F.explode("ends").alias("target")).distinct()


def _compute_contractions(neighbourhoods: StoredLinks, seed: int) -> DataFrame:
    target_node = F.col("target").alias("node")
    representative = F.min_by("moved_to", F.xxhash64(F.lit(seed), "moved_to")).alias(
        "moved_to"
    )
    mapping = (
        neighbourhoods.rows.withColumn("moved_to", F.col("source"))
        .groupBy(target_node)
        .agg(representative)
    )
    for _ in range(_MAX_CONTRACTION_HOPS - 1):
        mapping = (
            neighbourhoods.with_sources(mapping)
            .groupBy(target_node)
            .agg(representative)
        )
    return mapping


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.select("node", "moved_to").toDF(node_col, "_new"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("_new", node_col)).drop("_new")


def find_nearest_origins(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest ``origin`` and ``distance``; the lowest origin wins ties.

    In ``nodes``, origins are those with a non-null ``origin``. ``edges`` has ``source``,
    ``target`` and a positive ``length``. Both results are null for unreachable nodes. Only
    nodes that improved in the previous iteration propagate their distance.
    """
    node = F.col("node")
    self_loops = nodes.select(
        node.alias("source"), node.alias("target"), F.lit(0).alias("length"), "origin"
    )
    graph = StoredLinks(edges.unionByName(self_loops, allowMissingColumns=True))
    is_self_loop = F.col("length") == 0

    distance = F.col("best.distance") + F.col("length")
    candidate = F.struct(distance.alias("distance"), "best.origin")
    improved = ~F.min(candidate).eqNullSafe(F.min(F.when(is_self_loop, candidate)))
    updates = [F.min(candidate).alias("best"), improved.alias("improved")]
    should_propagate = is_self_loop | F.col("improved")
    target_node = F.col("target").alias("node")

    def relax_edges(state: DataFrame) -> DataFrame:
        return (
            graph.with_sources(state)
            .filter(should_propagate)
            .groupBy(target_node)
            .agg(*updates)
        )

    origins = graph.rows.filter(F.col("origin").isNotNull()).select(
        target_node,
        F.struct(F.lit(0).alias("distance"), "origin").alias("best"),
        F.lit(True).alias("improved"),
    )
    with graph:
        distances = iterate(
            origins, relax_edges, F.col("improved"), CHAINED_STEPS
        ).select("node", "best.*")
    return (
        graph.rows.filter(is_self_loop)
        .select(target_node)
        .join(distances, "node", "left")
    )


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find the ``root`` and ``depth`` of each ``node``.

    A root's parent is null or unknown. Both results are null for a chain that ends in a cycle.
    Pointer jumping doubles the hops covered per pass, so n edges take about log2(n) passes.
    """
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    is_root = F.col("ancestor").isNull()
    initial_state = nodes.join(parent_lookup, "parent", "left").select(
        "node",
        F.coalesce("ancestor", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("rooted"),
    )

    def jump_pointers(state: DataFrame) -> DataFrame:
        ancestors = with_prefix(state, "next_")
        return state.join(ancestors, F.col("ancestor") == F.col("next_node")).select(
            "node",
            F.col("next_ancestor").alias("ancestor"),
            (F.col("depth") + F.col("next_depth")).alias("depth"),
            F.col("next_rooted").alias("rooted"),
            (F.col("next_rooted") & ~F.col("rooted")).alias("just_rooted"),
        )

    final_state = iterate(
        scratch.materialize(initial_state), jump_pointers, F.col("just_rooted")
    )
    return final_state.select(
        "node",
        F.when(F.col("rooted"), F.col("ancestor")).alias("root"),
        F.when(F.col("rooted"), F.col("depth")).alias("depth"),
    )
