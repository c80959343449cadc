"""Graph algorithms implemented as joins and aggregations over an edge table with ``src`` and ``dst`` columns.

Each iteration is checkpointed to shared scratch storage. This keeps query plans short, limits recomputation after
an executor loss to one step, and lets Spark split joins skewed by high-degree nodes. A checkpoint is freed once no
later step reads it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from bankloom.operators.columns import union_all
from bankloom.sources.folders import IterationCheckpointer, materialize

MAX_EDGES_PER_PART = 20_000
FRONTIERS_PER_MERGE = 8
MIN_LINKS_PER_TASK = 50_000
MAX_LINKS_PER_TASK = 1_000_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(inline(both_directions), *edges.drop("src", "dst").columns)


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels from a ``node, label`` table."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = edges.withColumn(endpoint, col("label")).drop("label")
    return edges


def _compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose ``node, label`` mappings in which the labels of each level are the nodes of the next."""
    labels = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        joined = level.join(labels.toDF("label", "onward"), "label", "left")
        labels = joined.select("node", coalesce("onward", "label").alias("label"))
    return labels


def _label_groups_by_min_node(labels: DataFrame) -> DataFrame:
    """Return ``node, group, size``, identifying each group by its minimum node ID."""
    labels = materialize(labels)
    groups = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("group"), F.count("*").alias("size")
        )
    )
    return labels.join(groups, "label").drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group, size`` for each node with an edge to another; ``group`` is the component's minimum node ID.

    The graph is contracted until no edges remain. In each iteration, every node points to its minimum neighbour
    under a new random ordering and is merged by following two pointers. Star graphs collapse immediately, and a
    chain takes a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    levels = []
    edges = checkpointer.store(
        edges.select("src", "dst").filter(col("src") != col("dst"))
    )
    while not edges.isEmpty():
        ranked = struct(
            xxhash64("dst", lit(len(levels))).alias("rank"), col("dst").alias("id")
        )
        pointers = materialize(
            _symmetrize_edges(edges)
            .groupBy(col("src").alias("node"))
            .agg(F.min(ranked).alias("first"))
        )
        two_hop = pointers.join(
            pointers.toDF("via", "second"), col("first.id") == col("via")
        )
        levels.append(
            two_hop.select("node", least("first", "second")["id"].alias("label"))
        )
        contracted = _relabel(edges, levels[-1]).filter(col("src") != col("dst"))
        undirected = contracted.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges = checkpointer.store(undirected.distinct(), replacing=[edges])
    return _label_groups_by_min_node(
        _compose_labels(levels) if levels else edges.toDF("node", "label")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return ``node, score`` after exactly ``iterations`` rounds of PageRank over distinct edges with a ``weight``.

    Each iteration propagates scores along the edges and then adds a uniform base score to every node, which accounts
    for teleportation and dangling nodes. Only the propagated contributions are checkpointed; the base score is derived
    from their sum, which is observed during the write. Each checkpoint is freed as soon as the next one is written.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "inline(array(struct(src AS node, weight), struct(dst AS node, NULL AS weight)))"
    )
    # Salt the edges of high-degree nodes into buckets, replicating the node's score to each bucket.
    num_buckets = ceil(F.count("weight") / MAX_EDGES_PER_PART).cast("int")
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("sent"), num_buckets.alias("parts")
        )
    )
    links = (
        edges.join(nodes.withColumnRenamed("node", "src"), "src")
        .join(nodes.selectExpr("node AS dst", "parts AS dst_parts"), "dst")
        .select(
            col("src").alias("node"),
            pmod(xxhash64("dst"), greatest("parts", lit(1))).cast("int").alias("part"),
            "dst",
            "dst_parts",
            (damping * col("weight").cast("double") / col("sent")).alias("share"),
        )
        .repartition("node", "part")
        .sortWithinPartitions("node", "part")
        .persist()
    )

    checkpointer = IterationCheckpointer(edges.sparkSession)
    node_count = max(nodes.count(), 1)
    scores = nodes.selectExpr("node", "parts", "0D AS value").limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        replicated = scores.select(
            "node", posexplode(array_repeat("value", "parts")).alias("part", "value")
        )
        contrib_sum = F.sum((coalesce("value", lit(0)) + base_score) * col("share"))
        contribs = (
            links.join(replicated, ["node", "part"], "left")
            .groupBy("dst", "dst_parts")
            .agg(contrib_sum)
        )
        observation = Observation()
        contribs = contribs.toDF("node", "parts", "value").observe(
            observation, F.sum("value").alias("sum")
        )
        scores = checkpointer.store(contribs, replacing=[scores])
        base_score = (1 - (observation.get["sum"] or 0)) / node_count
    links.unpersist()
    return nodes.join(scores, "node", "left").select(
        "node", (coalesce("value", lit(0)) + base_score).alias("score")
    )


def propagate_min_labels(
    start: DataFrame, edges: DataFrame, next_label: Callable[[Column], Column]
) -> DataFrame:
    """Return each node's minimum ``label`` over all paths from the ``node, label`` rows in ``start``.

    ``next_label`` computes the label after traversing an edge from the current label and the edge's columns, or
    returns null if the edge cannot be traversed. Each iteration expands only the nodes whose label just improved,
    until convergence.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    frontier = checkpointer.store(start)
    visited = [frontier]
    while not frontier.isEmpty():
        reached = edges.join(frontier.toDF("src", "label"), "src").select(
            "dst", next_label(col("label"))
        )
        candidates = _min_label_per_node(reached.toDF("node", "label").dropna())
        is_dominated = (col("node") == col("known_node")) & (
            col("known_label") <= col("label")
        )
        frontier = checkpointer.store(
            candidates.join(
                union_all(visited).toDF("known_node", "known_label"),
                is_dominated,
                "left_anti",
            )
        )
        if len(visited) >= FRONTIERS_PER_MERGE:
            visited = [
                checkpointer.store(
                    _min_label_per_node(union_all(visited)), replacing=visited
                )
            ]
        visited.append(frontier)
    return _min_label_per_node(union_all(visited))


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("label").alias("label"))


def find_short_cycles(edges: DataFrame, within: str) -> DataFrame:
    """Return each directed cycle of two to four nodes once, as a ``nodes`` array, per value of the ``within`` column.

    A cycle is assembled at its highest-degree node by joining an outgoing path to an incoming path. Paths only
    pass through lower-degree nodes, so a hub's incoming edges are never cross-joined with its outgoing edges
    (Chiba and Nishizeki, 1985). Edges must be distinct, free of self-loops, and materialized.
    """
    degrees = materialize(_symmetrize_edges(edges).groupBy(within, "src").count())
    for endpoint in ("src", "dst"):
        edges = edges.join(degrees.toDF(within, endpoint, "degree"), [within, endpoint])
        edges = edges.withColumn(
            endpoint, struct("degree", col(endpoint).alias("id"))
        ).drop("degree")
    edges = materialize(edges)

    def build_paths(from_col: str, to_col: str, via: str) -> DataFrame:
        hop1 = (
            edges.select(within, from_col, to_col)
            .toDF(within, "top", "end")
            .filter("end < top")
        )
        hop2 = edges.select(within, from_col, to_col).toDF(within, via, "end")
        return union_all(
            [
                hop1,
                hop1.withColumnRenamed("end", via)
                .join(hop2, [within, via])
                .filter("end < top"),
            ]
        )

    cycles = build_paths("src", "dst", "out").join(
        build_paths("dst", "src", "back"), [within, "top", "end"]
    )
    nodes = array_compact(array("top.id", "out.id", "end.id", "back.id"))
    return cycles.filter("back IS NULL OR back <> out").select(
        within, nodes.alias("nodes")
    )


def detect_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Return ``node, group, size`` for communities with more internal edge ``weight`` than expected by chance.

    Uses the Louvain method (Blondel et al., 2008): nodes move to the neighbouring community with the largest
    modularity gain, and each community is then contracted into one node of the next level. Sweeps and levels
    continue until modularity improves by less than ``min_gain``. Edge direction is ignored.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.store(
        _sum_edge_weights(_symmetrize_edges(edges.select("src", "dst", "weight")))
    )
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    levels: list[DataFrame] = []
    while True:
        nodes = edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("volume")
        )
        moved = nodes = checkpointer.store(nodes.withColumn("label", col("node")))
        links = _partition_and_cache_edges(edges, nodes)
        for sweep in count():
            in_first_half, in_second_half = (
                partial(_is_in_active_half, half, len(levels), sweep)
                for half in range(2)
            )
            volumes = checkpointer.store(_group_volumes(moved))
            # The first half also reads every edge in one direction, to compute the previous sweep's modularity.
            active_links = links.filter(
                in_first_half("node") | (col("node") <= col("dst"))
            )
            half_moved = checkpointer.store(
                _move_nodes(
                    _candidate_moves(active_links, moved, volumes),
                    moved,
                    in_first_half,
                    total_weight,
                )
            )
            modularity = _modularity(half_moved, volumes, total_weight)
            if sweep == 0:
                initial_modularity = best_modularity = modularity
            else:
                gain = modularity - best_modularity
                checkpointer.free(nodes if gain > 0 else moved)
                if gain > 0:
                    nodes, best_modularity = moved, modularity
                if gain < min_gain:
                    break
            volumes = checkpointer.store(
                _group_volumes(half_moved), replacing=[volumes]
            )
            candidates = _candidate_moves(
                links.filter(in_second_half("node")), half_moved, volumes
            )
            second_half = _move_nodes(
                candidates,
                half_moved.filter(in_second_half("node")),
                in_second_half,
                total_weight,
            )
            moved = checkpointer.store(
                half_moved.filter(in_first_half("node")).union(second_half),
                replacing=[half_moved, volumes],
            )
        links.unpersist()
        checkpointer.free(half_moved, volumes)
        levels.append(nodes)
        if best_modularity - initial_modularity < min_gain:
            return _label_groups_by_min_node(_compose_labels(levels))
        edges = checkpointer.store(
            _sum_edge_weights(_relabel(edges, nodes)), replacing=[edges]
        )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _is_in_active_half(half: int, level: int, sweep: int, node: str) -> Column:
    """Return whether ``node`` is in the given random half of this sweep.

    The halves are updated in turn because neighbours that moved simultaneously would only swap communities.
    """
    return pmod(xxhash64(node, lit(level), lit(sweep)), 2) == half


def _partition_and_cache_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Repartition a level's edges by ``dst`` and cache them for all of its sweeps.

    A self-loop is added to every node so that its current community is always a candidate. ``pull`` is the weight
    linking ``node`` to the community of ``dst``. ``tally`` holds the weight of both directions of an edge on one row.
    """
    pull = when(col("src") != col("dst"), col("weight"))
    tally = when(col("src") < col("dst"), 2 * col("weight")).when(
        col("src") == col("dst"), col("weight")
    )
    links = edges.select(
        col("src").alias("node"), "dst", pull.alias("pull"), tally.alias("tally")
    )
    links = union_all([links, nodes.selectExpr("node", "node AS dst", "0 AS pull")])
    num_links = links.count()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_links // MIN_LINKS_PER_TASK + 1, parallelism),
        math.ceil(num_links / MAX_LINKS_PER_TASK),
    )
    links = links.repartition(num_tasks, "dst").persist()
    # Spark only uses the partitioning of a cache once it has been materialized.
    links.count()
    return links


def _group_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("label").agg(F.sum("volume").alias("group_volume"))


def _modularity(moves: DataFrame, volumes: DataFrame, overall: float) -> float:
    """Compute the modularity of the communities before ``moves``, given their ``volumes`` and ``overall`` weight."""
    squares = volumes.select(
        F.pow(col("group_volume") / overall, 2).cast("decimal(20,18)").alias("square")
    )
    weight, expected = (
        union_all([moves.select("inside"), squares])
        .agg(F.sum("inside"), F.sum("square"))
        .first()
    )
    return float(weight or 0) / overall - float(expected or 0)


def _candidate_moves(
    links: DataFrame, nodes: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Join each link to the community of its ``dst`` node, adding ``choice`` and ``group_volume``."""
    communities = nodes.join(volumes, "label").selectExpr(
        "node AS dst", "label AS choice", "group_volume"
    )
    return links.join(communities.hint("shuffle_hash"), "dst").drop("dst")


def _move_nodes(
    candidates: DataFrame,
    nodes: DataFrame,
    can_move: Callable[[str], Column],
    overall: float,
) -> DataFrame:
    """Assign each movable node the label, its own or a neighbour's, with the largest modularity gain.

    ``inside`` is the sum of ``tally`` over the node's links within its previous community.
    """
    is_current = col("choice") == col("label")
    # When two nodes could swap communities, only the one with the larger ID may move.
    is_blocked = (
        (col("label") == col("node"))
        & (col("choice") > col("node"))
        & can_move("choice")
    )
    community_weights = (
        candidates.join(nodes.hint("shuffle_hash"), "node")
        .filter(is_current | (can_move("node") & ~is_blocked))
        .groupBy("node", "volume", "label", "choice", "group_volume")
        .agg(
            F.sum("pull").alias("pull"),
            F.sum(when(is_current, col("tally"))).alias("inside"),
        )
    )
    other_volume = col("group_volume") - when(is_current, col("volume")).otherwise(0)
    gain = col("pull") - other_volume / overall * col("volume")
    best_label = max_by("choice", struct(gain, is_current, "choice"))
    return community_weights.groupBy("node", "volume").agg(
        best_label.alias("label"), F.sum("inside").alias("inside")
    )
