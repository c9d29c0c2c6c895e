"""Algorithms on undirected graphs, implemented as iterative joins and aggregations.

A graph is an edge list ``(node, other)``, with a ``weight`` where needed, that contains every edge
in both directions. Joins are salted or broadcast so that a hub's edges do not all land in one
task, and intermediate state is checkpointed to the shared directory.
"""

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import Lookup, SkewedSide
from matchlake.sources.workspace import materialize, store, store_step

logger = logging.getLogger(__name__)

# Fixed-length loops checkpoint their state at this interval to keep query plans short.
STEPS_PER_CHECKPOINT = 4

# A contracted graph with at most this many edges takes a few megabytes and fits in one task.
MAX_LOCAL_EDGES = 200_000

# Maximum probability that a node's proposed community move is applied in a given step.
_MOVE_PROBABILITY = 0.75

# Smaller modularity changes could be floating-point error caused by summation order.
_ROUNDING_TOLERANCE = 1e-13


def to_bidirectional_edges(
    pairs: DataFrame, src_col: str, dst_col: str, weight: str
) -> DataFrame:
    """Expand a table with one row per pair into edges in both directions."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in [(src_col, dst_col), (dst_col, src_col)]
    ]
    return pairs.select(F.inline(F.array(*directions)), F.col(weight).alias("weight"))


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node.

    At each level, every node maps to the node with the lowest hash among itself and its neighbours,
    and the graph is contracted. It shrinks by a constant factor each time, so even a long chain
    needs only O(log n) levels (Bögeholz, Brand and Todor, 2020). Once at most ``max_local_edges``
    edges remain, a single task finishes the contraction, which avoids many more distributed levels.
    """
    levels: list[Lookup] = []
    edge_count = math.inf
    while edge_count > max_local_edges:
        min_priority = F.min(
            F.least(
                _hash_priority("node", len(levels)),
                _hash_priority("other", len(levels)),
            )
        )
        leaders = Lookup.of(
            edges.groupBy("node").agg(min_priority["node"].alias("leader"))
        )
        levels.append(leaders)
        contracted = _relabel_edges(edges.select("node", "other"), leaders).filter(
            "node != other"
        )
        edges, metrics = store_step(contracted.distinct(), links=F.count("*"))
        edge_count = metrics["links"]
    if edge_count:
        local_components = edges.coalesce(1).mapInArrow(_contract_locally, edges.schema)
        levels.append(Lookup.of(local_components.toDF("node", "leader")))

    components = levels.pop()
    for leaders in reversed(levels):
        final_leaders = components.same_size(
            components.rows.toDF("leader", "final_leader")
        )
        joined = final_leaders.join_to(leaders.rows, ["leader"], "left")
        resolved = joined.select(
            "node", F.coalesce("final_leader", "leader").alias("leader")
        )
        components = leaders.same_size(resolved)
    return components.rows.toDF("node", "component")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using in-memory union-find."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def page_rank(
    edges: DataFrame, steps: int = 10, reset_probability: float = 0.15
) -> DataFrame:
    """Return each node's weighted PageRank ``score`` after ``steps`` iterations, starting from 1."""
    outgoing = SkewedSide(edges, ["node"])
    strength = F.sum("weight").alias("strength")
    score = reset_probability + (1 - reset_probability) * F.expr(
        "sum(score * weight / strength)"
    )
    initial_scores = Lookup.of(
        edges.groupBy("node").agg(strength, F.lit(1.0).alias("score"))
    )
    scores = initial_scores.rows
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        # Edges are symmetric, so a node's strength (weighted degree) equals its incoming weight.
        scores = (
            outgoing.join(initial_scores.same_size(scores))
            .groupBy(F.col("other").alias("node"))
            .agg(strength, score.alias("score"))
        )
    return scores.select("node", "score")


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` a community ``label`` using the Louvain method.

    Nodes start in singleton communities and move to the neighbouring community with the largest
    modularity gain: the edge weight in excess of that expected from their weighted degrees. Each
    further level does the same with whole communities (Blondel et al., 2008). Steps and levels
    repeat until modularity stops improving. A hub's edges match their expected weight, so it does
    not merge communities. A higher ``resolution`` gives smaller communities.
    """
    labels, has_improved = _run_louvain_level(edges, resolution)
    if not has_improved:
        return labels
    members = Lookup.of(labels)
    community_edges = (
        _relabel_edges(edges, members).groupBy("node", "other").sum("weight")
    )
    merged = detect_communities(
        store(community_edges.toDF("node", "other", "weight")), resolution
    )
    joined = members.same_size(merged.toDF("label", "merged")).join_to(
        members.rows, ["label"]
    )
    return joined.selectExpr("node", "merged AS label")


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.concat_batches(list(batches))
    endpoints = pa.concat_arrays(edges.columns).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy().astype(int).reshape(2, -1)
    yield pa.record_batch(
        [nodes, nodes.take(local_connected_components(len(nodes), *indices))],
        edges.schema,
    )


def _relabel_edges(edges: DataFrame, labels: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their value in the second column of ``labels``."""
    for endpoint in ("node", "other"):
        joined = labels.same_size(labels.rows.toDF(endpoint, "name")).join_to(
            edges, [endpoint]
        )
        edges = joined.withColumn(endpoint, F.col("name")).drop("name")
    return edges


def _run_louvain_level(edges: DataFrame, resolution: float) -> tuple[DataFrame, bool]:
    """Return one level's labels and whether modularity improved. Self-loops only add strength."""
    strength = F.sum("weight")
    initial_state = Lookup.of(
        edges.groupBy("node").agg(
            strength.alias("strength"),
            F.col("node").alias("label"),
            strength.alias("label_strength"),
        ),
        strength=F.sum("strength"),
    )
    total_strength = initial_state.measures["strength"] or 1

    # Add zero-weight self-loops so that each node's current community is always a candidate.
    self_loops = initial_state.rows.selectExpr("node", "node AS other", "0L AS weight")
    dst_strengths = initial_state.same_size(
        initial_state.rows.selectExpr("node AS other", "strength AS own_strength")
    )
    edges_with_loops = edges.filter("node != other").unionByName(self_loops)
    outgoing = SkewedSide(
        materialize(dst_strengths.join_to(edges_with_loops, ["other"])), ["node"]
    )

    def evaluate_labels(nodes: DataFrame) -> tuple[DataFrame, float, int]:
        """Return per-node proposals, modularity up to a constant, and the pending move count."""
        proposals, metrics = store_step(
            _propose_moves(
                outgoing.join(initial_state.same_size(nodes)),
                resolution / total_strength,
                _ROUNDING_TOLERANCE * total_strength,
            ),
            gain=F.zeroifnull(F.sum("gain")),
            restless=F.expr("count_if(wish != label)"),
        )
        return proposals, metrics["gain"] / total_strength, metrics["restless"]

    # Simultaneous moves by neighbours can cancel out, so apply only a sample. If modularity does
    # not improve, discard the step and retry with a lower probability. A single move always helps.
    best, modularity, pending_moves = evaluate_labels(initial_state.rows)
    move_probability = _MOVE_PROBABILITY
    has_improved = False
    step_counter = itertools.count()
    while pending_moves:
        random_draw = (
            F.shiftrightunsigned(F.xxhash64("node", F.lit(str(next(step_counter)))), 11)
            / 2.0**53
        )
        label = F.when(random_draw < move_probability, F.col("wish")).otherwise(
            F.col("label")
        )
        nodes = best.select("node", "strength", label.alias("label"))
        label_strengths = nodes.groupBy("label").agg(
            F.sum("strength").alias("label_strength")
        )
        trial = evaluate_labels(
            initial_state.same_size(label_strengths).join_to(nodes, ["label"])
        )
        modularity_gain = trial[1] - modularity
        logger.info(
            "%d of %d nodes would move; modularity %+.6f",
            pending_moves,
            initial_state.count,
            modularity_gain,
        )
        if modularity_gain > _ROUNDING_TOLERANCE:
            (best, modularity, pending_moves), has_improved = trial, True
            move_probability = min(2 * move_probability, _MOVE_PROBABILITY)
        else:
            move_probability = max(move_probability / 2, 0.5 / pending_moves)
    return best.select("node", "label"), has_improved


def _hash_priority(endpoint: str, level: int) -> Column:
    """Return a ``(hash, node)`` sort key for an edge endpoint, with the hash salted by ``level``."""
    return F.struct(
        F.xxhash64(endpoint, F.lit(str(level))).alias("luck"),
        F.col(endpoint).alias("node"),
    )


def _propose_moves(
    messages: DataFrame, null_model_scale: float, min_gain: float
) -> DataFrame:
    """Return each node's ``gain`` in its current community and its proposed label (``wish``).

    Each row of ``messages`` is an edge that carries the community of ``node`` to ``other``.
    """
    candidates = messages.groupBy(
        "other", "own_strength", "label", "label_strength"
    ).agg(
        F.sum("weight").alias("weight"),
        F.expr("bool_or(node = other) AS is_own"),
        F.expr("bool_or(strength = label_strength) AS is_single"),
    )
    strength_without_node = F.expr("label_strength - if(is_own, own_strength, 0)")
    gain = (
        F.col("weight")
        - null_model_scale * F.col("own_strength") * strength_without_node
    )
    candidate = F.struct(gain.alias("gain"), "is_own", "label", "is_single")
    best_and_current = candidates.groupBy("other", "own_strength").agg(
        F.max(candidate).alias("best"), F.max_by(candidate, "is_own").alias("own")
    )
    # Between two singletons, only allow the move to the larger label, or they would just swap.
    is_blocked = F.expr("own.is_single AND best.is_single AND best.label < own.label")
    is_better = F.col("best.gain") - F.col("own.gain") > min_gain
    proposed_label = F.when(is_better & ~is_blocked, F.col("best.label")).otherwise(
        F.col("own.label")
    )
    return best_and_current.select(
        "other", "own_strength", "own.label", "own.gain", proposed_label
    ).toDF("node", "strength", "label", "gain", "wish")
