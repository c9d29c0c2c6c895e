"""Analyses of the teammate graph, whose edges come from ``duo_win_rates``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import graphs
from matchlake.operators.joins import Lookup
from matchlake.sources.workspace import materialize

# Minimum games together for a duo to count as premade (queueing together on purpose).
PREMADE_GAMES = 5


def premade_groups(duos: DataFrame) -> DataFrame:
    """Group the players in ``duos`` by connected component."""
    edges = _build_edges(duos)
    degrees = edges.groupBy("node").agg(F.count("*").alias("partners"))
    members = _label_groups(
        Lookup.of(graphs.connected_components(edges)), "component", "group"
    )
    return members.join(degrees, "node").withColumnRenamed("node", "puuid")


def teammate_influence(duos: DataFrame, steps: int = 10) -> DataFrame:
    """Compute PageRank for the players in ``duos``, weighting edges by games. Scores average 1."""
    return graphs.page_rank(_build_edges(duos), steps).toDF("puuid", "influence")


def teammate_communities(duos: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each player in ``duos`` to a community, identified by its smallest puuid.

    ``inside_share`` is the fraction of the player's edge weight (games with partners) that falls
    within their community. It is low for hubs, such as shared accounts.
    """
    edges = _build_edges(duos)
    labels = Lookup.of(graphs.detect_communities(edges, resolution))
    partner_labels = labels.join_to(edges, ["node"]).selectExpr(
        "other AS node", "label AS partner_label", "weight"
    )
    inside_shares = (
        labels.join_to(partner_labels, ["node"])
        .groupBy("node")
        .agg(
            F.expr(
                "sum(if(label = partner_label, weight, 0)) / sum(weight) AS inside_share"
            )
        )
    )
    members = _label_groups(labels, "label", "community")
    return members.join(inside_shares, "node").withColumnRenamed("node", "puuid")


def _build_edges(duos: DataFrame) -> DataFrame:
    return materialize(
        graphs.to_bidirectional_edges(duos, "puuid_a", "puuid_b", weight="games")
    )


def _label_groups(members: Lookup, group_col: str, prefix: str) -> DataFrame:
    """Replace ``group_col`` with the group's id (its smallest ``node``) and size."""
    groups = members.rows.groupBy(group_col).agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return members.same_size(groups).join_to(members.rows, [group_col]).drop(group_col)
