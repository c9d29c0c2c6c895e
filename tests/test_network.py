"""Tests for the graph algorithms, using synthetic graphs with known results."""

from itertools import combinations

import pytest

from matchlake.network import crawl, duos, queries, teammates
from matchlake.operators import graphs
from tests.building import (
    make_bronze_df,
    make_input_df,
    make_game,
    make_match_document,
    participant,
    make_response,
)
from tests.comparing import run_sql_definition, rows_of


def make_duos_df(spark, pairs):
    return spark.createDataFrame(pairs, "puuid_a string, puuid_b string, games long")


def test_long_chain_forms_single_premade_group(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}", 5) for i in range(150)]
    result = teammates.premade_groups(
        make_duos_df(spark, [*chain, ("x", "y", 5)])
    ).toPandas()

    assert set(zip(result.group_id, result.group_size)) == {("c000", 151), ("x", 2)}
    assert sorted(result.puuid[result.partners == 1]) == ["c000", "c150", "x", "y"]


@pytest.mark.parametrize("last_links", [0, 20])
def test_connected_components_are_independent_of_level_count(spark, last_links):
    chains_df = (
        spark.range(90)
        .where("id % 30 > 0")
        .selectExpr("id", "id - 1 previous", "1 games")
    )
    edges_df = graphs.to_bidirectional_edges(chains_df, "id", "previous", "games")
    result = graphs.connected_components(edges_df, last_links).toPandas()

    assert sorted(result.node) == list(range(90)) and result.component.nunique() == 3
    assert (result.node // 30 == result.component // 30).all()


def test_shared_account_does_not_merge_communities(any_spark):
    cliques = [[f"{clique}{member}" for member in range(5)] for clique in "abcdef"]
    pairs = [(*pair, 6) for clique in cliques for pair in combinations(clique, 2)]
    pairs += [(player, "shared", 4) for clique in cliques for player in clique]
    result = (
        teammates.teammate_communities(make_duos_df(any_spark, pairs))
        .toPandas()
        .set_index("puuid")
    )

    assert result.inside_share["shared"] < 0.2
    assert result.community_id.drop("shared").to_dict() == {
        player: clique[0] for clique in cliques for player in clique
    }


def test_connected_high_weight_duos_merge_into_one_community(spark):
    # Moving a single player never improves modularity, so duos can only merge as units.
    pairs = [
        (f"{clique}{src}", f"{clique}{dst}", 20 if src // 2 == dst // 2 else 4)
        for clique in "abcdef"
        for src, dst in combinations(range(4), 2)
    ]
    result = teammates.teammate_communities(make_duos_df(spark, pairs)).toPandas()
    assert set(zip(result.community_id, result.community_size)) == {
        (f"{c}0", 4) for c in "abcdef"
    }


def test_communities_merge_across_multiple_levels(spark):
    # Duos form first, then groups of four, which improve modularity only by merging as units.
    games_by_level = {1: 60, 2: 8, 3: 1}
    pairs = [
        (f"{clique}-{src}", f"{clique}-{dst}", games_by_level[(src ^ dst).bit_length()])
        for clique in range(20)
        for src, dst in combinations(range(8), 2)
    ]
    result = teammates.teammate_communities(make_duos_df(spark, pairs)).toPandas()
    assert (result.community_size == 8).all() and result.community_id.str.endswith(
        "-0"
    ).all()


def test_community_modularity_exceeds_threshold(spark, data_dir):
    edges = run_sql_definition("teammate_links", data_dir)
    result = (
        queries.teammate_communities(spark, data_dir)
        .toPandas()
        .set_index("puuid")
        .sort_index()
    )
    src_community = edges.puuid.map(result.community_id)
    dst_community = edges.partner.map(result.community_id)
    internal_weights = edges.games * (src_community == dst_community)
    strength = edges.games.groupby(edges.puuid).sum()

    assert result.index.tolist() == strength.index.tolist()
    expected_shares = internal_weights.groupby(edges.puuid).sum() / strength
    assert result.inside_share.tolist() == pytest.approx(expected_shares.tolist())
    assert result.community_size.equals(
        result.community_id.map(result.community_id.value_counts())
    )
    null_model_share = (
        (edges.games.groupby(src_community).sum() / strength.sum()) ** 2
    ).sum()
    assert internal_weights.sum() / strength.sum() - null_model_share > 0.2


@pytest.mark.parametrize("min_games", [2, 3])
def test_duo_counts_include_oversized_match_without_join_explosion(spark, min_games):
    # Generating every player pair in this match would produce five billion rows.
    oversized_match_df = spark.range(100_000).selectExpr(
        "concat('p', id) AS puuid",
        "'placeholder' AS matchId",
        "420L AS queueId",
        "100L AS teamId",
        "true AS win",
        "TIMESTAMP_NTZ '2024-01-01' AS fetched_at",
    )
    team_rows = [
        make_game(puuid, hour, win=False) for puuid in ["p1", "p2"] for hour in (0, 1)
    ]
    team_rows += [make_game("p3", 5), make_game("p4", 5), make_game("outsider", 5)]
    bronze_df = oversized_match_df.unionByName(
        make_bronze_df(spark, *team_rows).select(oversized_match_df.columns)
    )

    result = rows_of(duos.duo_win_rates(bronze_df, min_games).drop("win_rate"))
    assert result == [
        duo for duo in [("p1", "p2", 3, 1), ("p3", "p4", 2, 2)] if duo[2] >= min_games
    ]


def test_crawl_has_no_depth_limit_and_skips_bots(spark):
    matchlist_responses = [
        make_response([f"M{hop}"], puuid=f"p{hop}") for hop in range(10)
    ]
    matchlist_responses += [
        make_response(["M_bots"], puuid="BOT"),
        make_response([], minute=9, puuid="p0"),
    ]
    players_by_match = {
        f"M{hop}": [f"p{hop + 1}", "p0", "BOT", None] for hop in range(10)
    }
    match_responses = [
        make_response(
            make_match_document(0, *map(participant, puuids)), matchId=match_id
        )
        for match_id, puuids in (players_by_match | {"M_bots": ["hidden"]}).items()
    ]
    result = crawl.snowball_crawl(
        spark.sql("SELECT 'p0' AS puuid"),
        make_input_df(spark, "matchlist_responses", matchlist_responses),
        make_input_df(spark, "match_responses", match_responses),
    )
    assert set(rows_of(result)) == {(f"p{hop}", hop, hop < 10) for hop in range(11)}
