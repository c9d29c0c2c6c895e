"""Test reports on small inputs against hand-calculated results."""

from datetime import timedelta

import pytest

from matchlake.catalog import discover_jobs
from tests.building import (
    NEW_YEAR,
    account,
    make_game,
    make_match_document,
    participant,
    make_response,
    write_inputs,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, write_inputs(tmp_path, **tables)
    )


def at(minute):
    return NEW_YEAR + timedelta(minutes=minute)


def test_pool_export_is_sorted_by_player_then_games_descending(run):
    picks = {"b": "XYY", "a": "ZYXYZZ", "c": "YX"}
    games = [
        make_game(p, i, championName=name)
        for p in picks
        for i, name in enumerate(picks[p])
    ]
    actual = run("pool_by_games", bronze_matches=games).collect()
    assert [
        row.puuid + row.championName for row in actual
    ] == "aZ aY aX bY bX cX cY".split()


def test_token_outage_ends_only_on_successful_response(run):
    statuses = [200, 403, 500, 403, None, 403]
    matches = [
        make_response({}, minute, status, matchId="M")
        for minute, status in enumerate(statuses)
    ]
    accounts = [account("a", "a#1", minute=5)]
    actual_df = run(
        "token_outages", match_responses=matches, account_responses=accounts
    )
    assert_same_rows(actual_df, [(at(1), at(3), 2, at(5)), (at(5), at(5), 1, None)])


def test_reverting_to_previous_handle_starts_new_history_interval(run):
    accounts = [
        account("p", handle, minute=i)
        for i, handle in enumerate(["A#1", "A#1", "a#1", "A#1"])
    ]
    assert_same_rows(
        run("handle_history", account_responses=accounts),
        [
            ("p", 1, "A", "1", at(0), at(2), 2),
            ("p", 2, "a", "1", at(2), at(3), 1),
            ("p", 3, "A", "1", at(3), None, 1),
        ],
    )


def test_session_ends_when_gap_exceeds_two_hours(run):
    hours = [0, 2, 3, 4, 5, 6, 8.5]
    games = [
        make_game("p", hour, win=hour < 3, kills=i, deaths=2)
        for i, hour in enumerate(hours)
    ]
    assert_same_rows(
        run("session_fatigue", bronze_matches=games).drop("puuid"),
        [
            (1, 2, 50, 1.5),
            (2, 1, 100, 0.5),
            (3, 1, 0, 1),
            (4, 1, 0, 1.5),
            (5, 2, 0, 2.25),
        ],
    )


def test_ties_share_percentile_but_not_rank(run):
    # Each tuple is (games, wins, kills per game).
    players = {"a": (10, 5, 1), "b": (20, 10, 3), "c": (10, 9, 2), "rare": (9, 9, 9)}
    games = [
        make_game(puuid, hour, win=hour < wins, kills=kills)
        for puuid, (game_count, wins, kills) in players.items()
        for hour in range(game_count)
    ]
    assert_same_rows(
        run("player_percentiles", bronze_matches=games),
        [
            ("a", 3, 0.0, 0.0, 0.0),
            ("b", 2, 0.0, 100.0, 0.0),
            ("c", 1, 100.0, 50.0, 0.0),
        ],
    )


def test_single_match_updates_both_ratings_in_decreasing_steps(run):
    document = make_match_document(
        0, participant("winner"), participant("loser", teamId=200, win=False)
    )
    rating_delta = 0
    for _ in range(10):
        rating_delta += 400 / 11 / (1 + 10 ** (2 * rating_delta / 400))
    assert_same_rows(
        run("player_ratings", match_responses=[make_response(document, matchId="M")]),
        [("winner", 1, 1500 + rating_delta), ("loser", 1, 1500 - rating_delta)],
    )


def test_frequent_item_sets_require_one_percent_support(run):
    builds = [
        {"item0": 20, "item1": 3, "item2": 7},
        {"item3": 3, "item4": 20, "item5": 3, "win": False},
        {"item0": 3},
        *[{"item6": 7}] * 197,
    ]
    games = [make_game("p", hour, **build) for hour, build in enumerate(builds)]
    assert_same_rows(
        run("frequent_item_sets", bronze_matches=games),
        [("3", 1, 3, 200 / 3), ("20", 1, 2, 50.0), ("3,20", 2, 2, 50.0)],
    )
