"""Streaming results match batch results regardless of arrival order, batching and interruptions."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from matchlake.catalog import discover_jobs
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.streaming import games, queries
from tests.building import (
    make_game,
    make_match_document,
    participant,
    make_response,
    hour_to_epoch_ms,
    write_inputs,
)
from tests.comparing import rows_of, column_values
from tests.odd_tables import generate_edge_case_tables
from tests.stopping import stopping_at

# Silver depends on arrival order: each load skips games that arrive after newer ones.
ORDER_INDEPENDENT_JOBS = [
    name
    for name in discover_jobs()
    if "streaming_" in name and name != "streaming_silver"
]


@pytest.fixture(scope="module")
def after_three_triggers(spark, tmp_path_factory):
    """Return the input directory and each stream's result after three batches of shuffled rows."""
    input_dir = tmp_path_factory.mktemp("arriving")
    tables = generate_edge_case_tables()
    write_inputs(input_dir, stored_profiles=tables.pop("stored_profiles"))
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    lakes = {
        name: Lake(spark, tmp_path_factory.mktemp(name))
        for name in ORDER_INDEPENDENT_JOBS
    }

    def run_job(name):
        return name, discover_jobs()[name](spark, str(input_dir), lakes[name])

    for batch in range(3):
        write_inputs(
            input_dir, **{table: rows[batch::3] for table, rows in tables.items()}
        )
        with ThreadPoolExecutor(4) as pool:
            results = dict(pool.map(run_job, ORDER_INDEPENDENT_JOBS))
    return input_dir, results


@pytest.fixture
def arrive(tmp_path):
    return lambda **tables: write_inputs(tmp_path / "inputs", **tables)


def test_silver_writes_one_load_per_trigger_with_per_player_watermarks(
    spark, lake, arrive
):
    arrive(bronze_matches=[make_game("a", 9)])
    input_dir = arrive(
        bronze_matches=[make_game("a", 5), make_game("a", 6, kills=None)]
    )
    queries.streaming_silver(spark, input_dir, lake)
    arrive(bronze_matches=[make_game("a", 7), make_game("a", 10), make_game("new", 0)])
    with stopping_at(lake.silver):
        queries.streaming_silver(spark, input_dir, lake)

    for _ in range(2):
        silver_df = queries.streaming_silver(spark, input_dir, lake)
        assert column_values(silver_df, "gameCreation") == [
            hour_to_epoch_ms(hour) for hour in (0, 5, 9, 10)
        ]
    assert column_values(lake.bad_counters.read(), "matchId") == ["M6"]
    assert len(lake.silver.state().loads) == 2


def test_micro_batch_replay_is_idempotent(spark, lake, arrive):
    queries.streaming_champion_daily(
        spark, arrive(bronze_matches=[make_game("a", 5)]), lake
    )
    input_dir = arrive(bronze_matches=[make_game("a", 5), make_game("b", 5)])
    queries.streaming_champion_daily(spark, input_dir, lake)
    # Delete the last micro-batch's commit file so Spark treats it as incomplete and replays it.
    for commit_file in Path(lake.root).glob("streams/*/checkpoint/commits/*1*"):
        commit_file.unlink()

    assert column_values(
        queries.streaming_champion_daily(spark, input_dir, lake), "games"
    ) == [2]


@pytest.mark.parametrize("table", ["bronze", "unusable_responses"])
def test_failure_between_sink_writes_does_not_lose_or_duplicate_rows(
    spark, lake, arrive, table
):
    def make_responses(match_id):
        document = make_match_document(0, participant("a"), participant("untracked"))
        return [
            make_response(document, matchId=match_id),
            make_response("{", matchId=match_id),
        ]

    input_dir = arrive(
        match_responses=make_responses("M1"), stored_profiles=[{"puuid": "a"}]
    )
    with stopping_at(getattr(lake, table)):
        queries.streaming_bronze_ingest(spark, input_dir, lake)
    arrive(match_responses=make_responses("M2"))

    bronze_df = queries.streaming_bronze_ingest(spark, input_dir, lake)
    assert column_values(bronze_df, "matchId") == ["M1", "M2"]
    assert column_values(lake.unusable_responses.read(), "asked_for") == ["M1", "M2"]


def test_only_changed_players_are_published(spark, lake, arrive):
    stream_df = Inputs(
        spark, arrive(bronze_matches=[make_game("a", 0), make_game("b", 0)]), True
    ).bronze
    last_published_load = (
        games.stream_player_kpis(lake, stream_df).table.state().last_load
    )
    arrive(bronze_matches=[make_game("a", 0), make_game("b", 1)])
    player_kpis = games.stream_player_kpis(lake, stream_df)

    assert rows_of(
        player_kpis.changed_since(last_published_load).select("puuid", "games")
    ) == [("b", 2)]


def test_late_game_merges_two_play_sessions(spark, lake, arrive):
    input_dir = arrive(bronze_matches=[make_game("a", hour) for hour in (0, 4, 20)])
    assert queries.streaming_play_sessions(spark, input_dir, lake).count() == 3
    arrive(bronze_matches=[make_game("a", 2), make_game("a", 19)])

    assert rows_of(queries.streaming_play_sessions(spark, input_dir, lake)) == [
        ("a", hour_to_epoch_ms(0), hour_to_epoch_ms(4), 3),
        ("a", hour_to_epoch_ms(19), hour_to_epoch_ms(20), 2),
    ]


@pytest.mark.parametrize("own_store", [False, True])
def test_stream_leaves_session_config_unchanged(spark, tmp_path, arrive, own_store):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    if own_store:
        session.conf.set(provider_key, session.conf.get(provider_key))
    original_conf = session.conf.getAll
    queries.streaming_fetch_lag(session, arrive(), Lake(session, tmp_path / "lake"))

    assert session.conf.getAll == original_conf and not session.streams.active
