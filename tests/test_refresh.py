"""Tests for bronze ingestion and the end-to-end refresh, including reruns and interruptions."""

import json

import pytest

from matchlake.bronze.ingest import preview_bronze, ingest
from matchlake.gold.dashboard import find_player
from matchlake.plans.migration import bootstrap_lake
from matchlake.plans.refresh import refresh
from matchlake.sources.inputs import Inputs
from tests.comparing import rows_of, column_values
from tests.stopping import stopping_at
from tests.worked_example import write_weekly_inputs


@pytest.fixture
def inputs(spark, lake, tmp_path):
    inputs = Inputs(spark, write_weekly_inputs(tmp_path / "inputs"))
    bootstrap_lake(
        lake, inputs.files_of("bronze_matches"), inputs.files_of("stored_profiles")
    )
    return inputs


def get_player_counts(report):
    return rows_of(
        report.players.select("puuid", "bronze_added", "silver_added", "games")
    )


def test_second_refresh_appends_only_to_bronze(lake, inputs):
    first_run = refresh(lake, inputs.roster, inputs.logs)
    assert get_player_counts(first_run) == [("ana", 3, 2, 3), ("bo", 1, 1, 1)]
    assert (first_run.ingested.bronze.rows_stored, first_run.silver.rows_stored) == (
        5,
        4,
    )

    second_run = refresh(lake, inputs.roster, inputs.logs)
    assert get_player_counts(second_run) == [("ana", 3, 0, 3), ("bo", 1, 0, 1)]
    assert rows_of(lake.profiles.read()) == [("ana", "Ana", "1"), ("bo", "Bo", "2")]
    assert column_values(lake.invalid_handles.read(), "handle") == ["no separator"]
    assert rows_of(
        lake.unusable_responses.read().select("endpoint", "asked_for", "reason")
    ) == [
        ("account", "Nobody#3", "http"),
        ("match", "M2", "no_answer"),
        ("match", "cut", "bad_json"),
        ("matchlist", "bo", "wrong_shape"),
    ]


@pytest.mark.parametrize("table", ["profiles", "bronze", "silver", "player_report"])
def test_interrupted_refresh_recovers_on_rerun(lake, inputs, table):
    with stopping_at(getattr(lake, table)):
        refresh(lake, inputs.roster, inputs.logs)
    players_df = refresh(lake, inputs.roster, inputs.logs).players

    assert rows_of(players_df.select("puuid", "games", "win_rate")) == [
        ("ana", 3, 100),
        ("bo", 1, 0),
    ]


def test_player_removed_from_roster_can_still_be_looked_up(lake, inputs):
    ingest(lake, inputs.roster, inputs.logs)
    ingest(lake, inputs.roster.filter("handle = 'Bo#2'"), inputs.logs)

    assert column_values(lake.profiles.read(), "puuid") == ["bo"]
    assert find_player(lake.known_players.read(), "Ana#1") == "ana"


def test_preview_returns_row_count_and_sample_row_per_player(lake, inputs):
    ingest(lake, inputs.roster, inputs.logs)
    lake.profiles.append(lake.spark.sql("SELECT 'idle' AS puuid"))
    preview_df = preview_bronze(lake)
    bronze_df = lake.bronze.read()

    assert rows_of(preview_df.select("puuid", "stored_rows")) == [
        ("ana", 4),
        ("bo", 1),
        ("idle", 0),
    ]
    assert (
        preview_df.filter("stored_rows > 0")
        .select(bronze_df.columns)
        .subtract(bronze_df)
        .isEmpty()
    )


def test_bronze_preserves_all_fields_with_schema_evolution(
    spark, lake, inputs, tmp_path
):
    ingest(lake, inputs.roster, inputs.logs)
    assert "styles" not in lake.bronze.read().columns

    nested_fields = {
        "challenges": {"hits": 2.5},
        "styles": [{"style": 1}],
        "missions": {"a": None},
    }
    scalar_fields = {"pentaKills": 1, "role": "SOLO", "load_id": 7, "matchId": "own"}
    new_inputs = Inputs(
        spark, write_weekly_inputs(tmp_path / "later", **nested_fields, **scalar_fields)
    )
    ingest(lake, new_inputs.roster, new_inputs.logs)

    bronze_df = lake.bronze.read()
    stored_row = (
        bronze_df.filter("matchId = 'M2' AND role IS NOT NULL").first().asDict()
    )
    assert {
        name: json.loads(stored_row[name]) for name in nested_fields
    } == nested_fields
    assert stored_row["pentaKills"] == 1 and {7, "own"} <= set(stored_row.values())
    assert bronze_df.filter("pentaKills IS NULL").count() == 6
