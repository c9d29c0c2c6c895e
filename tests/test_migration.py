"""Tests for migrating legacy per-handle folders to the shared tables."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.bronze.fetches import compact
from matchlake.plans.migration import (
    FOLDER_COLUMN,
    migrate_histories,
    read_player_folders,
    bootstrap_lake,
)
from matchlake.silver.loading import load_unprocessed_bronze
from tests.building import (
    make_bronze_df,
    make_game,
    participant,
    hour_to_epoch_ms,
    write_inputs,
)
from tests.comparing import rows_of, column_values
from tests.stopping import stopping_at


@pytest.fixture
def folders(tmp_path):
    """Legacy folders with no match ID or fetch time. Handles ab#c and a#bc share the first one."""
    histories = {"abc": [("p1", 0), ("p1", 0), ("p1", 1), ("p2", 1)], "xy": [("p3", 2)]}
    for name, games in histories.items():
        rows = [
            participant(
                puuid,
                gameCreation=hour_to_epoch_ms(hour),
                queueId=420,
                kills=2.0,
                goals={"a": 1},
            )
            for puuid, hour in games
        ]
        folder = tmp_path / "old" / f"registro{name}"
        (folder / "_delta_log").mkdir(parents=True)
        (folder / "_delta_log" / "0.json").write_text("{}")
        pq.write_table(pa.Table.from_pylist(rows), folder / "part.parquet")
        os.utime(folder / "part.parquet", (0, hour_to_epoch_ms(24) / 1000))
    return str(tmp_path / "old" / "registro*")


def test_migrated_histories_merge_with_existing_games_and_survive_compaction(
    spark, lake, folders
):
    lake.bronze.append(make_bronze_df(spark, make_game("p1", 99)))
    load_unprocessed_bronze(lake)

    first_run, second_run = (
        migrate_histories(lake, read_player_folders(lake, folders)) for _ in range(2)
    )
    assert (first_run.bronze.rows_added, first_run.silver.rows_added) == (4, 4)
    assert (second_run.bronze.rows_added, second_run.silver.rows_added) == (0, 0)
    assert rows_of(second_run.players) == [
        ("p1", 1, 1, 3, 3, 3),
        ("p2", 1, 1, 1, 1, 1),
        ("p3", 1, 0, 1, 1, 1),
    ]
    assert column_values(lake.silver.read(), "puuid") == ["p1", "p1", "p1", "p2", "p3"]
    assert compact(lake.bronze).rows_stored == 5
    migrated_df = (
        lake.bronze.read().filter("puuid = 'p3'").select("kills", "goals", "fetched_at")
    )
    assert rows_of(migrated_df) == [(2, '{"a":1}', datetime(2024, 1, 2))]


def test_initial_migration_handles_invalid_rows_without_staging_copy(
    spark, lake, monkeypatch
):
    store_calls = []
    monkeypatch.setattr(
        "matchlake.plans.migration.store", lambda df: store_calls.append(df) or df
    )
    invalid_rows = [
        make_game(None, 1),
        make_game("a", 2, gameCreation=None),
        make_game("b", 3, kills=None),
    ]
    df = make_bronze_df(
        spark, make_game("a", 0), make_game("a", 0), *invalid_rows
    ).selectExpr("*", f"'x' AS {FOLDER_COLUMN}")

    assert migrate_histories(lake, df.filter("puuid = 'nobody'")).players.isEmpty()
    assert rows_of(migrate_histories(lake, df).players) == [
        (None, 1, 1, 1, 0, 0),
        ("a", 1, 1, 3, 2, 1),
        ("b", 1, 1, 1, 1, 0),
    ]
    assert column_values(lake.silver.read(), "puuid") == ["a"]
    assert column_values(lake.bad_counters.read(), "puuid") == ["b"]
    assert not store_calls


@pytest.mark.parametrize("table", ["bronze", "silver"])
def test_interrupted_migration_does_not_lose_or_duplicate_rows(lake, folders, table):
    with stopping_at(getattr(lake, table)):
        migrate_histories(lake, read_player_folders(lake, folders))
    migrate_histories(lake, read_player_folders(lake, folders))
    assert lake.bronze.read().count() == lake.silver.read().count() == 4


def test_bootstrap_rejects_files_without_match_ids(lake, folders):
    with pytest.raises(ValueError, match="matchId"):
        bootstrap_lake(lake, folders)


def test_bootstrap_is_idempotent_and_rejects_different_source_files(lake, tmp_path):
    first_path, other_path = (
        write_inputs(tmp_path / name, bronze_matches=[make_game(name, 0)])
        + "/bronze_matches.parquet"
        for name in ("first", "other")
    )
    assert [bootstrap_lake(lake, first_path).rows_added for _ in range(2)] == [1, 0]
    with pytest.raises(FileExistsError):
        bootstrap_lake(lake, other_path)
    assert column_values(lake.bronze.read(), "puuid") == ["first"]
