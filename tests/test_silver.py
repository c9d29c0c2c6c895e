"""Tests for cleaning, incremental loads, backfills, and bronze and silver table maintenance."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlake.bronze.fetches import (
    iter_incremental_batches,
    compact,
    filter_fetched_before,
)
from matchlake.gold.form import get_kpi_table
from matchlake.plans.restatement import restate
from matchlake.schemas import SILVER
from matchlake.silver import audit, loading
from matchlake.silver.cleaning import CleaningRules, clean
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from tests.building import make_bronze_df, make_game, hour_to_epoch_ms
from tests.comparing import assert_same_rows, get_physical_plan, rows_of, column_values
from tests.counting import with_read_counter
from tests.stopping import stopping_at
from tests.worked_example import EXAMPLE_GAMES


def test_cleans_example_games(spark):
    games_df = clean(make_bronze_df(spark, *EXAMPLE_GAMES)).orderBy(
        "puuid", "gameCreation"
    )

    assert games_df.schema.toNullable() == SILVER
    assert [row.kda for row in games_df.collect()] == [
        4.0,
        0.12,
        11.0,
        2.33,
        2.0,
        20.0,
        0.67,
        2.0,
    ]
    assert games_df.first().fecha_local == datetime(2023, 12, 31, 21)


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(ranked_queues=(450,), junk_lanes=("TOP",), zone="Asia/Tokyo")
    games_df = clean(make_bronze_df(spark, *EXAMPLE_GAMES), rules)
    assert rows_of(games_df.select("lane", "fecha_local")) == [
        ("MIDDLE", datetime(2024, 1, 1, 16))
    ]


def test_rows_with_bad_counters_are_quarantined_once_with_reason(spark, lake):
    bronze_df = make_bronze_df(
        spark,
        make_game("a", 0, kills=2**31 - 1, win=None),
        make_game("a", 1, kills=None, item6=2**31),
        make_game("a", 2, kills=None, queueId=450),
    )
    loading.rebuild(lake, bronze_df)
    loading.load(lake, bronze_df)

    assert rows_of(lake.silver.read().select("kills", "win")) == [(2**31 - 1, False)]
    quarantined_df = lake.bad_counters.read().select("matchId", "item6", "bad_counters")
    assert rows_of(quarantined_df) == [("M1", 2**31, "kills,item6")]


def test_load_adds_only_games_after_player_high_water_mark(spark, lake):
    late_row = make_game("A", -1)
    steps = [
        (EXAMPLE_GAMES[:4], 4, 4),
        (EXAMPLE_GAMES, 7, 4),
        (EXAMPLE_GAMES, 2, 0),
        ([*EXAMPLE_GAMES, late_row], 2, 0),
    ]
    stored_count = 0
    for rows, pending_count, added_count in steps:
        bronze_df = make_bronze_df(spark, *rows)
        assert (
            loading.filter_pending_rows(bronze_df, lake.silver.read()).count()
            == pending_count
        )
        result = loading.load(lake, bronze_df)
        assert (result.rows_before, result.rows_added) == (stored_count, added_count)
        stored_count += added_count

    assert_same_rows(lake.silver.read(), clean(make_bronze_df(spark, *EXAMPLE_GAMES)))


def test_loading_incremental_batches_matches_loading_full_snapshots(
    spark, odd_dir, tmp_path
):
    bronze_df = Inputs(spark, odd_dir).bronze
    cutoffs = ["2024-02-10", "2024-04-20", None]
    incremental_lake = Lake(spark, tmp_path / "new")
    snapshot_lake = Lake(spark, tmp_path / "all")
    for cutoff, batch_df in zip(cutoffs, iter_incremental_batches(bronze_df, cutoffs)):
        assert loading.load(incremental_lake, batch_df) == loading.load(
            snapshot_lake, filter_fetched_before(bronze_df, cutoff)
        )

    assert_same_rows(incremental_lake.silver.read(), snapshot_lake.silver.read())
    assert_same_rows(
        incremental_lake.bad_counters.read(), snapshot_lake.bad_counters.read()
    )


@pytest.mark.parametrize("table", ["silver", "bad_counters"])
def test_interrupted_load_does_not_lose_or_duplicate_rows(spark, lake, table):
    lake.bronze.append(make_bronze_df(spark, *EXAMPLE_GAMES[:4]))
    loading.load_unprocessed_bronze(lake)
    lake.bronze.append(
        make_bronze_df(spark, *EXAMPLE_GAMES, make_game("C", 0, deaths=None))
    )
    with stopping_at(getattr(lake, table)):
        loading.load_unprocessed_bronze(lake)
    loading.load_unprocessed_bronze(lake)

    assert_same_rows(lake.silver.read(), clean(make_bronze_df(spark, *EXAMPLE_GAMES)))
    assert column_values(lake.bad_counters.read(), "puuid") == ["C"]


def test_incremental_load_skips_processed_bronze_files(spark, lake):
    lake.bronze.append(make_bronze_df(spark, make_game("a", 0)))
    loading.load_unprocessed_bronze(lake)
    for file in Path(lake.bronze.path).rglob("*.parquet"):
        file.write_text("damaged on purpose")
    lake.bronze.append(make_bronze_df(spark, make_game("a", 1)))

    assert loading.load_unprocessed_bronze(lake).rows_stored == 2


def test_load_fails_on_corrupt_silver_files(spark, lake):
    loading.load(lake, make_bronze_df(spark, make_game("a", 0)))
    for file in Path(lake.silver.path).rglob("*.parquet"):
        file.write_text("damaged on purpose")

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loading.load(lake, make_bronze_df(spark, make_game("a", 0)))
    assert lake.silver.state().rows == 1


def test_load_without_new_games_leaves_silver_unchanged(spark, lake):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(lake.silver.path).glob("**/*")
        }

    loading.load(lake, make_bronze_df(spark, make_game("a", 5)))
    mtimes_before = get_file_mtimes()
    result = loading.load(
        lake, make_bronze_df(spark, make_game("a", 4), make_game("a", 6, kills=None))
    )

    assert (result.rows_added, result.rows_stored) == (
        0,
        1,
    ) and get_file_mtimes() == mtimes_before
    assert lake.silver.rows_of(result).isEmpty()


def test_high_water_marks_are_computed_only_for_players_in_batch(any_spark):
    silver_df = clean(
        make_bronze_df(
            any_spark, *(make_game(puuid, 5) for puuid in "abcd"), make_game("e", 1)
        )
    )
    batch_df = make_bronze_df(
        any_spark, make_game("a", 3), make_game("c", 9), make_game("e", 9)
    )
    high_water_marks_df = loading.get_batch_high_water_marks(batch_df, silver_df).rows
    assert rows_of(high_water_marks_df) == [
        ("a", hour_to_epoch_ms(5)),
        ("c", hour_to_epoch_ms(5)),
    ]


def test_rerun_recovers_audit_entry_missed_by_interrupted_load(spark, lake):
    audit_log = lake.table("audit")
    bronze_df = make_bronze_df(spark, make_game("a", 0), make_game("a", 1))
    audit.run_audited_load(lake, make_bronze_df(spark, make_game("a", 0)), audit_log)
    with stopping_at(audit_log):
        audit.run_audited_load(lake, bronze_df, audit_log)
    audit.run_audited_load(lake, bronze_df, audit_log)
    assert rows_of(audit_log.read()) == [(1, "a", 0, 1, 1), (2, "a", 1, 1, 1)]


def test_audited_load_scans_bronze_four_times_and_counts_invalid_rows(
    big_spark, tmp_path
):
    lake = Lake(big_spark, tmp_path)
    initial_rows = [make_game("a", 5), make_game("b", 0, kills=None)]
    audit_log = lake.table("audit")
    audit.run_audited_load(lake, make_bronze_df(big_spark, *initial_rows), audit_log)
    invalid_rows = [
        make_game(None, 1),
        make_game("a", 2, gameCreation=None),
        make_game("c", 3, queueId=None),
    ]
    rows = [*initial_rows, *invalid_rows, *[make_game("a", 6)] * 300]
    bronze_df, read_counter = with_read_counter(make_bronze_df(big_spark, *rows))
    audit.run_audited_load(lake, bronze_df, audit_log)
    audit.run_audited_load(lake, make_bronze_df(big_spark), audit_log)

    expected = [
        (2, None, 0, 1, 0),
        (2, "a", 1, 300, 1),
        (2, "b", 0, 1, 0),
        (2, "c", 0, 1, 0),
    ]
    assert_same_rows(audit_log.read().filter("load_number > 1"), expected)
    assert column_values(lake.bad_counters.read(), "puuid") == ["b"]
    assert read_counter.value == 4 * len(rows)


@pytest.mark.parametrize("stop", [None, "silver", "kpis"])
def test_restatement_keeps_only_latest_fetches_and_leaves_no_stale_kpis(
    spark, lake, stop
):
    initial_rows = [
        make_game("fixed", 5),
        make_game("gone", 5),
        make_game("same", 5),
        make_game("late", 5),
    ]
    later_fetch = {"fetched_at": datetime(2024, 2, 1)}
    updated_rows = [
        make_game("fixed", 5, visionScore=9, **later_fetch),
        make_game("gone", 5, kills=None, **later_fetch),
    ]
    bronze_df = make_bronze_df(
        spark, *initial_rows, *updated_rows, make_game("late", 1)
    )
    kpis = get_kpi_table(lake)
    loading.load(lake, make_bronze_df(spark, *initial_rows))
    assert restate(lake, make_bronze_df(spark, *initial_rows)).isEmpty()
    if stop:
        with stopping_at({"silver": lake.silver, "kpis": kpis.table}[stop]):
            restate(lake, bronze_df)
    affected_players = rows_of(restate(lake, bronze_df))

    assert affected_players == (
        [] if stop == "kpis" else [("fixed", 1, 1), ("gone", 1, 0), ("late", 0, 1)]
    )
    kpis_df = kpis.read().select("puuid", "games", "vision")
    assert rows_of(kpis_df) == [("fixed", 1, 9), ("late", 2, 0), ("same", 1, 0)]
    assert stop == "kpis" or column_values(kpis.changed_since(1), "puuid") == [
        "fixed",
        "late",
    ]


def test_backfill_inserts_late_games_without_updating_existing_rows(spark, lake):
    loading.load(lake, make_bronze_df(spark, make_game("a", 5)))
    late_rows = [make_game("a", 1), make_game("a", 1), make_game("a", 1, visionScore=9)]
    bronze_df = make_bronze_df(spark, *late_rows, make_game("a", 5, visionScore=9))

    assert [loading.backfill(lake, bronze_df).rows_added for _ in range(2)] == [2, 0]
    assert rows_of(lake.silver.read().select("gameCreation", "visionScore")) == [
        (hour_to_epoch_ms(1), 0),
        (hour_to_epoch_ms(1), 9),
        (hour_to_epoch_ms(5), 0),
    ]


def test_backfill_of_empty_silver_scans_bronze_once(any_spark, tmp_path):
    rows = [
        make_game("a", 0),
        make_game("a", 0),
        make_game(None, 1),
        make_game("b", 2, gameCreation=None),
    ]
    lake, (bronze_df, read_counter) = Lake(any_spark, tmp_path), with_read_counter(
        make_bronze_df(any_spark, *rows)
    )
    loading.backfill(lake, bronze_df)

    assert column_values(lake.silver.read(), "puuid") == ["a"]
    assert read_counter.value == len(rows)


def test_read_player_games_pushes_down_filter_on_sorted_files(big_spark, tmp_path):
    lake = Lake(big_spark, tmp_path)
    assert loading.read_player_games(lake.silver, "p07").isEmpty()
    rows = [make_game(f"p{i:02}", hour) for i in range(40) for hour in range(5)]
    loading.load(lake, make_bronze_df(big_spark, *rows))
    result = loading.read_player_games(lake.silver, "p07")

    assert column_values(result, "puuid") == ["p07"] * 5
    assert "EqualTo(puuid,p07)" in get_physical_plan(result)
    puuids_per_file = [
        pq.read_table(file)["puuid"].to_pylist() for file in sorted(result.inputFiles())
    ]
    assert len(puuids_per_file) > 1 and sum(puuids_per_file, []) == [
        row["puuid"] for row in rows
    ]


def test_compaction_keeps_latest_fetch_intact_and_counts_duplicates(spark, lake):
    first_fetch = make_game("a", 0, pingCount=4)
    lake.bronze.append(
        make_bronze_df(spark, first_fetch, first_fetch, make_game("b", 0))
    )
    with stopping_at(lake.bronze):
        compact(lake.bronze)
    assert lake.bronze.read().count() == 3

    compact(lake.bronze)
    lake.bronze.append(
        make_bronze_df(
            spark, make_game("a", 0, kills=1, fetched_at=datetime(2024, 2, 1))
        )
    )
    compact(lake.bronze)
    compacted_df = lake.bronze.read().select("puuid", "kills", "pingCount", "copies")
    assert rows_of(compacted_df) == [("a", 1, None, 3), ("b", 0, None, 1)]
