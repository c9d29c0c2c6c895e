"""Check the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from matchlake.catalog import discover_jobs
from matchlake.operators.joins import SkewedSide
from tests.comparing import get_physical_plan


@pytest.fixture
def final_plan(big_spark, odd_dir):
    """Provide a function that runs a job and returns its final physical plan after AQE."""

    def get_executed_plan(name):
        result = discover_jobs()[name](big_spark, odd_dir)
        result.collect()
        return get_physical_plan(result).split("== Initial Plan ==")[0]

    return get_executed_plan


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_cleaning_pushes_down_filter_and_prunes_json_columns(final_plan):
    plan = final_plan("ranked_games")
    (columns,) = get_scanned_columns(plan)

    assert "PushedFilters: [In(queueId, [420,440])" in plan
    assert not {"challenges", "perks", "matchId"} & set(columns)
    assert plan.count("Exchange") == 1


def test_high_water_mark_check_scans_only_two_bronze_columns(final_plan):
    assert get_scanned_columns(final_plan("pending_check")) == [
        ["puuid", "gameCreation"]
    ]


def test_kpis_scan_once_and_apply_window_limit_before_shuffle(final_plan):
    plan = final_plan("player_kpis")

    assert plan.count("FileScan") == 1
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_cube_does_not_shuffle_exploded_rows(final_plan):
    plan_after_explode = final_plan("performance_cube").split("Generate")[0]
    assert not re.search(r"Exchange .*puuid", plan_after_explode)


@pytest.mark.parametrize(
    "name", ["explode_participants", "champion_matchups", "challenge_stats"]
)
def test_json_is_parsed_once_and_in_the_jvm(final_plan, name):
    plan = final_plan(name)

    assert plan.count("from_json") == 1
    assert not re.search("Python|Arrow|Pandas|NestedLoop", plan)


@pytest.mark.parametrize("name", ["sort_by_recency", "kpi_history", "session_fatigue"])
def test_full_history_windows_are_partitioned_by_block(final_plan, name):
    _, last_window_subplan = final_plan(name).split("Window", 1)
    assert "_block" in re.search(r"Exchange .*", last_window_subplan)[0]


def test_participant_filter_shuffles_once_and_does_not_reparse_response_bodies(
    final_plan,
):
    plan = final_plan("participant_filter")
    plan_after_scan = plan.split("FileScan")[0]

    assert plan_after_scan.count("Exchange") == 1
    assert not any("body" in columns for columns in get_scanned_columns(plan))


def test_hot_key_detection_does_not_reparse_participants(final_plan, monkeypatch):
    inspected_dfs = []
    monkeypatch.setattr(
        SkewedSide,
        "_heavy_keys",
        property(lambda self: inspected_dfs.append(self._rows)),
    )
    final_plan("participant_filter")

    assert inspected_dfs and not any(
        "participant" in df.columns for df in inspected_dfs
    )
