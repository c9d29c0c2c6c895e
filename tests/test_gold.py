"""Test the worked example's metrics, the report tables, and incremental KPI refreshes."""

import pytest

from matchlake.gold import champions, form, kpis
from matchlake.gold.dashboard import find_player, get_player_dashboard
from matchlake.gold.report import analyse
from matchlake.schemas import KNOWN_PLAYERS, PLAYER_KPIS
from matchlake.silver import loading
from matchlake.silver.cleaning import clean
from tests.building import make_bronze_df, make_input_df, make_game
from tests.comparing import assert_same_rows, rows_of, column_values
from tests.stopping import stopping_at
from tests.worked_example import EXAMPLE_GAMES


@pytest.fixture
def games(spark):
    return clean(make_bronze_df(spark, *EXAMPLE_GAMES))


def make_profiles_df(spark, *profiles):
    rows = [
        dict(zip(["puuid", "gameName", "tagLine"], profile)) for profile in profiles
    ]
    return make_input_df(spark, "stored_profiles", rows)


def test_kpis_match_worked_example(games):
    # A's baseline is the two oldest games; B has too few games to have one.
    overall = (400 / 7, 59 / 24, 242 / 7)
    baseline = (50, 9 / 10, 15)
    metrics = [
        metric
        for value, baseline_value in zip(overall, baseline)
        for metric in (value, value - baseline_value)
    ]
    assert_same_rows(
        kpis.player_kpis(games),
        [("A", 7, *metrics), ("B", 1, 100.0, None, 2.0, None, 5.0, None)],
    )


def test_recent_games_window_is_configurable(games):
    actual = kpis.player_kpis(games, recent_games=6).filter("puuid = 'A'").first()
    assert actual.win_rate_delta == pytest.approx(400 / 7 - 100)


def test_champion_pool_ratio_excludes_assists_and_is_null_without_deaths(games):
    assert_same_rows(
        champions.champion_pool(games),
        [
            ("A", 3, "Arn", 33.3, 0.56, 1),
            ("A", 2, "Vex", 50.0, 0.86, 2),
            ("A", 1, "Bel", 100.0, None, 3),
            ("A", 1, "Lum", 100.0, 0.0, 4),
            ("B", 1, "Arn", 100.0, None, 1),
        ],
    )


def test_player_dashboard(spark, lake):
    lake.profiles.write(
        make_profiles_df(spark, ("A", "Ana", "007"), ("C", "Idle", "1"))
    )
    lake.known_players.upsert(lake.profiles.read().selectExpr("*", "1 AS seen_in"))
    loading.load(lake, make_bronze_df(spark, *EXAMPLE_GAMES))
    report_df = analyse(lake).select("puuid", "has_data", "champions", "top_champion")
    dashboard = get_player_dashboard(lake, " ana # 007")

    assert rows_of(report_df) == [
        ("A", True, 4, "Arn"),
        ("B", True, 1, "Arn"),
        ("C", False, 0, None),
    ]
    assert dashboard.cards.collect() == [
        (1, "Winrate Promedio", "57.14%", "7.14%"),
        (2, "KDA Promedio", "2.46", "1.56"),
        (3, "Vision Score Promedio", "34.57", "19.57"),
    ]
    assert dashboard.champion_pool.columns[:4] == [
        "Partidas Jugadas",
        "Campeón",
        "Winrate (%)",
        "KDA",
    ]
    assert [bar.championName for bar in dashboard.chart.collect()] == [
        "Bel",
        "Lum",
        "Vex",
        "Arn",
    ]
    assert dashboard.games.first().kda == 0.67
    assert get_player_dashboard(lake, "Idle#1").cards.isEmpty()


def test_find_player_prefers_exact_case_then_latest_owner(spark):
    rows = [("1", "Ana", "x", 1), ("2", "Ana", "x", 2), ("3", "ANA", "x", 3)]
    known_players_df = spark.createDataFrame(rows, KNOWN_PLAYERS)

    assert [find_player(known_players_df, handle) for handle in ["Ana#x", "ana#x"]] == [
        "2",
        "3",
    ]
    with pytest.raises(LookupError):
        find_player(known_players_df, "An#ax")
    with pytest.raises(ValueError):
        find_player(known_players_df, "Ana")


def test_players_are_reported_without_data_when_silver_is_missing(spark, lake):
    lake.profiles.write(make_profiles_df(spark, ("A",), ("A",), (None,)))
    assert rows_of(analyse(lake)) == [("A", False, 0, *[None] * 6, 0, None)]


def assert_kpis_are_current(lake):
    stored_kpis_df = form.get_kpi_table(lake).read().select(*PLAYER_KPIS.names)
    assert_same_rows(stored_kpis_df, kpis.player_kpis(lake.silver.read()))


def test_refresh_writes_only_changed_players(spark, lake):
    loading.load(lake, make_bronze_df(spark, *EXAMPLE_GAMES))
    first_load = form.refresh_kpis(lake)
    loading.backfill(
        lake, make_bronze_df(spark, make_game("A", -5), make_game("A", 4.5, kills=30))
    )
    form.refresh_kpis(lake)

    assert column_values(
        form.get_kpi_table(lake).changed_since(first_load.id), "puuid"
    ) == ["A"]
    assert_kpis_are_current(lake)
    assert form.refresh_kpis(lake).rows_added == 0


def test_kpis_catch_up_after_failed_refresh(spark, lake):
    loading.load(lake, make_bronze_df(spark, *EXAMPLE_GAMES))
    form.refresh_kpis(lake)
    loading.load(lake, make_bronze_df(spark, make_game("B", 9)))
    with stopping_at(form.get_kpi_table(lake).table):
        form.refresh_kpis(lake)
    loading.load(lake, make_bronze_df(spark, make_game("C", 9)))
    form.refresh_kpis(lake)

    assert_kpis_are_current(lake)
    refreshed_df = form.get_kpi_table(lake).read().select("puuid", "refreshed_in")
    assert rows_of(refreshed_df) == [("A", 1), ("B", 2), ("C", 3)]


def test_silver_rebuild_triggers_full_kpi_refresh(spark, lake):
    loading.load(lake, make_bronze_df(spark, *EXAMPLE_GAMES))
    form.refresh_kpis(lake)
    loading.rebuild(lake, make_bronze_df(spark, *EXAMPLE_GAMES[:6]))
    form.refresh_kpis(lake)

    assert_kpis_are_current(lake)
