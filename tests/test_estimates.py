"""Test approximate queries against exact results computed by brute force."""

import numpy as np
import pandas as pd
import pytest

from matchlake.estimates import intervals, neighbours, queries, sketches
from matchlake.functions.clock import LOCAL_TIMEZONE
from matchlake.operators import bloom
from matchlake.schemas import STATS
from matchlake.silver.cleaning import clean
from matchlake.silver.queries import ranked_games
from tests.building import make_bronze_df, make_game
from tests.comparing import run_sql_definition, rows_of


def test_approx_champion_players_is_within_tolerance(spark, data_dir):
    grouped_puuids = (
        run_sql_definition("table_scan", data_dir)
        .groupby(["championName", "queueId"])
        .puuid
    )
    actual = queries.approx_champion_players(spark, data_dir).toPandas()
    actual = actual.set_index(["championName", "queueId"]).sort_index()

    assert actual.bronze_rows.tolist() == grouped_puuids.size().tolist()
    exact_counts = grouped_puuids.nunique().to_numpy()
    assert (
        abs(actual.players.to_numpy() - exact_counts)
        <= np.maximum(0.05 * exact_counts, 2)
    ).all()


def test_approx_active_players_is_within_tolerance(spark, data_dir):
    bronze = run_sql_definition("table_scan", data_dir)
    start_times = pd.to_datetime(bronze.gameCreation, unit="ms", utc=True)
    days = start_times.dt.tz_convert(LOCAL_TIMEZONE).dt.date
    actual = rows_of(queries.approx_active_players(spark, data_dir))

    assert [day for day, _, _ in actual] == sorted(set(days))
    for day, *estimates in actual:
        for estimate, lookback_days in zip(estimates, [0, 27]):
            exact_count = bronze.puuid[
                days.between(day - pd.Timedelta(days=lookback_days), day)
            ].nunique()
            assert estimate == pytest.approx(exact_count, rel=0.08, abs=3)


def test_daily_sketches_are_compact_and_merge_over_date_range(spark):
    # 60,000 players a day, half of whom also played the day before.
    bronze_df = spark.range(180_000).selectExpr(
        "string(id - 30000 * (id div 60000)) AS puuid",
        "1704110400000 + 86400000 * (id div 60000) AS gameCreation",
    )
    sketches_df = sketches.daily_sketches(bronze_df)

    assert all(len(sketch) < 10_000 for _, sketch in rows_of(sketches_df))
    (player_count,) = sketches.estimate_distinct_players(
        sketches_df, "2024-01-02", "2024-01-03"
    ).first()
    assert player_count == pytest.approx(90_000, rel=0.04)


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    games_by_champion = run_sql_definition("silver_matches", data_dir).groupby(
        "championName"
    )
    actual = rows_of(queries.approx_stat_quantiles(spark, data_dir))

    assert len(actual) == len(games_by_champion) * len(STATS)
    for champion, stat, game_count, *quantiles in actual:
        values = np.sort(games_by_champion.get_group(champion)[stat])
        assert game_count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            ranks = np.flatnonzero(values == value) + 1
            assert abs(ranks - probability * game_count).min() <= 0.01 * game_count + 1


def test_popular_builds_includes_frequent_and_excludes_rare_builds(spark, data_dir):
    builds = run_sql_definition("builds", data_dir)["items"].map(
        lambda items: ",".join(map(str, items))
    )
    counts = builds[builds != ""].value_counts()
    max_error = 0.001 * len(builds)
    actual = dict(rows_of(queries.approx_popular_builds(spark, data_dir)))

    assert (
        set(counts[counts >= 2 * max_error].index)
        <= set(actual)
        <= set(counts[counts >= max_error].index)
    )
    assert all(
        abs(estimate - counts[build]) <= max_error for build, estimate in actual.items()
    )


def test_popular_builds_finds_heavy_hitters_beyond_sketch_capacity(spark):
    first_item_expr = (
        "CASE WHEN id % 500 = 0 THEN 1 WHEN id % 3 = 0 THEN 0 ELSE id + 1 END"
    )
    games_df = spark.range(150_000).selectExpr(
        f"int({first_item_expr}) AS item0",
        *(f"0 AS item{slot}" for slot in range(1, 6)),
    )
    assert rows_of(sketches.popular_builds(games_df)) == [
        ("1", pytest.approx(300, abs=150))
    ]


def test_approx_stored_matches_has_no_false_negatives(spark, data_dir):
    stored_keys = set(
        rows_of(run_sql_definition("table_scan", data_dir)[["puuid", "matchId"]].values)
    )
    listed_keys = set(
        rows_of(
            run_sql_definition("match_id_list", data_dir)[["puuid", "matchId"]].values
        )
    )
    actual = rows_of(queries.approx_stored_matches(spark, data_dir))
    flagged_keys = {
        (puuid, match_id) for puuid, match_id, maybe_stored in actual if maybe_stored
    }

    assert len(actual) == len(listed_keys)
    assert listed_keys & stored_keys <= flagged_keys
    assert len(flagged_keys - stored_keys) <= 0.02 * len(listed_keys - stored_keys) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bloom_df = bloom.build_bloom_filter(spark.range(50_000), ["id"])
    membership_df = bloom.might_contain(bloom_df, spark.range(100_000), ["id"], "seen")

    assert bloom_df.count() < 50_000 / 30
    assert membership_df.where("id < 50000 AND NOT seen").isEmpty()
    assert membership_df.where("id >= 50000 AND seen").count() < 0.01 * 50_000


@pytest.mark.parametrize("stretch", [128, 24])
def test_similar_players_approximates_exact_nearest_neighbours(
    spark, data_dir, stretch
):
    pools = run_sql_definition("champion_pool", data_dir).pivot_table(
        "games", "puuid", "championName"
    )
    pools = pools[pools.sum(axis=1) >= 20].fillna(0)
    unit_vectors = pools.div(np.linalg.norm(pools, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(pools))
    actual = neighbours.similar_players(
        ranked_games(spark, data_dir), stretch=stretch
    ).toPandas()

    expected = [similarities.at[pair] for pair in zip(actual.puuid, actual.neighbour)]
    assert actual.similarity.tolist() == pytest.approx(expected)
    assert actual.similarity.sum() >= 0.9 * np.sort(similarities)[:, -5:].sum()
    for _, group in actual.sort_values("place").groupby("puuid"):
        assert group.place.tolist() == [1, 2, 3, 4, 5]
        assert group.neighbour.is_unique and group.similarity.is_monotonic_decreasing


def test_single_eligible_player_has_no_neighbours(spark):
    games_df = clean(
        make_bronze_df(
            spark, *(make_game("a", hour) for hour in range(20)), make_game("b", 0)
        )
    )
    assert neighbours.similar_players(games_df).isEmpty()


def matches_bootstrap_interval(games, bounds):
    """Return whether both bounds match the bootstrap interval to within a quarter of its width."""
    stats = games[["kills", "deaths", "assists"]].to_numpy("int64")
    kills, deaths, assists = (
        np.random.default_rng(0).choice(stats, (4000, len(stats))).sum(1).T
    )
    low, high = np.quantile(
        (kills + assists) / np.where(deaths, deaths, 1), [0.025, 0.975]
    )
    return bounds == pytest.approx([low, high], abs=(high - low) / 4)


def test_kda_intervals_match_bootstrap(spark, sample_dir):
    games_by_player = run_sql_definition("silver_matches", sample_dir).groupby("puuid")
    kpis = (
        run_sql_definition("player_kpis", sample_dir)
        .set_index("puuid")
        .query("games >= 30")
    )
    actual = rows_of(queries.approx_kda_intervals(spark, sample_dir))

    assert [row[:3] for row in actual] == rows_of(kpis[["games", "kda"]].itertuples())
    within_tolerance = [
        matches_bootstrap_interval(games_by_player.get_group(puuid), bounds)
        for puuid, _, _, *bounds in actual
    ]
    assert np.mean(within_tolerance) >= 0.95


def test_kda_intervals_match_bootstrap_for_edge_cases(spark):
    kills_and_deaths = {
        "constant": [(4, 2)] * 30,
        "never dies": [(i % 9, 0) for i in range(30)],
        "never kills": [(0, i % 9) for i in range(30)],
        "seldom dies": [(i % 9, int(i % 3 == 0)) for i in range(60)],
        "one great game": [(3, 4), (5, 2)] * 20 + [(60, 0)],
        "one broken counter": [(3, 4), (5, 2)] * 20 + [(2**31 - 1, 1)],
        "one disaster": [(3, 4), (5, 2)] * 20 + [(0, 500)],
        "died twice": [(i % 9, int(i < 2)) for i in range(30)],
    }
    rows = [
        make_game(puuid, hour, kills=kills, deaths=deaths)
        for puuid, stats in kills_and_deaths.items()
        for hour, (kills, deaths) in enumerate(stats)
    ]
    games_by_player = pd.DataFrame(rows).groupby("puuid")
    actual = rows_of(intervals.kda_intervals(clean(make_bronze_df(spark, *rows))))

    matching_puuids = {
        row[0]
        for row in actual
        if matches_bootstrap_interval(games_by_player.get_group(row[0]), row[3:])
    }
    assert matching_puuids == set(kills_and_deaths)


def test_kda_intervals_contain_kda_and_are_deterministic(spark, big_spark, odd_dir):
    actual = rows_of(queries.approx_kda_intervals(spark, odd_dir))

    assert actual and all(low <= kda <= high for _, _, kda, low, high in actual)
    assert rows_of(queries.approx_kda_intervals(big_spark, odd_dir)) == actual
