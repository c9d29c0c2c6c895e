"""Validate the models against single-node reference fits, held-out data and synthetic data."""

import numpy as np
import pandas as pd
import pytest

from matchlake.models import (
    anomalies,
    champions,
    outcomes,
    playstyles,
    queries,
    recommendations,
    takeovers,
)
from matchlake.operators import regression
from matchlake.schemas import STATS
from matchlake.silver.cleaning import clean
from tests.building import make_bronze_df, make_game
from tests.comparing import assert_same_rows, run_sql_definition, rows_of, column_values

TRAIN_CUTOFF = pd.Timestamp(queries.TRAIN_BEFORE)


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_regression(features, labels, penalties):
    """Minimise the log loss plus ``penalties @ weights ** 2`` using damped Newton steps."""
    scales = np.maximum(abs(features).max(axis=0), 1)
    features = features / scales
    penalties = penalties / scales**2
    weights = np.zeros(len(scales))
    for _ in range(200):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + 2 * penalties * weights
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(2 * penalties)
        weights -= np.linalg.lstsq(hessian, gradient)[0] / 2
    return weights / scales


def fit_predict_proba(x_train, y_train, x_test, penalty=0):
    """Fit a logistic regression with an intercept and return probabilities for ``x_test``."""
    x_train, x_test = (
        np.c_[np.ones(len(features)), features] for features in (x_train, x_test)
    )
    penalties = penalty * (np.arange(x_test.shape[1]) > 0)
    return sigmoid(
        x_test @ fit_logistic_regression(x_train, np.asarray(y_train, float), penalties)
    )


def log_loss(probabilities, labels):
    return -np.log(
        np.where(labels, probabilities, 1 - probabilities).clip(1e-16)
    ).mean()


def make_games_df(spark, *rows):
    return clean(make_bronze_df(spark, *rows))


def test_win_model_log_loss_is_close_to_reference(spark, data_dir):
    silver = run_sql_definition("silver_matches", data_dir)
    stats = list(STATS)
    train = silver[silver.fecha_local < TRAIN_CUTOFF]
    test = silver[silver.fecha_local >= TRAIN_CUTOFF]
    result = queries.win_model(spark, data_dir).toPandas()
    probabilities = result.pop("win_probability")

    assert_same_rows(result.values, test[result.columns].values)
    assert probabilities.between(0, 1, inclusive="neither").all()
    reference = fit_predict_proba(train[stats], train.win, result[stats])
    assert log_loss(probabilities, result.win) <= 1.05 * log_loss(reference, result.win)


def test_win_model_requires_both_classes_and_handles_separable_data(spark):
    wins = [make_game("a", hour, kills=5 + hour) for hour in range(5)]
    held_out_game = make_game("a", 5000, kills=900, win=False)

    def predict_probabilities(*rows):
        result = outcomes.win_model(make_games_df(spark, *rows), "2024-05-01")
        return column_values(result, "win_probability")

    assert predict_probabilities(*wins, held_out_game) == [None]
    assert (
        0.99
        < predict_probabilities(*wins, make_game("a", 9, win=False), held_out_game)[0]
        < 1
    )


def test_next_game_model_converges_to_optimum(any_spark, data_dir):
    history = run_sql_definition("kpi_history", data_dir).sort_values(
        ["puuid", "game_number"]
    )
    wins = (history.win_rate * history.game_number / 100).round()
    history["won_next"] = wins.groupby(history.puuid).shift(-1) - wins
    history = history[history.game_number >= 5]
    features = np.c_[history.win_rate / 100, history.recent_wins / 5]
    has_label = history.won_next.notna()

    probabilities = fit_predict_proba(
        features[has_label],
        history.won_next[has_label],
        features[~has_label],
        penalty=1,
    )
    expected = zip(
        history.puuid[~has_label], history.game_number[~has_label], probabilities
    )
    assert_same_rows(queries.next_game_model(any_spark, data_dir), expected)


def test_lapse_model_log_loss_is_close_to_reference(spark, data_dir):
    silver = run_sql_definition("silver_matches", data_dir)

    def build_features_and_labels(cutoff):
        age_days = (cutoff - silver.fecha_local.dt.normalize()).dt.days
        features = (
            age_days[age_days.between(1, 28)].groupby(silver.puuid).agg(["size", "min"])
        )
        return features, ~features.index.isin(silver.puuid[age_days.between(-27, 0)])

    x_test, lapsed = build_features_and_labels(TRAIN_CUTOFF)
    result = (
        queries.lapse_model(spark, data_dir).toPandas().set_index("puuid").sort_index()
    )
    probabilities = result.pop("lapse_probability")

    assert_same_rows(result.itertuples(), x_test.itertuples())
    reference = fit_predict_proba(
        *build_features_and_labels(TRAIN_CUTOFF - pd.Timedelta(days=28)), x_test
    )
    assert log_loss(probabilities, lapsed) <= 1.1 * log_loss(reference, lapsed)


@pytest.mark.parametrize("dense_slots", [regression.DENSE_SLOTS, 4])
def test_champion_strength_converges_to_optimum(
    spark, data_dir, monkeypatch, dense_slots
):
    monkeypatch.setattr(regression, "DENSE_SLOTS", dense_slots)
    picks = run_sql_definition("explode_participants", data_dir).dropna(
        subset=["championName", "win"]
    )
    picks = picks[picks.queueId.isin([420, 440]) & picks.teamId.isin([100, 200])]
    picks = picks[picks.groupby("matchId").teamId.transform("nunique") == 2]
    picks = picks.assign(side=np.where(picks.teamId == 100, 1, -1))
    lineups = picks.pivot_table("side", "matchId", "championName", "sum", fill_value=0)
    labels = (picks.win.astype(bool) & (picks.side == 1)).groupby(picks.matchId).any()
    weights = fit_logistic_regression(
        lineups.to_numpy(), labels.to_numpy(), np.ones(lineups.shape[1])
    )
    result = (
        queries.champion_strength(spark, data_dir)
        .toPandas()
        .sort_values("championName")
    )

    assert dict(zip(result.championName, result.seats)) == dict(
        picks.championName.value_counts()
    )
    assert result.odds_factor.tolist() == pytest.approx(np.exp(weights), rel=1e-5)


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, data_dir):
    silver = run_sql_definition("silver_matches", data_dir)
    deviations = (
        silver[list(STATS)]
        .astype(float)
        .pipe(lambda stats: stats - stats.mean())
        .to_numpy()
    )
    silver["score"] = (
        deviations @ np.linalg.inv(np.cov(deviations.T)) * deviations
    ).sum(axis=1)
    expected = silver.loc[
        silver.score > 30, ["puuid", "gameCreation", "championName", "score"]
    ]

    assert len(expected)
    assert_same_rows(queries.unusual_games(spark, data_dir), expected.values)


def make_random_games_df(spark, **overrides):
    """Build random games with stat overrides. Many partitions add rounding error to the moments."""
    stat_exprs = {
        stat: f"pmod(xxhash64(id, '{stat}'), 20)" for stat in STATS
    } | overrides
    return spark.range(0, 1000, numPartitions=23).selectExpr(
        "'a' AS puuid",
        "id AS gameCreation",
        "string(id % 7) AS championName",
        *(f"int({expr}) AS {stat}" for stat, expr in stat_exprs.items()),
    )


@pytest.mark.parametrize("assists", ["0", "7", "23", "29", "kills + deaths"])
def test_no_anomalies_when_covariance_is_singular(spark, assists):
    assert anomalies.unusual_games(
        make_random_games_df(spark, assists=assists), threshold=0
    ).isEmpty()


def test_constant_damage_has_zero_slope_and_null_r_squared(spark):
    games_df = make_random_games_df(spark, totalDamageDealtToChampions="58 + id % 7")
    expected = [(str(n), 142 + (n < 6), 0.0, 58.0 + n, None) for n in range(7)]
    assert_same_rows(champions.expected_damage(games_df), expected)


def test_playstyle_inertia_is_close_to_reference_kmeans(spark, data_dir):
    players = run_sql_definition("silver_matches", data_dir).groupby("puuid")
    means = players[list(STATS)].mean()[players.size() >= 10]
    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()

    def compute_squared_distances(labels):
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    result = queries.playstyle_clusters(spark, data_dir).toPandas().sort_values("puuid")
    labels = result.playstyle.to_numpy()
    distances = compute_squared_distances(labels)

    assert result.puuid.tolist() == means.index.tolist() and set(labels) == set(
        range(5)
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[range(len(labels)), labels].sum() <= 1.25 * min(
        map(compute_kmeans_inertia, range(40))
    )


@pytest.mark.parametrize("kills", [(0, 0), (0, 0, 9), (0, 4, 4, 9)])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, kills):
    rows = [
        make_game(f"p{n}", hour, kills=kill_count)
        for n, kill_count in enumerate(kills)
        for hour in range(10)
    ]
    result = rows_of(
        playstyles.playstyle_clusters(make_games_df(spark, *rows, make_game("rare", 0)))
    )
    labels = [label for _, _, label in result]

    assert (
        len(set(zip(kills, labels, strict=True))) == len(set(labels)) == len(set(kills))
    )


def test_recommends_three_unplayed_champions_per_player(spark, data_dir):
    train = run_sql_definition("silver_matches", data_dir).dropna(subset="championName")
    train = train[train.fecha_local < TRAIN_CUTOFF]
    result = queries.champion_recommendations(spark, data_dir).toPandas()

    for puuid, played in train.groupby("puuid").championName:
        recommended = result[result.puuid == puuid]
        unplayed = set(train.championName) - set(played)
        assert sorted(recommended.place) == [1, 2, 3][: len(unplayed)]
        assert (
            recommended.championName.is_unique
            and set(recommended.championName) <= unplayed
        )


def test_recommendations_beat_popularity_baseline_on_held_out_games(spark, sample_dir):
    silver = run_sql_definition("silver_matches", sample_dir).dropna(
        subset="championName"
    )
    train = silver[silver.fecha_local < TRAIN_CUTOFF]
    test = silver[silver.fecha_local >= TRAIN_CUTOFF]
    player_counts = train.groupby("championName").puuid.nunique()
    popular = player_counts.sort_values(ascending=False, kind="stable").index

    def count_hits(recommended):
        return recommended.merge(test, on=["puuid", "championName"]).puuid.nunique()

    baseline = train.groupby("puuid").championName.agg(
        lambda played: [*popular.drop(played)[:3]]
    )
    result = queries.champion_recommendations(spark, sample_dir).toPandas()
    assert count_hits(result) >= 1.25 * count_hits(baseline.explode().reset_index())


def test_recommendations_recover_each_players_held_out_champion(spark):
    champion_pools = ["ABCD", "EFGH", "IJKL"]
    players = {f"p{i}": (champion_pools[i % 3], i % 4) for i in range(24)}
    rows = [
        make_game(puuid, hour, championName=champion if hour != held_out else None)
        for puuid, (pool, held_out) in players.items()
        for hour, champion in enumerate(pool)
    ]
    result = recommendations.champion_recommendations(
        make_games_df(spark, *rows), count=1
    )
    assert_same_rows(
        result,
        [(puuid, 1, pool[held_out]) for puuid, (pool, held_out) in players.items()],
    )


def test_recommendations_cover_long_tail_champions(spark):
    # Twenty pools of 60 champions each. The last pool is the least played.
    players = {
        f"{pool}-{n}": (pool, n) for pool in range(20) for n in range(4 - pool // 19)
    }
    rows = [
        make_game(puuid, i, championName=f"c{pool}-{i}")
        for puuid, (pool, held_out) in players.items()
        for i in range(60)
        if i != held_out
    ]
    result = recommendations.champion_recommendations(
        make_games_df(spark, *rows), count=1, rank=24
    )
    assert_same_rows(result, [(puuid, 1, f"c{puuid}") for puuid in players])


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regression, "_MAX_STEPS", 1)
    train_df = spark.sql(
        "SELECT array(0) slots, array(1D) amounts, 9D successes, 10D trials"
    )
    with pytest.raises(ArithmeticError, match="converged"):
        regression.fit_weights(train_df, [0])


def test_takeover_detection_flags_only_abrupt_behaviour_changes(spark):
    rng = np.random.default_rng(0)
    baseline = {"kills": 4, "champions": ["Arn", "Cyr", "Eld"], "hour": 22}
    changes = {f"steady{i}": {} for i in range(30)} | {
        "sold": {"kills": 14, "champions": ["Fyr", "Gol"], "hour": 8},
        "other_hours": {"hour": 8},
        "other_pool": {"champions": ["Fyr"]},
        "other_skill": {"kills": 30},
        "steady_but_a_bit_later": {"hour": 23},
    }

    def simulate_game(puuid, day, kills, champions, hour):
        stats = {"kills": rng.poisson(kills), "deaths": rng.poisson(5)}
        start_hour = 24 * day + hour + rng.normal(0, 2)
        return make_game(puuid, start_hour, championName=rng.choice(champions), **stats)

    rows = [
        simulate_game(puuid, day, **baseline | (change if day >= 42 else {}))
        for puuid, change in changes.items()
        for day in range(70)
    ]
    result = takeovers.suspicious_accounts(
        make_games_df(spark, *rows, make_game("newcomer", 0))
    ).toPandas()

    assert set(result.puuid) == set(changes)
    flagged = result[result.is_suspicious]
    assert set(flagged.puuid) == {"sold", "other_hours", "other_pool", "other_skill"}
    change_points = zip(
        flagged.changed_week.map(str), flagged.games_before, flagged.games_after
    )
    assert set(change_points) == {("2024-02-12", 42, 28)}


def test_pool_shift_has_no_champion_collisions(spark):
    rows = [
        make_game(f"p{i}", 24 * day + 12, championName="Arn" if day < 21 else f"c{i}")
        for i in range(60)
        for day in range(42)
    ]
    result = takeovers.suspicious_accounts(make_games_df(spark, *rows))
    # With a complete switch from one champion to another, chi-squared equals the game count.
    assert column_values(result, "pool_shift") == pytest.approx([84**0.5 - 1] * 60)


def test_watched_accounts_have_high_takeover_rate(spark, sample_dir):
    result = queries.watched_takeovers(spark, sample_dir).toPandas()
    assert result.puuid.is_unique and 0.3 < result.is_suspicious.mean() < 0.6


def test_takeover_scores_are_finite_and_flag_few_accounts(spark, data_dir):
    result = queries.suspicious_accounts(spark, data_dir).toPandas()

    assert result.puuid.is_unique and np.isfinite(result.score).all()
    assert result.is_suspicious.mean() < 0.1
