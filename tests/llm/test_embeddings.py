"""Tests for embedding linking against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.binary_codes import Quantiser, learn_rotation
from matchlake.llm.embeddings import link_embeddings
from matchlake.llm.queries import embedding_classes
from tests.comparing import assert_same_rows
from tests.llm.texts import reference_connected_components, with_clashing_columns


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_embeddings_df(spark, vectors, labels, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def expected_adjacency(vectors, labels):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.geomspace(1, 0.05, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]

    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ random_rotation).sum()
        > np.abs(points).sum()
    )
    assert np.allclose((points @ rotation > 0).mean(axis=0), 0.5, atol=0.05)


def test_substring_width_and_table_count_grow_with_vector_count():
    sample = normalize_rows(np.random.default_rng(0).standard_normal((600, 64)))
    small, large = (Quantiser.fit(sample, count, 0.93, 0.99) for count in (1000, 10**6))
    assert (small.width, large.width) == (8, 14) and small.tables < large.tables < 40


@pytest.mark.parametrize("size, bias", [(64, 0), (200, 1)], ids=["even", "in_a_cone"])
def test_recall_near_threshold(spark, size, bias):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((1000, size)) + bias)
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.92, 0.94, 1000), rng)]
    )
    labels = np.arange(2000) % 2
    actual = (
        link_embeddings(make_embeddings_df(spark, vectors, labels))
        .toPandas()
        .sort_values("vec_id")
    )
    expected = expected_adjacency(vectors, labels).sum(axis=1)

    assert (actual.n_links <= expected).all()
    assert actual.n_links.sum() >= 0.97 * expected.sum() > 800


def test_dense_cluster_spanning_many_tiles_has_exact_link_counts(big_spark):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.standard_normal((700, 32)))
    cluster = rotate_vectors(np.tile(background[0], (600, 1)), np.full(600, 0.999), rng)
    angles = np.arange(40)[:, None] * 0.02
    arc = np.cos(angles) * background[1] + np.sin(angles) * rotate_vectors(
        background[1:2], np.zeros(1), rng
    )
    vectors = np.vstack(
        [cluster, background, np.tile(cluster[5], (300, 1)), 7 * cluster[:9], arc[::13]]
    )
    labels = (np.arange(len(vectors)) % 50 == 7).astype(int)
    adjacency = expected_adjacency(vectors, labels)
    component_ids = reference_connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )

    assert_same_rows(
        link_embeddings(make_embeddings_df(big_spark, vectors, labels)),
        [
            (k, int(adjacency[k].sum()), component_ids[k], k == component_ids[k])
            for k in range(len(vectors))
        ],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [1, -np.inf]] * 2
    unlinked_rows = [(k, vector, 1) for k, vector in enumerate(invalid_vectors, 10)]
    unlinked_rows += [
        (30, [1, 2], None),
        (31, [1, 2], None),
        (32, [1, 2], 2),
        (33, [1, 2, 0], 1),
    ]
    linked_rows = [
        (1, [1, 2], 1),
        (1, [1, 2], 1),
        (None, [1e200, 2e200], 1),
        (2, [1e-200, 2e-200], 1),
    ]
    ids, vectors, labels = zip(*unlinked_rows, *linked_rows)
    actual = link_embeddings(
        with_clashing_columns(make_embeddings_df(spark, vectors, labels, ids))
    )

    singletons = [(row[0], 0, row[0], True) for row in unlinked_rows]
    assert_same_rows(
        actual, singletons + [(row[0], 3, 1, row[0] == 1) for row in linked_rows]
    )


@pytest.mark.parametrize("vectors", [[], [[3.0]]], ids=["none", "one"])
def test_handles_empty_and_single_row_tables(spark, vectors):
    actual = link_embeddings(make_embeddings_df(spark, vectors, [1] * len(vectors)))
    assert_same_rows(actual, [(0, 0, 0, True)] * len(vectors))


def test_job_link_counts_match_brute_force_on_sample(spark, sample_dir):
    embeddings = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .toPandas()
        .sort_values("vec_id")
    )
    expected = expected_adjacency(
        np.stack(embeddings.embedding).astype(float), embeddings.label.to_numpy()
    )
    actual = embedding_classes(spark, sample_dir).toPandas().sort_values("vec_id")
    assert actual.n_links.tolist() == expected.sum(axis=1).tolist()
