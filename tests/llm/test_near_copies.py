"""Near-duplicate clusters match those from brute-force alignment of all pairs."""

import random
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import near_copies
from matchlake.llm.alignment import alignment_similarity
from matchlake.llm.near_copies import NearCopies
from matchlake.llm.order_minhash import OrderMinHash
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    make_corpus_df,
    collect_sorted_dicts,
    replace_words,
    reference_connected_components,
    make_text,
    with_clashing_columns,
)

SEQUENCES = st.lists(st.integers(0, 4), min_size=1, max_size=80).map(np.array)


def reference_similarity(a, b):
    row = np.zeros(len(b) + 1, int)
    for item in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == item)))
    return row[-1] / (len(a) + len(b) - row[-1])


@cache
def kmers_of(text):
    words = text.lower().split()
    return [hash(tuple(words[k : k + 5])) for k in range(max(len(words) - 4, 1))]


def is_near_duplicate(left, right):
    a, b = kmers_of(left), kmers_of(right)
    return (
        bool(set(a) & set(b)) and reference_similarity(np.array(a), np.array(b)) >= 0.8
    )


def class_ids(spark, texts):
    classes = NearCopies.of(make_corpus_df(spark, texts)).classes
    return [row["class_id"] for row in collect_sorted_dicts(classes, "doc_id")]


@pytest.fixture
def measures(monkeypatch):
    """Capture each step's metrics: candidate pair count or per-text replication across tiles."""
    step_metrics = []
    store_step = near_copies.store_step

    def store_step_spy(df, **aggregates):
        stored, metrics = store_step(df, **aggregates)
        step_metrics.append(metrics)
        return stored, metrics

    monkeypatch.setattr(near_copies, "store_step", store_step_spy)
    return step_metrics


@given(SEQUENCES, SEQUENCES, st.sampled_from([0.1, 0.5, 0.8]))
@settings(deadline=None)
def test_banded_alignment_is_exact_at_or_above_threshold(a, b, threshold):
    full = reference_similarity(a, b)
    banded = alignment_similarity(a, b, threshold)
    assert banded == full if full >= threshold else banded < threshold


@pytest.mark.parametrize("seed", range(6))
def test_band_widens_for_long_texts_with_insertions_and_deletions(seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(0, [30, 10**6][seed % 2], 2000)
    b = np.concatenate(
        [rng.integers(0, 30, 20 * seed), a[:700], a[760:1500], a[1600:], a[:50]]
    )
    assert alignment_similarity(a, b, 0.8) == reference_similarity(a, b) >= 0.8


def test_sketches_are_sensitive_to_order_and_repetition():
    lines = [make_text(60, seed) for seed in range(12)]
    texts = [
        " ".join(lines),
        " ".join(lines).upper(),
        " ".join(lines[::-1]),
        " ".join(lines * 5),
    ]
    original, *variants = (
        OrderMinHash().sketch(pa.array(texts)).field("buckets").to_pylist()
    )
    uppercased, reordered, repeated = (
        len(set(original) & set(variant)) for variant in variants
    )
    assert uppercased == 24 and reordered <= 1 and repeated <= 1


def test_clusters_match_all_pairs_reference(any_spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TEXTS_PER_BLOCK", 4)
    rng = random.Random(0)
    texts = [make_text(size, size) for size in (8, 30, 60, 90, 150)]
    for seed in range(70):
        texts.append(replace_words(rng.choice(texts), rng.randint(1, 3), seed))
    texts += [
        f"{texts[0]} more",
        " ".join(reversed(texts[4].partition(texts[4].split()[75]))),
    ]
    texts += ["again " * count for count in (40, 45, 51, 99)]
    rng.shuffle(texts)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_near_duplicate(texts[a], texts[b])
    ]
    expected = reference_connected_components(len(texts), edges)

    assert 10 < len(set(expected)) < 60
    assert class_ids(any_spark, texts) == expected


def test_large_clusters_and_shared_passages_generate_few_candidate_pairs(
    big_spark, measures, monkeypatch
):
    monkeypatch.setattr(near_copies, "TEXTS_PER_BLOCK", 16)
    original = make_text(400, 1)
    passage = make_text(150, 2)
    variant = f"{original.rsplit(' ', 65)[0]} {make_text(65, 3)}"
    near_duplicates = [
        replace_words(text, 1, f"{text}{k}")
        for text in (original, variant)
        for k in range(500)
    ]
    shared_passage_texts = [
        f"{passage} {make_text(25, seed)}" for seed in range(10, 510)
    ]
    texts = near_duplicates + shared_passage_texts + [original] * 500

    assert (
        class_ids(big_spark, texts)
        == [0] * 500 + [500] * 500 + [*range(1000, 1500)] + [0] * 500
    )
    assert 998 <= sum(step.get("pairs", 0) for step in measures) < 3 * len(texts)
    assert [step["copies"] for step in measures if "copies" in step][-1] <= 1


def test_handles_edge_case_rows(big_spark):
    long_text = make_text(40_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (4, "a c"),
        (5, "A\tB"),
    ]
    rows += [(None, long_text), (9, replace_words(long_text, 200, 1)), (None, "alone")]
    ids, texts = zip(*rows)
    docs = with_clashing_columns(make_corpus_df(big_spark, texts, ids))
    result = NearCopies.of(docs)

    classes = [1, 1, 1, 4, 4, 4, 4, 9, 9, None]
    assert_same_rows(
        result.classes,
        [
            (doc_id, class_id, doc_id == class_id)
            for doc_id, class_id in zip(ids, classes)
        ],
    )
    deduplicated = result.kept
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[k] for k in (0, 3, 5, 8, 9)]
    )


def test_handles_empty_input(spark):
    result = NearCopies.of(make_corpus_df(spark, []))
    assert result.classes.collect() == result.kept.collect() == []
