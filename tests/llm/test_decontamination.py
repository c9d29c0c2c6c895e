"""Tests for benchmark leak detection against a brute-force comparison of all windows and items."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.llm.decontamination import (
    MatchThresholds,
    ItemIndex,
    WeightedShingles,
    drop_leaks,
    find_leaks,
)
from matchlake.llm.hamming import HammingIndex
from matchlake.llm.queries import benchmark_leaks
from tests.comparing import assert_same_rows, get_physical_plan, rows_of, column_values
from tests.llm.texts import (
    make_corpus_df,
    replace_words,
    make_text,
    with_clashing_columns,
)


def make_feature_bag(words):
    bag = Counter()
    for shingle in zip(words, words[1:], words[2:]):
        bag[shingle] += len("".join(shingle).encode())
    return bag


def reference_simhash(words):
    features = WeightedShingles.of(pa.array([" ".join(words)]))
    pairs = list(zip(features.shingles.hashes.tolist(), features.weights.tolist()))
    return [
        sum(w if shingle_hash >> bit & 1 else -w for shingle_hash, w in pairs) > 0
        for bit in range(64)
    ]


def best_similarity(text, item, thresholds):
    words, item_words = text.split(), item.split()
    best = 0
    for start in range(max(len(words) - len(item_words), 0) + 1):
        window = words[start : start + len(item_words)]
        bags = make_feature_bag(window), make_feature_bag(item_words)
        similarity = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
        if similarity >= thresholds.similarity and thresholds.radius is None:
            best = max(best, similarity)
        elif similarity >= thresholds.similarity:
            distance = np.not_equal(
                reference_simhash(window), reference_simhash(item_words)
            ).sum()
            best = max(best, similarity if distance <= thresholds.radius else 0)
    return best


def make_benchmark_df(spark, texts, ids=None):
    return make_corpus_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "radius, count", [(0, 50), (3, 5000), (11, 700), (19, 4), (19, 3000)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(radius, count):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, count, np.uint64)
    flipped_bits = [rng.permutation(64)[: radius + k % 2].tolist() for k in range(300)]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    queries = rng.choice(fingerprints, 300) ^ masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)

    assert np.array_equal(HammingIndex.of(fingerprints, radius).near(queries), expected)


@pytest.mark.parametrize(
    "closeness",
    [
        MatchThresholds(),
        MatchThresholds(radius=19),
        MatchThresholds(radius=9, similarity=0.4),
    ],
)
def test_window_pruning_matches_brute_force(closeness):
    rng = random.Random(0)
    items = [make_text(size, size) for size in (12, 20, 33, 50)]
    items.append(replace_words(items[-1], 2, 0))
    quotes = [replace_words(rng.choice(items), rng.randint(1, 4), k) for k in range(40)]
    texts = [
        f"{make_text(k % 9, -k)} {quote} {make_text(k % 7, k)}"
        for k, quote in enumerate(quotes, 99)
    ]
    texts += [items[1].rsplit(" ", 2)[0], " ".join(items), "two words", ""]
    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), closeness
    )
    actual = index.scan(pa.record_batch({"row": range(len(texts)), "text": texts}))

    expected = [
        (row, item_id, similarity)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := best_similarity(text, item, closeness))
    ]
    assert len(expected) > 10
    assert_same_rows(
        pa.table(actual.select(["row", "item_id", "similarity"])), expected
    )


@pytest.mark.parametrize("at_once", [7, 1 << 13])
def test_finds_all_edited_quotes_meeting_similarity_threshold(monkeypatch, at_once):
    monkeypatch.setattr("matchlake.llm.decontamination._WINDOWS_AT_ONCE", at_once)
    items = [make_text(26 + k % 9, k) for k in range(300)]
    texts = [
        f"{make_text(k % 3, 'lead')} {replace_words(item, 2, k)}"
        for k, item in enumerate(items)
    ]
    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchThresholds()
    )
    actual = index.scan(pa.record_batch({"row": range(len(texts)), "text": texts}))

    similarities = [
        best_similarity(*pair, MatchThresholds(radius=64)) for pair in zip(texts, items)
    ]
    expected = [
        (k, k, similarity) for k, similarity in enumerate(similarities) if similarity
    ]
    assert len(expected) > 200
    assert_same_rows(
        pa.table(actual.select(["row", "item_id", "similarity"])), expected
    )


@pytest.mark.parametrize("part_bytes", [10**6, 200], ids=["whole", "in_parts"])
def test_handles_edge_case_rows(big_spark, part_bytes):
    first_item = make_text(20, 1)
    second_item = make_text(30, 2)
    padding = "é " * 200_000
    texts = [
        None,
        "",
        make_text(50, 3),
        first_item,
        first_item,
        padding + second_item.upper().replace(" ", ",\n"),
    ]
    docs = with_clashing_columns(
        make_corpus_df(big_spark, texts, [1, 2, 3, 3, 3, None])
    )
    items = make_benchmark_df(
        big_spark,
        [first_item, first_item, second_item, None, "é é"],
        [7, 7, None, 8, 9],
    )
    leaks = find_leaks(docs, with_clashing_columns(items), part_bytes=part_bytes)

    exact_match = 1.0, 0
    assert_same_rows(
        leaks,
        [
            *[(3, 7, *exact_match, 0, len(first_item))] * 2,
            (None, None, *exact_match, 400_000, len(texts[-1])),
        ],
    )
    clean_docs = drop_leaks(docs, items, part_bytes=part_bytes)
    assert clean_docs.columns == docs.columns and column_values(
        clean_docs, "doc_id"
    ) == [1, 2, 3]


def test_drop_leaks_avoids_shuffling_text_with_broadcast_disabled(big_spark):
    item = make_text(20, 1)
    docs = make_corpus_df(
        big_spark, [make_text(30, 2), f"{make_text(9, 3)} {item}"] * 3
    )
    clean_docs = drop_leaks(docs, make_benchmark_df(big_spark, [item]))

    assert column_values(clean_docs, "doc_id") == [
        0,
        2,
        4,
    ] and "Exchange" not in get_physical_plan(clean_docs)


def test_handles_empty_tables(spark):
    texts = [make_text(9, 1)]
    assert (
        find_leaks(make_corpus_df(spark, []), make_benchmark_df(spark, texts)).collect()
        == []
    )
    assert (
        column_values(
            drop_leaks(make_corpus_df(spark, texts), make_benchmark_df(spark, [])),
            "text",
        )
        == texts
    )


def test_job_finds_all_verbatim_leaks_without_false_positives(spark, sample_dir):
    docs, items = (
        dict(rows_of(pq.read_table(f"{sample_dir}/{name}.parquet").select([0, 1])))
        for name in ("documents", "benchmark")
    )
    actual = rows_of(benchmark_leaks(spark, sample_dir).drop("distance"))
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }

    assert verbatim_pairs and verbatim_pairs <= {row[:2] for row in actual}
    for doc_id, item_id, similarity, start, end in actual:
        texts = docs[doc_id][start:end], items[item_id]
        window_bag, item_bag = (
            make_feature_bag(re.findall(r"[^\W_]+", text.lower())) for text in texts
        )
        assert (
            (window_bag & item_bag).total() / (window_bag | item_bag).total()
            == similarity
            >= 0.6
        )
