"""Sequence packing preserves every token, respects capacity and leaves little unused space."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.cutting_stock import (
    OPTIMALITY_GAP,
    solve_cover_lp,
    approximate_cover_lp,
    plan_sequences,
)
from matchlake.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from matchlake.llm.queries import packed_pieces
from tests.llm.texts import (
    make_corpus_df,
    collect_sorted_dicts,
    make_text,
    with_clashing_columns,
)


def count_packed_lengths(plan, capacity):
    return sum(
        (
            count * np.bincount(lengths, minlength=capacity + 1)
            for lengths, count in plan.items()
        ),
        np.zeros(capacity + 1),
    )


def sequence_sizes(chunks):
    """Return each sequence's size from its sorted chunks, asserting that they are contiguous."""
    sizes = []
    for _, group in groupby(chunks, itemgetter("sequence_id")):
        offsets, lengths = zip(*((chunk["offset"], chunk["length"]) for chunk in group))
        *starts, size = [0, *accumulate(lengths)]
        assert list(offsets) == starts
        sizes.append(size)
    return sizes


@given(st.lists(st.integers(0, 3) | st.integers(0, 10**11), min_size=1, max_size=40))
@settings(deadline=None)
def test_plan_meets_demand_exactly_within_capacity(counts):
    demand = np.array([0, *counts])
    plan = plan_sequences(demand)

    assert all(sum(lengths) <= len(counts) for lengths in plan)
    assert count_packed_lengths(plan, len(counts)).tolist() == demand.tolist()


def test_lp_beats_best_fit_decreasing_on_known_worst_case():
    # Johnson's example: 9 sequences are enough for every 11 that best-fit decreasing opens.
    demand = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 1000
    )
    cover = approximate_cover_lp(demand, steepness=0.5, tolerance=0.03)

    assert np.allclose(count_packed_lengths(cover, 100), demand)
    assert plan_sequences(demand).total() <= 9000 * 1.05


@pytest.mark.parametrize("count", [1000, 10**9])
def test_packs_two_dominant_lengths_together(count):
    assert (
        plan_sequences(np.bincount([1100, 512], minlength=2049) * count).total()
        == count
    )


@pytest.mark.parametrize("seed", range(5))
def test_cover_is_within_optimality_gap_of_lower_bound(seed):
    rng = np.random.default_rng(seed)
    demand = np.zeros(2049, np.int64)
    demand[rng.integers(200, 1300, 12)] = rng.integers(1, 10**6, 12)
    cover, lower_bound = solve_cover_lp(demand, approximate_cover_lp(demand, 0.5, 0.03))

    assert np.allclose(count_packed_lengths(cover, 2048), demand)
    assert lower_bound - 1e-3 <= cover.total() <= (1 + OPTIMALITY_GAP) * lower_bound
    assert plan_sequences(demand).total() <= (1 + OPTIMALITY_GAP) * cover.total() + 12


def test_packs_medium_lengths_within_one_percent_of_lower_bound():
    lengths = np.random.default_rng(0).integers(100, 225, 100_000)
    plan = plan_sequences(np.bincount(lengths, minlength=513))
    assert plan.total() <= 1.01 * lengths.sum() / 512


def test_edge_case_documents_round_trip_through_packing(big_spark, vocabulary, ids_of):
    texts = [
        None,
        "",
        "twice",
        "twice",
        " a" * 15,
        " a" * 16,
        make_text(900, 1),
        "<|endoftext|>",
    ]
    doc_ids = [0, 1, 2, 2, 3, 4, 5, None]
    docs = with_clashing_columns(make_corpus_df(big_spark, texts, doc_ids))
    packed = pack_chunks(chunk_documents(docs, vocabulary, capacity=16), capacity=16)
    chunks = collect_sorted_dicts(packed, "sequence_id", "offset")
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())

    actual = Counter()
    for chunk in chunks:
        ids = np.frombuffer(sequences[chunk["sequence_id"]], "<u4")[chunk["offset"] :]
        indexed_tokens = enumerate(ids[: chunk["length"]], chunk["start"])
        actual.update((chunk["doc_id"], *token) for token in indexed_tokens)
        assert chunk["piece"] == math.ceil(chunk["start"] / 16)
        assert chunk["piece"] == 0 or chunk["length"] == 16
    assert max(sequence_sizes(chunks)) == 16
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in zip(doc_ids, texts)
        for token in enumerate([*ids_of(text), 0])
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark, vocabulary):
    assert (
        pack_chunks(chunk_documents(make_corpus_df(spark, []), vocabulary)).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack_chunks(
            chunk_documents(make_corpus_df(spark, ["a b c"]), vocabulary), capacity=2
        )


def test_job_packs_sample_near_optimally(spark, sample_dir, ids_of):
    chunks = collect_sorted_dicts(
        packed_pieces(spark, sample_dir), "sequence_id", "offset"
    )
    sizes = sequence_sizes(chunks)
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1

    checksums = defaultdict(list)
    for chunk in sorted(chunks, key=itemgetter("piece")):
        checksums[chunk["doc_id"]].append(chunk["ids_crc32"])
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        split_points = range((len(ids) - 1) % 2048 + 1, len(ids), 2048)
        assert checksums[doc["doc_id"]] == [
            zlib.crc32(part) for part in np.split(ids, split_points)
        ]
