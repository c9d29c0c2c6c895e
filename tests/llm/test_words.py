"""Vectorised word splitting, shingling and batching match their row-by-row equivalents."""

import re
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.llm.batches import slice_texts, rebatch_by_group
from matchlake.llm.expressions import running_totals
from matchlake.llm.words import Texts

TEXT_FRAGMENTS = [
    "a",
    "b",
    "abcdefgh",
    "é",
    "1",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "!",
    "漢",
    "😀",
    "\0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=6
)


def assert_words(texts, actual, pattern):
    expected = [re.findall(pattern, text) for text in texts]
    assert actual.bounds.tolist() == [0, *accumulate(map(len, expected))]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({hash_ for _, hash_ in pairs})
    )


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    sliced = Texts.of(pa.array(["ignored", *texts])[1:])
    assert_words(texts, sliced.between_spaces(), r"[^ \t-\r]+")
    assert_words(texts, sliced.words(), "[a-zé1]+|漢")
    assert_words(texts, sliced.words(punctuation=True), "[a-zé1]+|漢|[!😀\0]+")


def test_shingles_respect_text_boundaries_and_track_offsets():
    texts = Texts.of(pa.array(["é b c", "d", "", "😀 é b"]))
    shingles = texts.words().shingles(2)
    text_indices = shingles.text_of(np.arange(3))

    assert text_indices.tolist() == [0, 0, 3]
    assert shingles.hashes[0] == shingles.hashes[2] != shingles.hashes[1]
    assert texts.code_points(text_indices, shingles.starts).tolist() == [0, 2, 2]
    assert texts.code_points(text_indices, shingles.ends).tolist() == [3, 5, 5]


def test_slices_are_bounded_but_never_split_a_text():
    texts = ["ab", "", "cd", "a long text", "e", "f"]
    parts = [part.to_pylist() for part in slice_texts(pa.array(texts), 5)]
    assert parts == [["ab", "", "cd"], ["a long text", "e", "f"]]


def test_rebatching_merges_groups_that_span_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3]
    batches = [
        pa.record_batch({"key": keys[a:b]}) for a, b in pairwise([0, 2, 4, 7, 8])
    ]
    actual = [
        batch["key"][rows].to_pylist()
        for batch, groups in rebatch_by_group(batches, ["key"])
        for rows in groups
    ]
    assert actual == [list(group) for _, group in groupby(keys)]


def test_running_totals_handle_arrays_of_any_length(spark):
    arrays = [list(range(count)) for count in (0, 1, 128, 129, 700)]
    df = spark.createDataFrame(zip(arrays), "numbers array<int>")
    actual = df.select(running_totals(F.col("numbers"))).collect()
    assert [totals for (totals,) in actual] == [
        [0, *accumulate(array)] for array in arrays
    ]
