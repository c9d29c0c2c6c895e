"""Token counts and IDs match those from the tokenizers library."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from matchlake.llm.queries import token_counts
from matchlake.llm.tokens import Vocabulary, count_tokens
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import make_corpus_df, make_text, with_clashing_columns

TEXT_FRAGMENTS = [
    *"as't1é!漢😀 \n\t\0\x1c\x85\xa0\u3000\u0301",
    "re",
    "ll",
    "  ",
    "<|",
    "<|endoftext|>",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


def encode_texts(vocabulary, texts):
    batches = vocabulary.encode(pa.array(texts))
    return [ids[a:b].tolist() for ids, offsets in batches for a, b in pairwise(offsets)]


@given(texts=st.lists(TEXT, min_size=1, max_size=20))
@settings(deadline=None, max_examples=60)
def test_token_ids_match_reference_tokenizer(vocabulary, ids_of, texts):
    assert encode_texts(vocabulary, texts) == list(map(ids_of, texts))


def test_encodes_very_long_texts_and_pre_tokens(vocabulary, ids_of):
    texts = [make_text(60_000, 1), "a" * 255, "ab" * 20_000, " " * 999 + "x", ""]
    assert encode_texts(vocabulary, texts) == list(map(ids_of, texts))


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: k for k, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = Vocabulary.load(tmp_path / "tiny.json")

    assert {b"ab", b"abc"} & set(vocabulary.whole.to_pylist()) == {b"ab"}
    assert vocabulary.count(pa.array(["ab", "abc"])).to_pylist() == [1, 2]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_edge_case_rows(spark, vocabulary):
    docs = make_corpus_df(
        spark, [None, "", "é", "é", "a<|endoftext|>"], [1, 2, 3, 3, None]
    )
    counts = count_tokens(with_clashing_columns(docs), vocabulary)

    assert_same_rows(
        counts, [(1, 0, 0), (2, 0, 0), (3, 2, 1), (3, 2, 1), (None, 14, 2)]
    )
    assert count_tokens(make_corpus_df(spark, []), vocabulary).collect() == []
    # The text is intentionally invalid UTF-8.
    malformed_docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert_same_rows(count_tokens(malformed_docs, vocabulary), [(1, 4, 2)])


def test_job_counts_tokens_per_document_without_shuffle(spark, sample_dir, ids_of):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    sizes = [
        (doc["doc_id"], len(doc["text"].encode()), len(ids_of(doc["text"])))
        for doc in docs
    ]
    counts = token_counts(spark, sample_dir)

    assert_same_rows(counts, [(*size, size[-1] > 512) for size in sizes])
    assert (
        "Exchange" not in get_physical_plan(counts)
        and get_physical_plan(counts).count("compute_batches") == 1
    )
