"""The suffix tree matches a count-based reference model and generalises to held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from matchlake.llm.language_model import LanguageModel, _KeyFilter
from matchlake.llm.queries import language_model_scores
from matchlake.llm.suffix_tree import iter_ngram_keys, tokenise
from matchlake.sql_definitions import load_sql_definition
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    make_corpus_df,
    collect_sorted_dicts,
    make_text,
    with_clashing_columns,
)


def make_sentence(seed):
    """Generate random words where "a b" is usually followed by "c", and "d" always by "e"."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randrange(60)):
        if words[-1:] == ["d"]:
            words.append("e")
        elif words[-2:] == ["a", "b"] and rng.random() < 0.9:
            words.append("c")
        else:
            words.append(rng.choice([*"aabbcdef", f"rare{rng.randrange(900)}"]))
    return " ".join(words)


def make_reference_scorer(texts, depth=3, min_count=5):
    def get_ngrams(text):
        tokens = ["", *text.split(), ""]
        return [
            (tuple(tokens[max(k - depth, 0) : k]), tokens[k])
            for k in range(1, len(tokens))
        ]

    counts = defaultdict(Counter)
    for context, token in (ngram for text in texts for ngram in get_ngrams(text)):
        for start in range(len(context) + 1):
            counts[context[start:]][token] += 1
    total = counts[()].total()

    @cache
    def estimate_prob(context, token):
        if not context:
            return (counts[()][token] + 0.5) / (total + 0.5 * (len(counts[()]) + 1))
        context_count = counts[context].total()
        parent_prob = estimate_prob(context[1:], token)
        frequent = {
            word: count for word, count in counts[context].items() if count >= min_count
        }
        bins = {
            word: (count, estimate_prob(context[1:], word))
            for word, count in frequent.items()
        }
        bins[None] = context_count - sum(frequent.values()), 1 - sum(
            mass for _, mass in bins.values()
        )
        divergence = sum(
            n * math.log(n / context_count / mass) for n, mass in bins.values() if n
        )
        if not frequent or divergence < len(frequent) * math.log(total) / 2:
            return parent_prob
        count, mass = bins.get(token, bins[None])
        return (count * parent_prob / mass + len(frequent) * parent_prob) / (
            context_count + len(frequent)
        )

    return lambda text: sum(
        math.log10(estimate_prob(*ngram)) for ngram in get_ngrams(text)
    )


TRAINING_TEXTS = [make_sentence(seed) for seed in range(400)] + [
    "the same short text"
] * 9


@pytest.fixture(scope="module")
def model(big_spark):
    return LanguageModel.fit(make_corpus_df(big_spark, TRAINING_TEXTS))


def test_scores_match_reference_and_beat_unigram_baseline(big_spark, model):
    texts = [make_sentence(seed) for seed in range(1000, 1100)] + [
        "",
        "the same short text again",
    ]
    actual = (
        model.score(make_corpus_df(big_spark, texts)).toPandas().sort_values("doc_id")
    )

    assert actual.score.tolist() == pytest.approx(
        list(map(make_reference_scorer(TRAINING_TEXTS), texts))
    )
    assert actual.score.sum() > 0.95 * actual.base_score.sum()


@pytest.mark.parametrize("share", [0.002, 2.0], ids=["partly_joined", "all_joined"])
def test_join_optimisations_preserve_scores(big_spark, model, monkeypatch, share):
    monkeypatch.setattr("matchlake.llm.language_model._FILTER_BITS", 9)
    texts = [make_sentence(seed) for seed in range(1000, 1100)] + [
        "",
        "the same short text again",
    ]
    actual = (
        model.score(make_corpus_df(big_spark, texts), share)
        .toPandas()
        .sort_values("doc_id")
    )

    assert actual.score.tolist() == pytest.approx(
        list(map(make_reference_scorer(TRAINING_TEXTS), texts))
    )


def test_common_word_candidates_use_fewer_shuffle_bytes_than_two_hashes(
    spark, monkeypatch
):
    docs = make_corpus_df(spark, TRAINING_TEXTS)
    mapped_dfs = []
    map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(*args):
        mapped_dfs.append(map_in_arrow(*args))
        return mapped_dfs[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    LanguageModel.fit(docs)
    candidate_tables = [df.toArrow() for df in mapped_dfs if "bucket" in df.columns]

    assert len(candidate_tables) == 3
    assert all(
        table.nbytes < 16 * len(pc.list_flatten(table["count"]))
        for table in candidate_tables
    )


def test_unranked_words_and_edge_case_rows_match_reference(spark, monkeypatch):
    monkeypatch.setattr("matchlake.llm.language_model._RANKED_TOKENS", 3)
    texts = [*TRAINING_TEXTS, *[None, "", " ", "a", "d e"] * 5]
    ids = [*range(len(TRAINING_TEXTS)), *range(1000, 1005), *range(1000, 1020)]
    docs = make_corpus_df(spark, texts, ids)
    reference_score = make_reference_scorer([text or "" for text in texts])
    actual = LanguageModel.fit(docs).score(docs).toPandas().sort_values("doc_id")

    text_by_id = dict(zip(ids, texts))
    assert actual.doc_id.tolist() == sorted(ids)
    assert actual.score.tolist() == pytest.approx(
        [reference_score(text_by_id[n] or "") for n in sorted(ids)]
    )


@pytest.mark.parametrize(("members", "let_through"), [(3000, 0.01), (60_000, 0.65)])
def test_max_size_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, members, let_through
):
    monkeypatch.setattr("matchlake.llm.language_model._FILTER_BITS", 16)
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, members + 50_000)
    key_filter = _KeyFilter.of(
        spark.createDataFrame(pa.table({"key": keys[:members]})), members
    )

    assert key_filter.may_hold(keys[:members]).all()
    assert key_filter.may_hold(keys[members:]).mean() < let_through


def test_learns_passage_with_low_relative_frequency(spark):
    passage = make_text(6, 1)
    model = LanguageModel.fit(
        make_corpus_df(spark, ["a " * 55_000] * 100 + [passage] * 5)
    )
    actual = model.score(make_corpus_df(spark, [passage])).first()

    assert 5 / model.tokens < 1e-6
    assert actual.base_score < -40 and actual.score > -3


@pytest.fixture(scope="module")
def last_gain(model):
    """Return a function computing the last token's log10 gain over its unigram probability."""
    rows = [row for level in model.levels[1:] for row in level.collect()]
    gains = {row.key: row.gain for row in rows}
    back_offs = {row.context: row.back_off for row in rows}

    def compute_gain(tokens):
        return sum(
            gains.get(keys[-1], back_offs.get(contexts[-2], 0))
            for (contexts, _), (keys, is_complete) in pairwise(
                iter_ngram_keys(tokens, 3)
            )
            if is_complete[-1]
        )

    return compute_gain


def test_only_informative_contexts_become_states(model, last_gain):
    def compute_gain(text):
        return last_gain(tokenise(pa.array([text]))[0][:-1])

    def count_states(level):
        return level.where("is_state").select("context").distinct().count()

    assert compute_gain("f a b c") > compute_gain("f f b c") + 0.3
    assert compute_gain("f d e") == compute_gain("a d e") > 0.5
    assert all(count_states(level) < level.count() / 5 for level in model.levels[2:])


@pytest.mark.parametrize("context", ["", "d", "a b", "the same short", "unknown"])
def test_conditional_probabilities_sum_to_one(model, last_gain, context):
    root = model.levels[0].toPandas()
    context_tokens = tokenise(pa.array([context]))[0][:-1]

    def compute_factor(token):
        return 10 ** last_gain(np.append(context_tokens, token))

    known_mass = sum(
        prob * compute_factor(token) for token, prob in zip(root.key, root.probability)
    )
    assert known_mass + (1 - root.probability.sum()) * compute_factor(
        12345
    ) == pytest.approx(1)


def test_handles_edge_case_rows(big_spark):
    texts = [None, "", "A\x0bÉ\xa0a", "A\x0bÉ\xa0a", "a é\xa0a", make_text(100_000, 1)]
    docs = with_clashing_columns(
        make_corpus_df(big_spark, texts, [1, 2, 3, 3, 4, None])
    )
    rows = collect_sorted_dicts(
        LanguageModel.fit(docs.where("doc_id < 4")).score(docs), "doc_id"
    )

    counts = [(row["doc_id"], row["n_tokens"], row["n_known"]) for row in rows]
    assert counts == [
        (None, 100_001, 1),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 3),
        (3, 3, 3),
        (4, 3, 2),
    ]
    assert (
        rows[1]["score"] == rows[1]["base_score"] == pytest.approx(math.log10(4.5 / 10))
    )


def test_handles_empty_input(spark):
    model = LanguageModel.fit(make_corpus_df(spark, []))
    assert model.score(make_corpus_df(spark, [])).collect() == []
    assert_same_rows(model.score(make_corpus_df(spark, ["a"])), [(0, 2, 0, 0.0, 0.0)])


def test_job_matches_sql_and_predicts_held_out_documents(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out_ids = [
        n for n in docs["doc_id"].to_pylist() if zlib.crc32(str(n).encode()) % 5 == 1
    ]
    actual = language_model_scores(spark, sample_dir).toArrow()
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
        expected = pa.table(connection.sql(load_sql_definition("unigram_scores")))

    assert_same_rows(actual.drop_columns("score"), expected)
    held_out = actual.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.8
