"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), built level by level.

The root is a unigram model. A longer context becomes a state of the tree only if its next-token
distribution diverges significantly from that of its suffix. A state stores smoothed probabilities
for the tokens that frequently follow it, and backs off to its suffix for all other tokens. Each
token is predicted by the longest state that ends immediately before it.

Each level is a table of n-grams, each a ``context`` followed by a ``token``. An n-gram has a
``key``, a ``count``, the key of its ``suffix``, and the token's conditional ``probability``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import GOLDEN_GAMMA, combine_hashes
from matchlake.llm.words import Texts
from matchlake.sources.workspace import store

# End-of-text marker. It also precedes the first word of a text and serves as its context.
END_TOKEN = 0


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of each text within it.

    ``END_TOKEN`` follows each text. The array also starts with one, which the offsets exclude.
    Words are split on ASCII whitespace, and only A-Z is lowercased.
    """
    words = Texts.of(pc.ascii_lower(texts)).between_spaces()
    tokens = np.insert(words.hashes.view(np.int64), words.bounds, END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def keys_of(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (context, token) pair into an n-gram key. A unigram's key is the token itself."""
    # Without the offset, an n-gram of only ``END_TOKEN`` would collide with ``END_TOKEN`` itself.
    return combine_hashes(
        contexts.view(np.uint64) + GOLDEN_GAMMA, tokens.view(np.uint64)
    ).view(np.int64)


def iter_ngram_keys(
    tokens: np.ndarray, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys of the n-grams ending at each token, and a mask of those within one text.

    One pair is yielded for each context length from 0 to ``max_depth``.
    """
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    yield keys, is_valid
    for depth in range(1, max_depth + 1):
        keys = np.append(END_TOKEN, keys_of(keys[:-1], tokens[1:]))
        is_valid = np.append(
            False, is_valid[:-1] & ((tokens[:-1] != END_TOKEN) | (depth == 1))
        )
        yield keys, is_valid


def root(vocabulary: DataFrame) -> DataFrame:
    """Build the unigram level from each token's ``key``, ``count`` and ``probability``."""
    return vocabulary.selectExpr("*", "0L AS context", "key AS token", "0L AS suffix")


def build_next_level(
    parent_level: DataFrame, ngram_counts: DataFrame, penalty: float
) -> DataFrame:
    """Build the level below ``parent_level`` from the new level's n-gram counts.

    ``ngram_counts`` has the columns ``key``, ``context``, ``token``, ``count`` and ``suffix``.

    ``is_state`` is true if a context's count times its Kullback-Leibler divergence from its suffix
    is at least ``penalty`` per probability that it would add to the tree.

    ``gain`` and ``back_off`` are the log10 factors that the context applies to its suffix's
    probabilities: ``gain`` for the n-gram's token, and ``back_off`` for all tokens with no n-gram
    in this context. Both are 0 if the context is not a state.
    """
    contexts = parent_level.selectExpr("key AS context", "count AS total")
    suffixes = parent_level.selectExpr("key AS suffix", "probability AS inherited")
    ngrams = store(ngram_counts.join(suffixes, "suffix"))

    ngram_divergence = F.expr("own_logs - own * ln(total)")
    divergence = ngram_divergence + F.expr(
        "others * ln(if(others > 0, other_ratio, 1))"
    )
    states = store(
        ngrams.groupBy("context")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("sum(count) AS own"),
            F.expr("greatest(1 - sum(inherited), 1e-15) AS expected"),
            F.expr("sum(count * ln(count / inherited)) AS own_logs"),
        )
        .join(contexts, "context")
        .withColumn("others", F.expr("total - own"))
        # Observed frequency of all other tokens, relative to what the suffix predicts.
        .withColumn("other_ratio", F.expr("others / total / expected"))
        .filter(divergence >= penalty * F.col("entries"))
        # Witten-Bell smoothing: the more distinct tokens follow, the less weight the counts get.
        .selectExpr(
            "context", "total", "other_ratio", "total / (total + entries) AS trust"
        )
    )
    factor = F.expr("1 + zeroifnull(trust * (count / total / inherited - 1))")
    return ngrams.join(states, "context", "left").select(
        *ngram_counts.columns,
        F.expr("trust IS NOT NULL AS is_state"),
        (F.col("inherited") * factor).alias("probability"),
        F.log10(factor).alias("gain"),
        F.expr("log10(1 + zeroifnull(trust * (other_ratio - 1))) AS back_off"),
    )


def terms(levels: list[DataFrame]) -> DataFrame:
    """Return each n-gram's contribution per occurrence to a text's log10 probability.

    Each row has the n-gram's ``key`` and ``count``. ``base`` is the unigram log10 probability, and
    is null for longer n-grams. ``gain`` is the adjustment from the states: each state adds its
    back-off weight wherever it occurs, and its n-grams replace that weight with their own gain.
    """
    scores = levels[0].selectExpr(
        "key", "count", "log10(probability) AS base", "0D AS gain"
    )
    for level in levels[1:]:
        states = (
            level.filter("is_state")
            .groupBy("context")
            .agg(F.max("back_off").alias("gain"))
        )
        scores = scores.union(
            level.selectExpr("key", "count", "NULL", "gain - back_off")
        )
        scores = scores.union(states.selectExpr("context", "0L", "NULL", "gain"))
    return scores.groupBy("key").agg(
        F.max("count").alias("count"),
        F.max("base").alias("base"),
        F.sum("gain").alias("gain"),
    )
