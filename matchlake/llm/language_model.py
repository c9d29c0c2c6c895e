"""Score texts with a probabilistic suffix tree trained on the whole corpus.

The tree grows with the corpus, so each level is a DataFrame and texts are scored with a join. Three
bounded-size structures are broadcast as optimisations, none of which affects the scores: n-grams
frequent enough to skew the join, Bloom filters that drop n-grams definitely absent from a table,
and the most common tokens, whose ranks are shuffled instead of their hashes.

Tokens and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from matchlake.llm.batches import BroadcastModel, slice_batches, slice_texts
from matchlake.llm.corpus import get_column_type, sanitised_text
from matchlake.llm.suffix_tree import (
    END_TOKEN,
    build_next_level,
    keys_of,
    root,
    iter_ngram_keys,
    terms,
    tokenise,
)
from matchlake.operators.joins import union_by_name
from matchlake.sources.workspace import (
    passing_shuffles,
    get_shuffle_partitions,
    store,
    materialize_with_cleanup,
    store_step,
)

# Additive smoothing at the root, applied to every token and to a single shared unknown token.
PRIOR_COUNT = 0.5

# Each task pre-aggregates counts over this many bytes of text before emitting them.
_COUNT_SLICE_BYTES = 8 << 20

# N-grams are aggregated in buckets by key, with one bucket per roughly this many corpus tokens.
_BUCKET_TOKENS = 1 << 19

# Number of most common tokens that are encoded by rank, limited by the range of a smallint.
_RANKED_TOKENS = 1 << 15

# Log2 of the maximum Bloom filter size in bits. More keys only raise the false positive rate.
_FILTER_BITS = 27

# A key sets several bits in one Bloom filter word, chosen by its six bits at each of these offsets.
_FILTER_SHIFTS = (0, 46, 52, 58)

# Texts are joined to the tree in this many chunks, so only one chunk is shuffled at a time.
_JOIN_PARTS = 3


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree: its ``levels``, its ``terms`` and the number of training ``tokens``."""

    levels: tuple[DataFrame, ...]
    terms: DataFrame
    tokens: int
    _mass: float

    @classmethod
    def fit(
        cls, docs: DataFrame, max_depth: int = 3, *, min_count: int = 5
    ) -> "LanguageModel":
        """Fit the model with one pass over ``docs`` for the root and one per context depth.

        An n-gram is considered if it occurs at least ``min_count`` times, regardless of corpus
        size. Contexts must pass the divergence test with a Bayesian information criterion penalty.
        Duplicate rows are all counted, and a null text contributes only its end token. If ``docs``
        is empty, every token maps to the unknown token, which has probability 1.
        """
        spark = docs.sparkSession
        texts = docs.select(sanitised_text())
        is_frequent = F.col("count") >= min_count
        vocabulary, stats = store_step(
            _count_tokens(texts),
            tokens=F.sum("count"),
            distinct=F.count("*"),
            frequent=F.count_if(is_frequent),
        )
        total_tokens = stats["tokens"] or 0
        smoothed_total = total_tokens + PRIOR_COUNT * (stats["distinct"] + 1)
        num_buckets = max(
            math.ceil(total_tokens / _BUCKET_TOKENS), 4 * get_shuffle_partitions(spark)
        )

        levels = [
            root(
                vocabulary.withColumn(
                    "probability", (F.col("count") + PRIOR_COUNT) / smoothed_total
                )
            )
        ]
        num_frequent, common_tokens = stats["frequent"], _get_most_common_tokens(
            vocabulary.where(is_frequent), total_tokens
        )

        def fit_next_level() -> DataFrame:
            parent_level = levels[-1].where(is_frequent)
            parent_filter = _KeyFilter.of(parent_level, num_frequent)
            counts = _count_ngrams(
                texts, len(levels), parent_filter, common_tokens, min_count, num_buckets
            )
            return build_next_level(
                parent_level, counts, penalty=math.log(total_tokens) / 2
            )

        with passing_shuffles(spark):
            while num_frequent and len(levels) <= max_depth:
                level = materialize_with_cleanup(spark, fit_next_level)
                if num_frequent := level.count():
                    levels.append(level)
            return cls(
                tuple(levels), store(terms(levels)), total_tokens, smoothed_total
            )

    def score(self, docs: DataFrame, broadcast_threshold: float = 1e-6) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Scores are log10 probabilities of the words and the end token: ``base_score`` uses only the
        root and ``score`` uses the full tree. A null or empty text has one token. Duplicate rows
        produce duplicate results.

        N-grams whose count as a fraction of all tokens is at least ``broadcast_threshold`` are
        broadcast and the rest are joined, with the same result either way. At most
        1 / ``broadcast_threshold`` n-grams are broadcast per depth.
        """
        in_head = F.col("count") >= broadcast_threshold * self.tokens
        tail = self.terms.where(~in_head).where("base IS NOT NULL OR gain != 0")
        head = (
            self.terms.where(in_head)
            .select("key", F.zeroifnull("base"), "gain")
            .toArrow()
        )
        keys, bases, gains = (column.to_numpy() for column in head.columns)
        tail_filter = _KeyFilter.of(tail, tail.count())
        broadcast_head = BroadcastModel(
            docs.sparkSession,
            _HeadModel(pd.Index(keys), bases, gains, tail_filter, len(self.levels) - 1),
        )

        def score_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(broadcast_head.load().score, slice_batches(batches))

        schema = (
            f"doc_id {get_column_type(docs, 'doc_id')}, n_tokens long, n_head long,"
            " head_base double, head_gain double, key array<long>, times array<long>"
        )
        head_scores = docs.select("doc_id", sanitised_text()).mapInArrow(
            score_head, schema
        )
        head_scores = store(
            head_scores.withColumn("row", F.monotonically_increasing_id())
        )
        chunks = (
            head_scores.where(F.col("row") % _JOIN_PARTS == i)
            for i in range(_JOIN_PARTS)
        )
        with passing_shuffles(docs.sparkSession):
            tail_scores = union_by_name(
                store(_sum_tail_terms(chunk, tail)) for chunk in chunks
            )
        num_known = F.expr("n_head + zeroifnull(n_tail)")
        unknown_score = (F.col("n_tokens") - num_known) * math.log10(
            PRIOR_COUNT / self._mass
        )
        base_score = F.expr("head_base + zeroifnull(tail_base)") + unknown_score
        return head_scores.join(tail_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            num_known.alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.expr("head_gain + zeroifnull(tail_gain)")).alias("score"),
        )


@dataclass(frozen=True)
class _KeyFilter:
    """A blocked Bloom filter, built without collecting the keys to the driver."""

    words: np.ndarray
    mask: int
    shifts: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, num_rows: int) -> "_KeyFilter":
        """Build a filter on ``key`` sized for ``num_rows``. A key's low bits select its word."""
        mask = (1 << min(num_rows.bit_length() + 6, _FILTER_BITS)) - 1
        # More bits per key reduce false positives, as long as half of the filter stays unset.
        shifts = _FILTER_SHIFTS[: max(mask // (2 * num_rows + 1), 1)]
        bits_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in shifts
        )
        nonzero_words = (
            df.groupBy(F.expr(f"shiftright(key & {mask}, 6) AS word"))
            .agg(F.expr(f"bit_or({bits_expr}) AS marks"))
            .toArrow()
        )
        words = np.zeros((mask >> 6) + 1, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["marks"].to_numpy()
        return cls(words, mask, shifts)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely absent."""
        words = self.words[(keys & self.mask) >> 6]
        shifted_words = (words >> (keys >> shift & 63) for shift in self.shifts)
        return (reduce(np.bitwise_and, shifted_words) & 1).astype(bool)


@dataclass(frozen=True)
class _HeadModel:
    """Score terms for the most frequent n-grams, and a ``tail`` Bloom filter for the rest."""

    keys: pd.Index
    bases: np.ndarray
    gains: np.ndarray
    tail: _KeyFilter
    depth: int

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Sum each text's head terms and count its remaining n-grams for the tail join."""
        tokens, token_offsets = tokenise(batch["text"])
        row_indices = offsets_to_row_indices(token_offsets)
        num_rows = len(batch)
        keys, is_complete = (
            np.stack(arrays)[:, 1:]
            for arrays in zip(*iter_ngram_keys(tokens, self.depth))
        )
        head_indices = self.keys.get_indexer(keys.ravel()).reshape(keys.shape)
        in_head = is_complete & (head_indices >= 0)
        needs_join = is_complete & (head_indices < 0)
        row_indices = np.broadcast_to(row_indices, keys.shape)
        hit_indices = head_indices[in_head]
        hit_rows = row_indices[in_head]

        needs_join &= self.tail.may_hold(keys)
        keys = keys[needs_join]
        tail_rows = row_indices[needs_join]
        order = np.lexsort((keys, tail_rows))
        run_starts = _run_starts(keys[order], tail_rows[order])
        offsets = lengths_to_offsets(
            np.bincount(tail_rows[order[run_starts]], minlength=num_rows)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(token_offsets),
                "n_head": np.bincount(row_indices[0, in_head[0]], minlength=num_rows),
                "head_base": np.bincount(
                    hit_rows, self.bases[hit_indices], num_rows
                ).astype(float),
                "head_gain": np.bincount(
                    hit_rows, self.gains[hit_indices], num_rows
                ).astype(float),
                "key": pa.ListArray.from_arrays(offsets, keys[order[run_starts]]),
                "times": pa.ListArray.from_arrays(
                    offsets, np.diff(run_starts, append=len(keys))
                ),
            }
        )


def _sum_tail_terms(head_scores: DataFrame, tail: DataFrame) -> DataFrame:
    """Join to ``tail``, then sum the score terms and count the matched tokens per ``row``."""
    # Both shuffles compress better when the columns that vary most are adjacent.
    return (
        head_scores.select(F.inline(F.arrays_zip("times", "key")), "row")
        .join(tail, "key")
        .groupBy("row")
        .agg(
            F.expr("sum(times * base) AS tail_base"),
            F.expr("sum(times * gain) AS tail_gain"),
            F.expr("sum(times) FILTER (WHERE base IS NOT NULL) AS n_tail"),
        )
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
            token_arrays = [
                tokenise(chunk)[0][1:] for chunk in slice_texts(batch["text"])
            ]
            keys, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
            yield from pa.table({"key": keys, "count": counts}).to_batches(1 << 16)

    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _get_most_common_tokens(vocabulary: DataFrame, total_tokens: int) -> np.ndarray:
    """Return the keys of the tokens to encode by rank, most frequent first."""
    # Without this filter, every partition would send a full top-k list to the merging task.
    candidates = vocabulary.where(
        F.col("count") >= total_tokens / (32 * _RANKED_TOKENS)
    )
    return (
        candidates.orderBy(F.desc("count"), "key")
        .limit(_RANKED_TOKENS)
        .toArrow()["key"]
        .to_numpy()
    )


def _count_ngrams(
    texts: DataFrame,
    depth: int,
    parent_filter: _KeyFilter,
    common_tokens: np.ndarray,
    min_count: int,
    num_buckets: int,
) -> DataFrame:
    """Count the n-grams with ``depth`` context tokens that occur at least ``min_count`` times.

    Most candidates occur only once, so they are shuffled in arrays, which cost far less than rows.
    Hashes do not compress, so each token is encoded as its ``rank`` in ``common_tokens``. Any other
    token gets rank -1, and its hash is appended to ``rare``.
    """
    broadcast_filter = BroadcastModel(texts.sparkSession, parent_filter)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_filter = broadcast_filter.load()
        rank_index = pd.Index(common_tokens)
        bucket_edges = np.arange(num_buckets, dtype=np.uint64) * np.uint64(
            2**64 // num_buckets
        )
        for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
            yield _bucket_candidates(
                batch["text"], depth, key_filter, rank_index, bucket_edges
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        ranks, rare_tokens, counts = (
            pc.list_flatten(column).to_numpy() for column in bucket.columns[1:]
        )
        tokens = np.empty(len(ranks), np.int64)
        is_rare = ranks < 0
        tokens[is_rare], tokens[~is_rare] = rare_tokens, common_tokens[ranks[~is_rare]]
        tokens = tokens.reshape(-1, depth + 1)
        unique_indices, counts = _sum_by_key(reduce(keys_of, tokens.T), counts)
        columns = tokens[unique_indices[counts >= min_count]].T
        return pa.table(
            {
                "key": reduce(keys_of, columns),
                "context": reduce(keys_of, columns[:-1]),
                "token": columns[-1],
                "count": counts[counts >= min_count],
                "suffix": reduce(keys_of, columns[1:]),
            }
        )

    schema = "bucket long, rank array<smallint>, rare array<long>, count array<int>"
    buckets = texts.mapInArrow(assign_buckets, schema).groupBy("bucket")
    return buckets.applyInArrow(
        aggregate_bucket, "key long, context long, token long, count long, suffix long"
    )


def _bucket_candidates(
    texts: pa.Array,
    depth: int,
    parent_filter: _KeyFilter,
    rank_index: pd.Index,
    bucket_edges: np.ndarray,
) -> pa.RecordBatch:
    """Count the candidate n-grams in ``texts``, returning one row per non-empty key range."""
    candidates = (
        _candidates(chunk, depth, parent_filter) for chunk in slice_texts(texts)
    )
    tokens, is_start, keys = map(np.concatenate, zip(*candidates))
    unique_indices, counts = _sum_by_key(keys, np.ones_like(keys))
    offsets = np.append(
        keys[unique_indices].view(np.uint64).searchsorted(bucket_edges),
        len(unique_indices),
    )
    nonempty_buckets = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[nonempty_buckets], len(unique_indices))

    starts = np.flatnonzero(is_start)[unique_indices]
    token_ranks = rank_index.get_indexer(tokens).astype(np.int16)
    ranks = np.column_stack(
        [token_ranks[starts + position] for position in range(depth + 1)]
    )
    ngram_indices, positions = np.nonzero(ranks < 0)
    rare_tokens = tokens[starts[ngram_indices] + positions]
    return pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "rank": pa.ListArray.from_arrays(offsets * (depth + 1), ranks.ravel()),
            "rare": pa.ListArray.from_arrays(
                ngram_indices.searchsorted(offsets), rare_tokens
            ),
            "count": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _candidates(
    texts: pa.Array, depth: int, parent_filter: _KeyFilter
) -> tuple[np.ndarray, ...]:
    """Return the tokens, a mask of candidate n-gram start positions, and the candidate keys.

    Uses Apriori pruning: an n-gram can be frequent only if its (n-1)-gram prefix and suffix are.
    """
    tokens, _ = tokenise(texts)
    *_, (keys, is_complete) = iter_ngram_keys(tokens, depth - 1)
    in_parent = is_complete & parent_filter.may_hold(keys)
    is_candidate = (
        in_parent[:-1] & in_parent[1:] & ((tokens[:-1] != END_TOKEN) | (depth == 1))
    )
    is_start = np.roll(np.append(False, is_candidate), -depth)
    return tokens, is_start, keys_of(keys[:-1][is_candidate], tokens[1:][is_candidate])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and the total count for each distinct key, in unsigned key order."""
    order = np.argsort(keys.view(np.uint64))
    run_starts = _run_starts(keys[order])
    return order[run_starts], np.add.reduceat(counts[order], run_starts, dtype=np.int64)


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical consecutive rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)
