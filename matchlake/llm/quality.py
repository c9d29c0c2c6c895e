"""Selecting documents that resemble known high-quality ones, using importance resampling.

Two bag-of-n-grams models are fitted over hashed features: one to the target text and one to the
whole raw corpus. A document's weight is its target-to-raw likelihood ratio. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement in proportion to their
weights (Xie et al., 2023).

The features are case-sensitive unigrams and bigrams of words and punctuation runs. A word that
repeats the previous one is replaced by a sentinel, so keyword stuffing is detected for any word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import GOLDEN_GAMMA, combine_hashes, row_sums
from matchlake.llm.batches import map_texts, slice_batches
from matchlake.llm.corpus import bounded_sample, sanitised_text
from matchlake.llm.selection import value_at_rank
from matchlake.llm.words import Texts
from matchlake.sources.workspace import store_step

BUCKET_BITS = 16

# Maximum number of labelled documents in the target set, sampled by a hash of their id.
MAX_TARGET_DOCS = 200_000

# Pseudocount added to each bucket of both models, at the target's scale, so that features too rare
# to estimate reliably have a ratio near 1.
SMOOTHING = 10

# Log ratios are rounded to multiples of this, which makes their sums exact in any order.
_QUANTISATION_STEP = 2.0**-20


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw-corpus probability for each feature bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, target_docs: DataFrame, raw_docs: DataFrame) -> "ImportanceModel":
        """Fit on the feature counts of both corpora. Without target text, all weights are 1."""
        target_counts = _count_features(target_docs)
        raw_counts = _count_features(raw_docs)
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.log((target_counts + SMOOTHING) / (expected_counts + SMOOTHING))
        return cls(np.round(log_ratios / _QUANTISATION_STEP) * _QUANTISATION_STEP)

    def log_weights(self, texts: pa.Array) -> pa.Array:
        """Return each text's log weight, or null if it is empty or only whitespace."""
        unigrams, bigrams, offsets = _hash_features(texts)
        sums = row_sums(self.log_ratios[unigrams] + self.log_ratios[bigrams], offsets)
        return pa.array(sums, mask=np.diff(offsets) == 0)


@dataclass(frozen=True)
class Resample:
    """A sample of a corpus: the documents whose noisy log weight is at least ``threshold``."""

    docs: DataFrame
    threshold: float
    _keys: DataFrame
    _key: Column

    @classmethod
    def of(
        cls, docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
    ) -> "Resample":
        """Sample a fraction ``share`` of the documents that contain words, excluding all others.

        The noise is a hash of id, text and ``seed``, so duplicate rows tie. All rows tied at the
        threshold are included.
        """
        if not 0 <= share <= 1:
            raise ValueError(f"share must be from 0 to 1, not {share}")
        log_weight = map_texts(
            docs.sparkSession, model, ImportanceModel.log_weights, "double"
        )
        hash_bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12)
        noise = -F.log(-F.log((hash_bits + 0.5) / 2.0**52))
        scored = docs.select(
            "doc_id", log_weight.alias("log_weight"), noise.alias("noise")
        )
        keys, metrics = store_step(
            scored.selectExpr(
                "doc_id", "log_weight", "log_weight + noise AS gumbel_key"
            ),
            weighed=F.count("gumbel_key"),
        )
        count = metrics["weighed"]
        sample_size = round(share * metrics["weighed"])
        threshold = (
            value_at_rank(keys, "gumbel_key", count, count - sample_size + 1)
            if sample_size
            else np.inf
        )
        return cls(docs, threshold, keys, log_weight + noise)

    @property
    def decisions(self) -> DataFrame:
        """The ``doc_id``, ``log_weight``, ``gumbel_key`` and ``kept`` flag of every row."""
        is_sampled = F.col("gumbel_key") >= self.threshold
        return self._keys.withColumn("kept", F.coalesce(is_sampled, F.lit(False)))

    @property
    def kept(self) -> DataFrame:
        """The sampled documents. Weights are recomputed to avoid shuffling the texts."""
        return self.docs.filter(self._key >= self.threshold)


def resample_like_labelled(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_target_docs: int = MAX_TARGET_DOCS,
    seed: int = 0,
) -> Resample:
    """Sample documents similar to those whose ``quality`` in ``labels`` is 1.

    Labels are deduplicated, and ignored unless they are 0 or 1 and match a row of ``docs``. The
    same label table therefore works for any subset of a corpus, including an already cleaned one.
    ``share`` defaults to the fraction of valid labels that are 1, or to 1 if no labels are valid.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    )
    matched_labels, metrics = store_step(
        valid_labels.join(
            docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
        ),
        good=F.expr("count_if(quality = 1)"),
        total=F.count("*"),
    )
    if share is None:
        share = metrics["good"] / metrics["total"] if metrics["total"] else 1
    positive_ids = matched_labels.filter("quality = 1").select("doc_id")
    target_ids = bounded_sample(
        positive_ids, "doc_id", metrics["good"], max_target_docs
    )
    target_docs = docs.select("doc_id", "text").join(
        F.broadcast(target_ids), "doc_id", "left_semi"
    )
    return Resample.of(docs, ImportanceModel.fit(target_docs, docs), share, seed)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each word, and per-text offsets."""
    words = Texts.of(texts).words(punctuation=True)

    def lag_hashes(hashes: np.ndarray) -> np.ndarray:
        shifted = np.insert(hashes, 0, 0)
        shifted[words.bounds] = 0
        return shifted[:-1]

    unigrams = np.where(
        words.hashes == lag_hashes(words.hashes), GOLDEN_GAMMA, words.hashes
    )
    bigrams = combine_hashes(lag_hashes(unigrams), unigrams)
    shift = 64 - BUCKET_BITS
    return (
        (unigrams >> shift).view(np.int64),
        (bigrams >> shift).view(np.int64),
        words.bounds,
    )


def _count_features(docs: DataFrame) -> np.ndarray:
    num_buckets = 1 << BUCKET_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches):
            unigrams, bigrams, _ = _hash_features(batch["text"])
            counts += np.bincount(
                np.concatenate([unigrams, bigrams]), minlength=num_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(sanitised_text()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    nonzero_buckets, counts = (
        partial_counts.groupBy("bucket").sum("count").toArrow().columns
    )
    return np.bincount(nonzero_buckets.to_numpy(), counts.to_numpy(), num_buckets)
