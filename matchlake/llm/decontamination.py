"""Detect benchmark contamination in training text with sliding-window matching.

For each item size, a window of that size slides over the text word by word. An inverted index of
the items' shingles finds every item with enough overlap, and each candidate is verified by the
exact weighted Jaccard similarity of the two bags of shingles. Shingles are weighted by the byte
length of their words, which downweights runs of short common words. Case and punctuation are
ignored. If a radius is given, items are instead looked up by the Hamming distance of their SimHash
fingerprints.

The fraction of a window's weight that occurs anywhere in the benchmark is an upper bound on its
similarity to any item. Windows that fail this bound are pruned before fingerprinting, which does
not affect the results.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    Postings,
    Sieve,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from matchlake.llm.batches import BroadcastModel, map_texts, slice_batches
from matchlake.llm.corpus import (
    filter_by_row_keys,
    row_key,
    get_column_type,
    sanitised_text,
)
from matchlake.llm.hamming import BITS, HammingIndex
from matchlake.llm.words import Texts, Words
from matchlake.operators.joins import union_by_name
from matchlake.operators.sequences import Sequences
from matchlake.sources.workspace import store

SHINGLE_WORDS = 3

# The benchmark is broadcast in parts of about this size, and the corpus is scanned once per part.
PART_BYTES = 16 << 20

_ROW_BYTES = 32
_WINDOWS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class MatchThresholds:
    """The maximum Hamming distance and minimum similarity for a window to match an item.

    Without a radius, every window that meets the similarity threshold is found. Setting a radius
    misses some edited copies, but never an exact copy.
    """

    radius: int | None = None
    similarity: float = 0.6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    The output has ``doc_id``, ``item_id``, and the best window's ``similarity``, Hamming
    ``distance``, and ``start`` and ``end`` code point offsets. Ties go to the first window. A text
    shorter than an item is treated as one window. Texts and items that are null or under three
    words never match. Duplicate documents produce duplicate rows, but items are deduplicated.
    """
    keyed_docs = docs.select(F.col("doc_id").alias("row"), sanitised_text())
    leaks = _scan_for_leaks(
        keyed_docs, _split_benchmark(benchmark, part_bytes), thresholds
    )
    return leaks.withColumnRenamed("row", "doc_id")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` finds a benchmark item.

    A single-part benchmark is applied as a map-side filter, so nothing is shuffled however many
    rows are contaminated. Otherwise, contaminated row keys are found per part and anti-joined.
    """
    parts = _split_benchmark(benchmark, part_bytes)
    if len(parts) == 1:
        index = ItemIndex(parts[0].toArrow(), thresholds)
        return docs.filter(
            ~map_texts(docs.sparkSession, index, ItemIndex.occurs_in, "boolean")
        )
    keyed_docs = docs.select(row_key().alias("row"), sanitised_text())
    contaminated_keys = (
        _scan_for_leaks(keyed_docs, parts, thresholds).select("row").distinct()
    )
    return filter_by_row_keys(docs, store(contaminated_keys), "left_anti")


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the distinct items into parts that exceed ``part_bytes`` by less than one item."""
    items = benchmark.select("item_id", sanitised_text()).distinct()
    item_bytes = F.octet_length("text") + _ROW_BYTES
    n_parts = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / part_bytes)
    if n_parts <= 1:
        return [items]
    items = store(
        Sequences.of(items, [], ["item_id", "text"])
        .running_sums(filled=item_bytes)
        .rows
    )
    part = F.expr(f"(filled - 1) div {part_bytes}")
    return [items.filter(part == index) for index in range(n_parts)]


def _scan_for_leaks(
    keyed_docs: DataFrame, parts: list[DataFrame], thresholds: MatchThresholds
) -> DataFrame:
    schema = (
        f"row {get_column_type(keyed_docs, 'row')}, item_id {get_column_type(parts[0], 'item_id')},"
        " similarity double, distance long, start long, end long"
    )

    def scan_part(items: DataFrame) -> DataFrame:
        broadcast_index = BroadcastModel(
            keyed_docs.sparkSession, ItemIndex(items.toArrow(), thresholds)
        )

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(broadcast_index.load().scan, slice_batches(batches))

        return keyed_docs.mapInArrow(scan_batches, schema)

    if len(parts) == 1:
        return scan_part(parts[0])
    return union_by_name(store(scan_part(items)) for items in parts)


@dataclass(frozen=True)
class WeightedShingles:
    """The shingles of a batch of texts, with their weights."""

    texts: Texts
    shingles: Words
    weights: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "WeightedShingles":
        """Shingle the lower-cased words of ``strings``."""
        texts = Texts.of(pc.utf8_lower(strings))
        words = texts.words()
        shingles = words.shingles(SHINGLE_WORDS)
        starts = concat_ranges(words.bounds[:-1], np.diff(shingles.bounds))
        cum_bytes = lengths_to_offsets(words.ends - words.starts)
        return cls(
            texts, shingles, cum_bytes[starts + SHINGLE_WORDS] - cum_bytes[starts]
        )

    def votes(self, positions: np.ndarray) -> np.ndarray:
        """Return per-bit prefix sums, from 0, of the weighted SimHash votes at ``positions``."""
        bits = np.unpackbits(self.shingles.hashes[positions].view(np.uint8)).reshape(
            -1, BITS
        )
        votes = np.zeros((len(positions) + 1, BITS), np.int32)
        votes[1:] = (2 * bits.view(np.int8) - 1) * self.weights[positions, None].astype(
            np.int32
        )
        return np.cumsum(votes, axis=0, out=votes)

    def bag(self, start: int, end: int) -> Counter[int]:
        """Return the total weight of each shingle in the window ``[start, end)``."""
        bag: Counter[int] = Counter()
        hashes = self.shingles.hashes[start:end]
        weights = self.weights[start:end]
        for shingle, weight in zip(hashes.tolist(), weights.tolist()):
            bag[shingle] = bag.get(shingle, 0) + weight
        return bag


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """Pack each row of votes into a SimHash fingerprint, setting the bits with a positive total."""
    return np.packbits(votes > 0).view(np.uint64)


class ItemIndex:
    """An index of one benchmark part, by shingle or, given a radius, by size and fingerprint."""

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        self._ids = items["item_id"].combine_chunks()
        self._items = WeightedShingles.of(items["text"].combine_chunks())
        self._known = Sieve.of(self._items.shingles.hashes)
        self._similarity = thresholds.similarity
        self._radius = thresholds.radius
        offsets = self._items.shingles.bounds
        self._sizes, self._by_size = np.diff(offsets), {}
        self._prints = np.zeros(len(items), np.uint64)
        for size in np.unique(self._sizes[self._sizes > 0]).tolist():
            self._by_size[size] = indices = np.flatnonzero(self._sizes == size)
            votes = (
                self._items.votes(start + np.arange(size))[-1]
                for start in offsets[indices]
            )
            self._prints[indices] = np.concatenate(
                [fingerprints(item_votes) for item_votes in votes]
            )
        if self._radius is None:
            pairs = np.c_[
                self._items.shingles.hashes.view(np.int64),
                offsets_to_row_indices(offsets),
            ]
            hashes, item_indices = np.unique(pairs, axis=0).T
            self._by_shingle = Postings.of(hashes.astype(np.uint64), item_indices)
            self._weights = row_sums(self._items.weights, offsets)
        else:
            self._by_print = {
                size: HammingIndex.of(self._prints[indices], self._radius)
                for size, indices in self._by_size.items()
            }

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best window for each text in ``batch`` and each item that it contains."""
        docs = WeightedShingles.of(batch["text"])
        best, item_bags = {}, {}
        for text, item, start, end, distance in self._candidates(docs):
            if best.get((text, item), [0])[0] == 1:
                continue
            if item not in item_bags:
                item_bags[item] = self._items.bag(
                    *self._items.shingles.bounds[item : item + 2]
                )
            window_bag = docs.bag(start, end)
            intersection = (window_bag & item_bags[item]).total()
            similarity = intersection / (
                window_bag.total() + item_bags[item].total() - intersection
            )
            if (
                similarity >= self._similarity
                and similarity > best.get((text, item), [0])[0]
            ):
                best[text, item] = similarity, distance, start, end

        matches = np.array(
            [(*pair, *rest) for pair, (_, *rest) in best.items()], np.int64
        )
        texts, items, distances, starts, ends = matches.reshape(-1, 5).T
        return pa.record_batch(
            {
                "row": batch["row"].take(texts),
                "item_id": self._ids.take(items),
                "similarity": np.array([window[0] for window in best.values()], float),
                "distance": distances,
                "start": docs.texts.code_points(texts, docs.shingles.starts[starts]),
                "end": docs.texts.code_points(texts, docs.shingles.ends[ends - 1]),
            }
        )

    def occurs_in(self, texts: pa.Array) -> pa.Array:
        """Return whether each text contains any benchmark item."""
        rows = np.arange(len(texts))
        leaks = self.scan(pa.record_batch({"row": rows, "text": texts}))
        return pa.array(np.isin(rows, leaks["row"].to_numpy()))

    def _candidates(self, docs: WeightedShingles) -> Iterator[list[int]]:
        """Yield ``[text, item, start, end, distance]`` for each window that may match an item."""
        if not self._by_size:
            return
        shingles = docs.shingles
        offsets = docs.shingles.bounds
        # A window has enough known weight if and only if its end margin is at least its start margin.
        is_known = self._known.may_hold(shingles.hashes)
        cum_margin = lengths_to_offsets(
            docs.weights * (1000 * is_known - int(1000 * self._similarity))
        )
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        min_ends = np.minimum(np.arange(offsets[-1]) + min(self._by_size), text_ends)
        suffix_max = np.maximum.accumulate(cum_margin[::-1])[::-1]
        candidate_starts = np.flatnonzero(suffix_max[min_ends] >= cum_margin[:-1])

        for batch_start in range(0, len(candidate_starts), _WINDOWS_AT_ONCE):
            starts = candidate_starts[batch_start : batch_start + _WINDOWS_AT_ONCE]
            texts = shingles.text_of(starts)
            limits = text_ends[starts]
            max_ends = np.minimum(starts + max(self._by_size), limits)
            run_lengths = (
                np.minimum(max_ends, np.append(starts[1:], max_ends[-1])) - starts
            )
            votes = docs.votes(concat_ranges(starts, run_lengths))
            vote_rows = lengths_to_offsets(run_lengths)
            if self._radius is None:
                items, idx, sizes = self._overlapping(
                    docs, starts, concat_ranges(starts, run_lengths)
                )
                simhashes = fingerprints(
                    votes[vote_rows[idx] + sizes] - votes[vote_rows[idx]]
                )
                distances = np.bitwise_count(simhashes ^ self._prints[items])
                yield from np.c_[
                    texts[idx], items, starts[idx], starts[idx] + sizes, distances
                ].tolist()
                continue
            for size, items in self._by_size.items():
                hamming_index = self._by_print[size]
                ends = np.minimum(starts + size, limits)
                is_window = (ends - starts == size) | (starts == offsets[texts])
                idx = np.flatnonzero(
                    is_window & (cum_margin[ends] >= cum_margin[starts])
                )
                simhashes = fingerprints(
                    votes[vote_rows[idx] + ends[idx] - starts[idx]]
                    - votes[vote_rows[idx]]
                )
                probes, neighbours = hamming_index.near(simhashes)
                idx = idx[probes]
                distances = np.bitwise_count(
                    simhashes[probes] ^ hamming_index.fingerprints[neighbours]
                )
                yield from np.c_[
                    texts[idx], items[neighbours], starts[idx], ends[idx], distances
                ].tolist()

    def _overlapping(
        self, docs: WeightedShingles, window_starts: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, ``window_starts`` index and size of candidate windows over ``positions``.

        A window's intersection with an item is at most the weight of its shingles found in the item.
        """
        probes, items = self._by_shingle.find(docs.shingles.hashes[positions])
        stride = len(docs.weights) + self._sizes.max()
        hits = np.sort(items * stride + positions[probes])
        items, positions = np.divmod(hits, stride)
        cum_hit_weights = lengths_to_offsets(docs.weights[positions])
        sizes = self._sizes[items]

        # Generate each window from its first hit only, and only if enough hit weight follows.
        max_overlap = (
            cum_hit_weights[hits.searchsorted(hits + sizes)] - cum_hit_weights[:-1]
        )
        lookback = np.minimum(sizes, np.diff(hits, prepend=-stride))
        first_idx = window_starts.searchsorted(positions - lookback, "right")
        counts = window_starts.searchsorted(positions, "right") - first_idx
        counts *= max_overlap / self._weights[items] >= self._similarity
        hit_idx = np.repeat(np.arange(len(hits)), counts)
        window_idx = concat_ranges(first_idx, counts)

        items = items[hit_idx]
        starts = window_starts[window_idx]
        offsets = docs.shingles.bounds
        texts = docs.shingles.text_of(starts)
        cum_weights = lengths_to_offsets(docs.weights)
        ends = np.minimum(starts + sizes[hit_idx], offsets[texts + 1])
        is_window = (ends - starts == sizes[hit_idx]) | (starts == offsets[texts])
        intersection = (
            cum_hit_weights[hits.searchsorted(items * stride + ends)]
            - cum_hit_weights[hit_idx]
        )
        intersection = np.minimum(intersection, self._weights[items])
        union = (
            cum_weights[ends]
            - cum_weights[starts]
            + self._weights[items]
            - intersection
        )
        is_candidate = is_window & (intersection / union >= self._similarity)
        return (
            items[is_candidate],
            window_idx[is_candidate],
            (ends - starts)[is_candidate],
        )
