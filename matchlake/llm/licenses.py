"""Detect licence notices anywhere in a text using MinHash LSH over sliding windows.

Notices are grouped by length, and each group's window size and stride ensure that any occurrence
fits entirely in one window. This gives a lower bound on the Jaccard similarity between notice and
window, and each group uses enough bands to make a collision at that bound nearly certain. Candidate
notices are verified by counting exactly how many of their shingles the window contains.

Case, punctuation and line breaks are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    Postings,
    Sieve,
    lengths_to_offsets,
    combine_hashes,
    permutation_multipliers,
    concat_ranges,
)
from matchlake.llm.batches import map_texts
from matchlake.llm.notices import NOTICES, TERMS, Notice
from matchlake.llm.words import Texts, Words

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

# Maximum length of an occurrence relative to its notice, to allow for inserted words.
WINDOW_FACTOR = 1.25

# Size limit for the notices, which are broadcast. All common licence texts together are far smaller.
MAX_NOTICE_BYTES = 16 << 20

_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES_SCHEMA = "array<struct<license string, terms string, containment double, start long, end long>>"


class _Match(NamedTuple):
    containment: float
    shared: int
    notice: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    containment: float = 0.8,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses``, strictest ``terms`` and ``matches``.

    A notice matches when a window contains at least the fraction ``containment`` of its shingles.
    A match is missed with probability at most ``false_negative_rate``. Each match has a license,
    terms, containment, and start and end offsets in code points. Overlaps are resolved by highest
    containment, then most shared shingles, then order in ``notices``.

    Texts with no match, including null texts, get empty lists and null terms. Duplicate rows
    produce duplicate results. No shuffle is required.
    """
    index = NoticeIndex(notices, containment, false_negative_rate)
    matches = map_texts(docs.sparkSession, index, NoticeIndex.scan, _MATCHES_SCHEMA)
    known_terms = F.array_intersect(F.lit(list(TERMS)), "matches.terms")
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.get(F.concat(known_terms, "matches.terms"), 0).alias("terms"),
        "matches",
    )


class NoticeIndex:
    """A MinHash LSH index of licence notices."""

    def __init__(
        self, notices: Sequence[Notice], containment: float, false_negative_rate: float
    ):
        notice_texts = pa.array([notice.wording for notice in notices], pa.string())
        if notice_texts.nbytes > MAX_NOTICE_BYTES:
            raise ValueError(
                "Too many notices for one scan; scan for them in several parts"
            )
        shingles = _build_shingles(notice_texts)[1]
        by_span = defaultdict(dict)
        for notice_idx, notice in enumerate(notices):
            hashes = shingles.hashes[
                shingles.bounds[notice_idx] : shingles.bounds[notice_idx + 1]
            ]
            if not len(hashes):
                raise ValueError(f"{notice} has fewer than {SHINGLE_WORDS} words")
            by_span[2 ** math.ceil(math.log2(len(hashes) * WINDOW_FACTOR))][
                notice_idx
            ] = np.unique(hashes)
        self.notices = tuple(notices)
        self.groups = [
            _Group.of(*group, containment, false_negative_rate)
            for group in by_span.items()
        ]

    def scan(self, strings: pa.Array) -> pa.Array:
        """Return the list of matches for each text, ordered by start offset."""
        texts, shingles = _build_shingles(strings)
        matches_by_text = defaultdict(set)
        for group in self.groups:
            for text_idx, match in group.matches(shingles):
                matches_by_text[text_idx].add(match)
        best_matches = [
            (i, match)
            for i in matches_by_text
            for match in _remove_overlaps(matches_by_text[i])
        ]
        positions = np.array(
            [(i, *match[-2:]) for i, match in best_matches], int
        ).reshape(-1, 3)
        spans = texts.code_points(positions[:, :1], positions[:, 1:]).tolist()
        results = [[] for _ in range(len(strings))]
        for (text_idx, match), span in zip(best_matches, spans):
            notice = self.notices[match.notice]
            results[text_idx].append(
                (notice.license, notice.terms, match.containment, *span)
            )
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))


@dataclass(frozen=True)
class _Group:
    """An LSH table for notices of similar length.

    Windows are three strides wide, so any span of up to two strides fits within one window.
    """

    stride: int
    bands: int
    shingles: dict[int, frozenset[int]]
    needed: dict[int, int]
    known: Sieve
    table: Postings

    @classmethod
    def of(
        cls,
        span: int,
        notices: dict[int, np.ndarray],
        containment: float,
        false_negative_rate: float,
    ) -> "_Group":
        stride = span // 2
        min_shared = {
            k: math.ceil(containment * len(hashes) - 1e-9)
            for k, hashes in notices.items()
        }
        min_jaccard = min(
            min_shared[k] / (3 * stride + len(hashes) - min_shared[k])
            for k, hashes in notices.items()
        )
        num_bands = math.ceil(
            math.log(false_negative_rate) / math.log1p(-(min_jaccard**ROWS_PER_BAND))
        )
        keys = np.concatenate(
            [_band_keys(hashes, num_bands) for hashes in notices.values()]
        )
        return cls(
            stride,
            num_bands,
            {
                notice_idx: frozenset(hashes.tolist())
                for notice_idx, hashes in notices.items()
            },
            min_shared,
            Sieve.of(np.concatenate(list(notices.values()))),
            Postings.of(keys, np.repeat(list(notices), num_bands)),
        )

    def matches(self, shingles: Words) -> Iterator[tuple[int, _Match]]:
        for text_idx, start, end in self._windows(shingles):
            window = shingles.hashes[start:end]
            _, candidates = self.table.find(_band_keys(window, self.bands))
            window_hashes = window.tolist()
            for notice_idx in set(candidates.tolist()):
                shared = self.shingles[notice_idx].intersection(window_hashes)
                if len(shared) >= self.needed[notice_idx]:
                    positions = [
                        start + k
                        for k, shingle in enumerate(window_hashes)
                        if shingle in shared
                    ]
                    span = int(shingles.starts[positions[0]]), int(
                        shingles.ends[positions[-1]]
                    )
                    containment = len(shared) / len(self.shingles[notice_idx])
                    yield text_idx, _Match(containment, len(shared), notice_idx, *span)

    def _windows(self, shingles: Words) -> Iterator[tuple[int, int, int]]:
        """Return the windows that may contain enough of the group's shingles to pass verification."""
        counts = -(-np.diff(shingles.bounds) // self.stride)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = shingles.bounds[text_indices] + self.stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.minimum(starts + 3 * self.stride, shingles.bounds[text_indices + 1])
        cumulative_hits = lengths_to_offsets(self.known.may_hold(shingles.hashes))
        is_candidate = cumulative_hits[ends] - cumulative_hits[starts] >= min(
            self.needed.values()
        )
        return zip(
            *(column[is_candidate].tolist() for column in (text_indices, starts, ends))
        )


def _build_shingles(strings: pa.Array) -> tuple[Texts, Words]:
    texts = Texts.of(pc.utf8_lower(strings))
    return texts, texts.words().shingles(SHINGLE_WORDS)


def _band_keys(shingles: np.ndarray, num_bands: int) -> np.ndarray:
    signature = (
        shingles[:, None] * permutation_multipliers(ROWS_PER_BAND * num_bands)
    ).min(axis=0)
    return combine_hashes(*signature.reshape(ROWS_PER_BAND, num_bands))


def _remove_overlaps(matches: set[_Match]) -> list[_Match]:
    min_start = min(match.start for match in matches)
    is_covered = np.zeros(max(match.end for match in matches) - min_start, bool)
    selected_matches = []
    for match in sorted(matches, key=lambda m: (-m.containment, -m.shared, m)):
        span_mask = is_covered[match.start - min_start : match.end - min_start]
        if not span_mask.any():
            span_mask[:] = True
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda m: m.start)
