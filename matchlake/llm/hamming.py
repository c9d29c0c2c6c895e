"""Find all 64-bit fingerprints within a Hamming radius using multi-index hashing."""

from dataclasses import dataclass
from math import comb

import numpy as np

from matchlake.llm.arrays import Postings

BITS = 64


@dataclass(frozen=True)
class HammingIndex:
    """Fingerprints indexed by each of their bit blocks (Norouzi, Punjani and Fleet, 2012).

    If two fingerprints differ in at most ``radius`` bits, one of their ``m`` blocks differs in at
    most ``radius // m``. A search probes all such bit flips per block, so it has no false negatives.
    """

    fingerprints: np.ndarray
    radius: int
    width: int
    changes: np.ndarray
    tables: list[Postings]

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        """Index ``fingerprints`` using the block width that minimises expected probes and hits."""
        width = min(
            (4, 8, 16),
            key=lambda bits: _estimate_lookup_cost(bits, radius, len(fingerprints)),
        )
        values = np.arange(1 << width, dtype=np.uint64)
        flip_masks = values[np.bitwise_count(values) <= radius // (BITS // width)]
        indices = np.arange(len(fingerprints))
        tables = [Postings.of(block, indices) for block in _blocks(fingerprints, width)]
        return cls(fingerprints, radius, width, flip_masks, tables)

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of each distinct pair within the radius."""
        pairs = [np.zeros(0, np.int64)]
        chunk_size = max(
            int(
                (1 << 20)
                / _estimate_lookup_cost(self.width, self.radius, len(self.fingerprints))
            ),
            1,
        )
        for start in range(0, len(queries), chunk_size):
            blocks = _blocks(queries[start : start + chunk_size], self.width)
            for table, block in zip(self.tables, blocks):
                probe_idx, hit_idx = table.find((block[:, None] ^ self.changes).ravel())
                query_idx = start + probe_idx // len(self.changes)
                in_radius = (
                    np.bitwise_count(queries[query_idx] ^ self.fingerprints[hit_idx])
                    <= self.radius
                )
                pairs.append(
                    query_idx[in_radius] * len(self.fingerprints) + hit_idx[in_radius]
                )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.fingerprints))


def _blocks(fingerprints: np.ndarray, width: int) -> list[np.ndarray]:
    return [fingerprints >> shift & (1 << width) - 1 for shift in range(0, BITS, width)]


def _estimate_lookup_cost(width: int, radius: int, num_fingerprints: int) -> float:
    num_blocks = BITS // width
    num_probes = num_blocks * sum(
        comb(width, flips) for flips in range(radius // num_blocks + 1)
    )
    return num_probes * (1 + num_fingerprints / 2**width)
