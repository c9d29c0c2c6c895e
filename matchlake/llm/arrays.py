"""NumPy helpers for hashing and for ragged arrays stored as flat values plus row offsets."""

from dataclasses import dataclass

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection whose output bits depend on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine several 64-bit columns into one order-dependent hash per row."""
    combined = columns[0]
    for column in columns[1:]:
        combined = combined * GOLDEN_GAMMA + column
    return mix64(combined)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers that each define a different permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return prefix sums from 0: the start offset of each row, then the end of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each row, returning 0 for empty rows."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


@dataclass(frozen=True)
class Postings:
    """An inverted index that maps each key to any number of values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "Postings":
        """Build the index from parallel arrays of keys and values."""
        order = np.argsort(keys, kind="stable")
        return cls(keys[order], values[order])

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and the value of every match."""
        starts = np.searchsorted(self.keys, probes, "left")
        counts = np.searchsorted(self.keys, probes, "right") - starts
        return (
            np.repeat(np.arange(len(probes)), counts),
            self.values[concat_ranges(starts, counts)],
        )


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter: no false negatives, and a false positive rate of at most 1/32."""

    marks: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Sieve":
        """Build the filter as a bitmap indexed by the leading bits of each hash."""
        prefix_bits = max(len(hashes).bit_length() + 5, 18)
        bitmap = np.zeros(1 << prefix_bits, bool)
        bitmap[hashes >> (64 - prefix_bits)] = True
        return cls(bitmap, 64 - prefix_bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is False for hashes that are definitely not in the set."""
        return self.marks[(hashes >> self.shift).view(np.int64)]
