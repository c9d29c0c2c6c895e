"""Sequence alignment using a banded, bit-parallel longest common subsequence (LCS) algorithm."""

import math

import numpy as np

_STRIPE_SIZE = 256
_INITIAL_SLACK = 32


def alignment_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Return the LCS similarity of two sequences: ``lcs / (len(a) + len(b) - lcs)``.

    This is one minus the normalised indel distance (Li and Liu, 2007). It equals the Jaccard
    similarity if the shared items appear in the same order, and is lower otherwise. The result is
    exact at or above ``threshold``; a lower value only indicates that the threshold was not met.
    """
    total_length = len(a) + len(b)
    lcs_length = _lcs_length(
        *sorted([a, b], key=len), min_aligned_items(threshold, total_length)
    )
    return lcs_length / (total_length - lcs_length)


def min_aligned_items(threshold: float, total_length: int) -> int:
    """Return the minimum LCS length to reach ``threshold``, given the combined sequence length."""
    return math.ceil(total_length * threshold / (1 + threshold) - 1e-9)


def _lcs_length(shorter: np.ndarray, longer: np.ndarray, min_length: int) -> int:
    """Compute the LCS length. The result is only guaranteed exact at or above ``min_length``.

    The band widens until no alignment outside it could affect the outcome (Ukkonen, 1985).
    """
    items, counts = np.unique(shorter, return_counts=True)
    sorted_longer = np.sort(longer)
    counts_in_longer = sorted_longer.searchsorted(
        items, "right"
    ) - sorted_longer.searchsorted(items)
    upper_bound = int(np.minimum(counts, counts_in_longer).sum())
    if upper_bound < min_length:
        return upper_bound
    slack = _INITIAL_SLACK
    while True:
        length = _banded_lcs_length(shorter.tolist(), longer.tolist(), slack)
        if length == upper_bound or len(shorter) - slack <= max(length + 1, min_length):
            return length
        slack = min(4 * slack, len(shorter) - min_length)


def _banded_lcs_length(rows: list[int], columns: list[int], slack: int) -> int:
    """Compute the LCS length in a band covering all alignments that skip at most ``slack`` rows.

    ``state`` has one bit per column from ``low`` to ``high``, which is 0 where the LCS length
    increases (Hyyrö, 2004). The band advances after each stripe of rows.
    """
    max_offset = len(columns) - len(rows) + slack
    state = prefix_lcs = low = high = 0
    for start in range(0, len(rows), _STRIPE_SIZE):
        stripe = rows[start : start + _STRIPE_SIZE]
        shift = max(start - slack, 0) - low
        new_high = min(start + len(stripe) + max_offset, len(columns))
        state |= (1 << new_high - low) - (1 << high - low)
        prefix_lcs += shift - (state & (1 << shift) - 1).bit_count()
        state = state >> shift
        low = low + shift
        high = new_high

        match_masks = dict.fromkeys(stripe, 0)
        for offset, item in enumerate(columns[low:high]):
            if item in match_masks:
                match_masks[item] |= 1 << offset
        for item in stripe:
            matches = state & match_masks[item]
            state = (state + matches) | (state - matches)
        state &= (1 << high - low) - 1
    return prefix_lcs + high - low - state.bit_count()
