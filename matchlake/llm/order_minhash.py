"""Order MinHash sketches of texts (Marçais et al., 2019).

A k-mer is a sequence of k consecutive words, labelled with its occurrence index in the text. Each
band selects the few labelled k-mers with the smallest hashes and keeps them in text order. Two
texts therefore collide in a band only if they contain the same k-mer occurrences in the same order.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    offsets_to_row_indices,
    permutation_multipliers,
)
from matchlake.llm.words import Texts, Words

_HASH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class OrderMinHash:
    """Hashes a text into ``bands`` LSH buckets, each from ``minima`` k-mers of ``words`` words.

    Texts with similarity s share a bucket with probability about 1 - (1 - s^minima)^bands. With the
    defaults, that is 0.999997 at s = 0.8 and 0.04 at s = 0.2.
    """

    words: int = 5
    minima: int = 4
    bands: int = 24

    def kmers(self, texts: pa.Array) -> Words:
        """Return k-mers of the lower-cased words, padding short or empty texts to one k-mer."""
        words = Texts.of(pc.utf8_lower(texts)).between_spaces()
        pad_lengths = np.maximum(self.words - np.diff(words.bounds), 0)
        pad_positions = np.repeat(words.bounds[1:], pad_lengths)
        padded = (
            np.insert(column, pad_positions, 0)
            for column in (words.hashes, words.starts, words.ends)
        )
        return Words(*padded, words.bounds + lengths_to_offsets(pad_lengths)).shingles(
            self.words
        )

    def labelled_kmers(self, texts: pa.Array) -> Words:
        """Return k-mers hashed with their occurrence index, so repeats in a text are distinct."""
        kmers = self.kmers(texts)
        text_kmer_keys = kmers.hashes + offsets_to_row_indices(kmers.bounds).view(
            np.uint64
        )
        order = np.argsort(text_kmer_keys, kind="stable")
        sorted_keys = text_kmer_keys[order]
        positions = np.arange(len(order), dtype=np.uint64)
        is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        occurrences = np.empty_like(positions)
        occurrences[order] = positions - np.maximum.accumulate(positions * is_first)
        return replace(kmers, hashes=combine_hashes(kmers.hashes, occurrences))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's k-mer count (``kmers``) and LSH ``buckets``."""
        kmers = self.labelled_kmers(texts)
        multipliers = permutation_multipliers(self.bands)
        signatures = np.zeros((self.minima, len(texts), self.bands), np.uint64)
        for text_index, (start, end) in enumerate(pairwise(kmers.bounds.tolist())):
            text_kmers = kmers.hashes[start:end]
            num_minima = min(self.minima, len(text_kmers))
            batch_size = max(_HASH_BATCH_SIZE // len(text_kmers), 1)
            for band in range(0, self.bands, batch_size):
                hashes = multipliers[band : band + batch_size, None] * text_kmers
                min_indices = np.sort(
                    hashes.argpartition(num_minima - 1)[:, :num_minima]
                )
                signatures[:num_minima, text_index, band : band + batch_size] = (
                    text_kmers[min_indices].T
                )
        buckets = combine_hashes(multipliers, *signatures).view(np.int64).ravel()
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, buckets
        )
        return pa.StructArray.from_arrays(
            [np.diff(kmers.bounds), bucket_lists], ["kmers", "buckets"]
        )
