"""Vectorised splitting of a batch of texts into hashed words and shingles."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
)

_SPACE, _PUNCTUATION, _LETTER, _IDEOGRAPH = range(4)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words or shingles, stored as 64-bit ``hashes`` with start and end byte offsets.

    The entries of text ``i`` run from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> "Words":
        """Return all shingles of ``size`` words within each text. Shorter texts produce none."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        indices = concat_ranges(self.bounds[:-1], counts)
        n_windows = max(len(self.hashes) - size + 1, 0)
        hashes = combine_hashes(
            *(self.hashes[shift : shift + n_windows] for shift in range(size))
        )
        ends = self.ends[indices + size - 1]
        return Words(
            hashes[indices], self.starts[indices], ends, lengths_to_offsets(counts)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


@dataclass(frozen=True)
class Texts:
    """A batch of texts as concatenated UTF-8 bytes. Text ``i`` starts at offset ``bounds[i]``."""

    utf8: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow string array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    @property
    def bytes(self) -> np.ndarray:
        """The UTF-8 buffer as a ``uint8`` array."""
        return np.frombuffer(self.utf8, np.uint8)

    def is_trailing(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.bytes & 0xC0 == 0x80

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` in the buffer to character offsets within the given texts."""
        trailing = np.flatnonzero(self.is_trailing())
        starts = self.bounds[text_indices]
        return (
            offsets
            - starts
            - trailing.searchsorted(offsets)
            + trailing.searchsorted(starts)
        )

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return each byte's character class, calling ``classify`` once per distinct character."""
        ascii_classes = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        classes = np.frombuffer(self.utf8.translate(ascii_classes), np.uint8).copy()
        offsets = np.flatnonzero(self.bytes >= 128)
        non_ascii = self.bytes[offsets]
        code_points = np.frombuffer(
            non_ascii.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lookup = np.bincount(code_points)
        distinct = np.flatnonzero(lookup)
        lookup[distinct] = [
            classify(chr(code_point)) for code_point in distinct.tolist()
        ]
        classes[offsets] = lookup[code_points][np.cumsum(non_ascii >= 0xC0) - 1]
        return classes

    def changes(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes where a text starts or the class changes, plus a final True."""
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.bounds] = True
        return is_boundary

    def between_spaces(self) -> Words:
        """Split the texts on ASCII whitespace."""
        is_non_space = (self.bytes != ord(" ")) & (
            (self.bytes < 0x09) | (self.bytes > 0x0D)
        )
        return self._words(self.changes(is_non_space), is_non_space)

    def words(self, punctuation: bool = False) -> Words:
        """Extract alphanumeric runs, and also runs of other symbols if ``punctuation`` is set.

        In scripts that are written without spaces, each ideograph is a word.
        """
        classes = self.classes(_classify_character)
        is_boundary = self.changes(classes)
        is_boundary[:-1] |= (classes == _IDEOGRAPH) & ~self.is_trailing()
        return self._words(
            is_boundary, classes >= (_PUNCTUATION if punctuation else _LETTER)
        )

    def _words(self, is_boundary: np.ndarray, is_word_byte: np.ndarray) -> Words:
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return Words(
            self._hashes(starts, ends), starts, ends, starts.searchsorted(self.bounds)
        )

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each word by summing its 8-byte block hashes, salted by distance from its end."""
        blocks = np.ndarray(len(self.utf8), "<u8", self.utf8 + bytes(8), strides=1)

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            masked = blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(masked + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = starts[word_indices] + 8 * concat_ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        np.add.at(
            hashes, word_indices, hash_blocks(offsets, ends[word_indices] - offsets)
        )
        return hashes


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    return _SPACE if character.isspace() else _PUNCTUATION
