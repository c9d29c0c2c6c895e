"""Byte-level BPE token counting and encoding, with a fast path for single-token pre-tokens.

The tokenizer splits a text into pre-tokens, roughly words, and merges the bytes of each separately.
Most pre-tokens are in the vocabulary, but that does not guarantee that they encode to one token,
because the merges may segment them differently. Every vocabulary entry is therefore encoded once up
front. Those that encode to themselves go into a lookup table, and only lookup misses are merged.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from matchlake.llm.batches import map_texts, slice_texts
from matchlake.llm.corpus import sanitised_text
from matchlake.llm.words import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokens are deduplicated within batches of this size, so each is merged only once per batch.
SHARING_BYTES = 16 << 20

# Longer pre-tokens would stall the vectorised merge, so the tokenizer encodes them individually.
_MAX_LOCKSTEP_LENGTH = 256

# Contraction suffixes that the pre-tokenizer splits off together with their apostrophe.
_CONTRACTION = re.compile(b"'(?:s|t|re|ve|m|ll|d)")

# A sample letter, digit and symbol. A character that groups with none of them is whitespace.
_CLASS_SAMPLES = "a1!"
_WHITE_SPACE = len(_CLASS_SAMPLES)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer with a lookup table of verified single-token strings (``whole``) and their ids."""

    definition: str
    special: re.Pattern | None
    whole: pa.Array
    whole_ids: np.ndarray
    byte_ids: np.ndarray
    merges: np.ndarray

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` file, by default from ``$TOKENIZER_DIR``, and build the lookup table.

        Raises ``ValueError`` if the tokenizer is not a plain byte-level BPE.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = Tokenizer.from_file(str(path))
        definition = tokenizer.to_str()
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = config["model"]["vocab"]
        symbols = _byte_symbols()
        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        verified_tokens = {
            string.translate(symbol_to_byte).encode("latin-1"): token_id
            for string, token_id in vocab.items()
            if [token.id for token in tokenizer.model.tokenize(string)] == [token_id]
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        token_lookup = verified_tokens | special_tokens
        return cls(
            definition,
            (
                re.compile(b"|".join(map(re.escape, longest_first)))
                if special_tokens
                else None
            ),
            pa.array(token_lookup.keys(), pa.binary()),
            np.array(list(token_lookup.values())),
            np.array([vocab[symbol] for symbol in symbols]),
            np.array(
                [
                    (vocab[a], vocab[b], vocab[a + b])
                    for a, b in config["model"]["merges"]
                ]
            ),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        distinct, chunks = self._distinct_pre_tokens(texts)
        lengths = np.diff(self._ids_of(distinct)[1])
        return pa.array(
            np.concatenate(
                [row_sums(lengths[codes], offsets) for codes, offsets in chunks]
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each chunk of texts."""
        distinct, chunks = self._distinct_pre_tokens(texts)
        ids, offsets = self._ids_of(distinct)
        for codes, text_offsets in chunks:
            starts = offsets[codes]
            lengths = offsets[codes + 1] - starts
            yield ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[
                text_offsets
            ]

    def _distinct_pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, list[tuple]]:
        """Return the distinct pre-tokens, and each chunk's dictionary codes and text offsets."""
        pre_tokens, offsets = zip(
            *(self._pre_tokens(Texts.of(chunk)) for chunk in slice_texts(texts))
        )
        encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        codes = np.split(
            encoded.indices.to_numpy(), np.cumsum([len(chunk) for chunk in pre_tokens])
        )
        return encoded.dictionary, list(zip(codes, offsets))

    def _pre_tokens(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split all texts into pre-tokens with a vectorised equivalent of the tokenizer's regex."""
        classes = texts.classes(_classify_character)
        is_boundary = texts.changes(classes)
        special_spans = [
            match.span()
            for start, end in (pairwise(texts.bounds.tolist()) if self.special else ())
            for match in self.special.finditer(texts.utf8, start, end)
        ]
        segment_offsets = np.union1d(texts.bounds, np.array(special_spans, np.int64))

        # Split off the last whitespace character before a word. If it is a space, it joins the word.
        is_whitespace = classes == _WHITE_SPACE
        follows_whitespace = np.zeros_like(is_boundary)
        follows_whitespace[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
        follows_whitespace[segment_offsets] = False
        last_whitespace = np.flatnonzero(follows_whitespace) - 1
        is_continuation = texts.is_trailing()
        while (is_mid_character := is_continuation[last_whitespace]).any():
            last_whitespace -= is_mid_character
        is_boundary[last_whitespace] = is_boundary[segment_offsets] = True
        is_boundary[1:] &= ~(follows_whitespace[1:] & (texts.bytes == ord(" ")))

        apostrophes = np.flatnonzero(is_boundary[:-1] & (texts.bytes == ord("'")))
        segment_ends = segment_offsets[
            segment_offsets.searchsorted(apostrophes, "right")
        ]
        for start, segment_end in zip(apostrophes.tolist(), segment_ends.tolist()):
            if match := _CONTRACTION.match(texts.utf8, start, segment_end):
                is_boundary[start + 1], is_boundary[match.end()] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(texts.utf8),
        ]
        pre_tokens = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return pre_tokens, offsets.searchsorted(texts.bounds)

    def _ids_of(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct pre-tokens and return their flattened token ids and offsets."""
        lookup_indices = pc.index_in(pre_tokens, self.whole).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pre_tokens).to_numpy() > _MAX_LOCKSTEP_LENGTH
        hits = np.flatnonzero(lookup_indices >= 0)
        encoded = [(hits, self.whole_ids[lookup_indices[hits]])]
        for mask, merge in [
            (~is_long, self._merge_in_step),
            (is_long, self._merge_singly),
        ]:
            misses = np.flatnonzero(mask & (lookup_indices < 0))
            if len(misses):
                encoded += [
                    (misses[rows], ids) for rows, ids in merge(pre_tokens.take(misses))
                ]
        rows, ids = map(np.concatenate, zip(*encoded))
        ordered_ids = ids[np.argsort(rows, kind="stable")].astype("<u4")
        return ordered_ids, lengths_to_offsets(np.bincount(rows))

    def _merge_in_step(
        self, pre_tokens: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one BPE merge per pre-token in each vectorised step, yielding those that finish."""
        left, right, merged = self.merges.T
        pair_index = pd.Index(left << 32 | right)
        packed = Texts.of(pre_tokens)
        for start in range(0, len(pre_tokens), 1 << 13):
            offsets = packed.bounds[start : start + (1 << 13) + 1]
            ids = self.byte_ids[packed.bytes[offsets[0] : offsets[-1]]]
            rows = start + offsets_to_row_indices(offsets)
            lengths = np.diff(offsets)
            while len(ids):
                ends = np.cumsum(lengths)
                ranks = pair_index.get_indexer(ids << 32 | np.roll(ids, -1)).view(
                    np.uint64
                )
                ranks[ends - 1] = len(merged)
                positions = np.arange(len(ids), dtype=np.uint64)
                best_merges = np.minimum.reduceat(
                    ranks << 32 | positions, ends - lengths
                )
                can_merge = best_merges >> 32 < len(merged)
                is_active = np.repeat(can_merge, lengths)
                yield rows[~is_active], ids[~is_active]
                rank, position = np.divmod(
                    best_merges[can_merge].view(np.int64), 1 << 32
                )
                ids[position], is_active[position + 1] = merged[rank], False
                ids = ids[is_active]
                rows = rows[is_active]
                lengths = lengths[can_merge] - 1

    def _merge_singly(
        self, pre_tokens: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        model = Tokenizer.from_str(self.definition).model
        symbols = _byte_symbols()
        for row, pre_token in enumerate(pre_tokens.to_pylist()):
            tokens = model.tokenize(pre_token.decode("latin-1").translate(symbols))
            yield np.full(len(tokens), row), np.array([token.id for token in tokens])


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    Counts match the tokenizer's own with no special tokens added. A special token in the text
    counts as one. Null and empty texts have 0 tokens, and duplicate rows are preserved.
    """
    n_tokens = map_texts(
        docs.sparkSession, vocabulary, Vocabulary.count, "long", SHARING_BYTES
    )
    n_bytes = F.octet_length(sanitised_text()).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


def _byte_symbols() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 and up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in visible else next(substitutes)) for byte in range(0x100)
    )


def _classify_character(character: str) -> int:
    """Classify a character with the pre-tokenizer, whose Unicode tables may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        i
        for i, sample in enumerate(_CLASS_SAMPLES)
        if len(split(sample + character)) == 1
    )
    return next(matches, _WHITE_SPACE)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    options = ("single_word", "lstrip", "rstrip")
    return (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["dropout"]
        )
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )
