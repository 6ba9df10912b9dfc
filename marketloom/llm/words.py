"""Vectorised tokenization of Arrow text arrays into 64-bit word and shingle hashes."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_starts,
    totals,
)

SHINGLE_WORDS = 5
SPACE = ord(" ")

_CACHED_BYTES = 8_000_000
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
# UTF-8 (lead byte, sequence length) for Latin-1 symbols, general punctuation and symbols, and emoji.
_UTF8_SYMBOL_BLOCKS = ((0xC2, 2), (0xE2, 3), (0xF0, 4))


def build_byte_table(separators: str, lower_case: bool = True) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


CASE_PRESERVING_TABLE = build_byte_table(string.whitespace, lower_case=False)
LOWERCASE_TABLE = build_byte_table(string.whitespace)
_STRIP_PUNCTUATION_TABLE = build_byte_table(string.whitespace + string.punctuation)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def build_text_buffer(texts: pa.Array) -> tuple[bytearray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each surrounded by spaces, and their byte offsets.

    The buffer is padded with eight trailing spaces so that an 8-byte read from within any word stays in bounds.
    """
    encoded = encode_utf8(texts)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return (
        bytearray(b" ").join([b"", *encoded, b" " * 8]),
        sizes_to_offsets(sizes + 1) + 1,
    )


class WordCache(dict):
    """A memoization cache keyed by word. It is cleared once the keys exceed ``_CACHED_BYTES`` (about 1M words)."""

    def __init__(self, compute: Callable[[bytes], object]) -> None:
        self._compute, self._n_bytes = compute, 0

    def __missing__(self, word: bytes) -> object:
        if self._n_bytes > _CACHED_BYTES:
            self.clear()
            self._n_bytes = 0
        self._n_bytes += len(word)
        self[word] = result = self._compute(word)
        return result


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts in which word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds the per-text word offsets and ``byte_bounds`` the per-text byte offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes = LOWERCASE_TABLE) -> TokenizedTexts:
        """Tokenize on the separators of a :func:`build_byte_table` table (ASCII whitespace by default)."""
        data, byte_bounds = build_text_buffer(texts)
        return cls.between_spaces(
            np.frombuffer(data.translate(table), np.uint8), byte_bounds
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into alphanumeric words with Unicode lowercasing. Punctuation and emoji act as separators."""
        buffer, byte_bounds = build_text_buffer(pc.utf8_lower(texts))
        data = np.frombuffer(buffer.translate(_STRIP_PUNCTUATION_TABLE), np.uint8)
        for lead_byte, length in _UTF8_SYMBOL_BLOCKS:
            data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = SPACE
        return cls.between_spaces(data, byte_bounds)

    @classmethod
    def between_spaces(
        cls, data: np.ndarray, byte_bounds: np.ndarray
    ) -> TokenizedTexts:
        """Tokenize a space-delimited buffer with the layout produced by :func:`build_text_buffer`."""
        is_word_byte = data != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, byte_bounds), byte_bounds
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def heads(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` (at most eight) of each word into an integer."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def hashes(self) -> np.ndarray:
        """Hash each full word by summing the hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._bytes_at(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_blocks)
        offset = 8 * concat_ranges(1, n_blocks)
        blocks = self._bytes_at(
            self.starts[word_idx] + offset, lengths[word_idx] - offset
        )
        hashes[long_word_idx] += totals(
            mix64(blocks - offset.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(n_blocks),
        )
        return hashes

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the per-text offsets.

        A shorter text yields a single shingle of all its words, and a text with no words yields none.
        """
        counts = self.counts
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        shingle_starts = concat_ranges(self.bounds[:-1], n_shingles)
        shingle_ends = shingle_starts + np.repeat(np.minimum(counts, width), n_shingles)
        # Polynomial rolling hash over the word hashes: subtract two prefix sums, then shift back to position 0.
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.full(len(self.starts), GOLDEN_GAMMA).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = np.full(len(self.starts), _GOLDEN_INVERSE).cumprod()
        return mix64(
            (prefix_sums[shingle_ends] - prefix_sums[shingle_starts])
            * inverse_powers[shingle_starts]
        ), sizes_to_offsets(n_shingles)

    def shingle_sets(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
        shingles, bounds = self.shingles(width)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_run_start = run_starts(shingles)
        is_run_start[bounds[bounds < len(shingles)]] = True
        return shingles[is_run_start], sizes_to_offsets(totals(is_run_start, bounds))

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
