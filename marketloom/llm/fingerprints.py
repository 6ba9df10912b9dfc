"""Text and substring fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

After one pass over a text, hashing any span or testing two spans for equality takes constant time. A binary search
over these tests finds the longest common extension of two texts from any pair of positions.

These are row-wise column functions and do not shuffle. Null texts are treated as empty. Positions are measured in
code points, and each code point uses 16 bytes of memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.llm.arrays import sizes_to_offsets, parent_indices
from marketloom.llm.frames import from_list_array, make_sliced_udf

# Use a prime: with a power-of-two modulus, some short texts collide for every base.
MODULUS = 2**31 - 1
# Three polynomials give a 93-bit hash.
BASES = (742_938_285, 950_706_376, 1_226_874_159)

# Keeps a block's sum of (code point * power) products below 2^64 to avoid overflow.
_BLOCK_SIZE = 2048
_BLOCKS_PER_BATCH = 16


def _powers(exponent: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base ** exponent`` modulo ``MODULUS``, for each base."""
    powers = np.ones((len(BASES), 1), np.uint64)
    while powers.shape[1] < count:
        factors = np.array(
            [[pow(base, exponent * powers.shape[1], MODULUS)] for base in BASES],
            np.uint64,
        )
        powers = np.hstack([powers, powers * factors % MODULUS])
    return powers[:, :count]


_RISING = _powers(1, _BLOCK_SIZE)
_FALLING = _powers(-1, _BLOCK_SIZE)


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods are vectorized; ``rows`` gives the text index of each query."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.fill_null("").to_pylist()
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self._origins = sizes_to_offsets(self.lengths)
        n_blocks = int(self._origins[-1]) // _BLOCK_SIZE + 1
        padded = "".join(["\0", *strings]).ljust(n_blocks * _BLOCK_SIZE)
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(
            n_blocks, _BLOCK_SIZE
        )

        # A prefix hash is the in-block sum times base^(block offset), plus the sum of all preceding blocks.
        self._within = np.empty((len(BASES), n_blocks, _BLOCK_SIZE), np.uint32)
        for start in range(0, n_blocks, _BLOCKS_PER_BATCH):
            blocks = slice(start, start + _BLOCKS_PER_BATCH)
            sums = (code_points[blocks].astype(np.uint64) * _RISING[:, None]).cumsum(
                axis=2
            )
            self._within[:, blocks] = sums - sums // MODULUS * MODULUS
        self._rising = _powers(_BLOCK_SIZE, n_blocks)
        self._falling = _powers(-_BLOCK_SIZE, n_blocks)
        block_sums = self._within[:, :, -1] * self._rising % MODULUS
        self._earlier = (block_sums.cumsum(axis=1) - block_sums) % MODULUS

    def span_hashes(
        self, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one hash per base and span: the sum of ``code_point[i] * base ** i``, with ``i`` starting at 1."""
        offsets = self._origins[rows] + starts
        block, position = np.divmod(offsets, _BLOCK_SIZE)
        shift = self._falling[:, block] * _FALLING[:, position] % MODULUS
        return (
            (self._prefixes(offsets + lengths) + MODULUS - self._prefixes(offsets))
            * shift
            % MODULUS
        )

    def fingerprints(self) -> list[str]:
        """Return each text's length and full-text hashes as a 32-character hex string."""
        hashes = self.span_hashes(np.arange(len(self.lengths)), 0, self.lengths)
        return [
            row.tobytes().hex()
            for row in np.vstack([self.lengths.view(np.uint64), hashes]).T.astype(">u4")
        ]

    def equal(
        self,
        other: PrefixHashes,
        rows: np.ndarray,
        starts: np.ndarray,
        other_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return whether each span equals the corresponding span in the same row of ``other``."""
        return (
            self.span_hashes(rows, starts, lengths)
            == other.span_hashes(rows, other_starts, lengths)
        ).all(axis=0)

    def extension(
        self,
        other: PrefixHashes,
        rows: np.ndarray,
        positions: np.ndarray,
        other_positions: np.ndarray,
        leftward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension in code points after the positions, or before them if ``leftward``."""
        low = np.zeros(len(rows), np.int64)
        if leftward:
            high = np.minimum(positions, other_positions)
        else:
            high = np.minimum(
                self.lengths[rows] - positions, other.lengths[rows] - other_positions
            )
        while (low < high).any():
            mid = (low + high + 1) // 2
            offset = mid if leftward else 0
            is_equal = self.equal(
                other, rows, positions - offset, other_positions - offset, mid
            )
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def _prefixes(self, ends: np.ndarray) -> np.ndarray:
        block, position = np.divmod(ends, _BLOCK_SIZE)
        return (
            self._earlier[:, block]
            + self._within[:, block, position] * self._rising[:, block]
        ) % MODULUS


def fingerprint(text: Column) -> Column:
    """Return a 32-character hex fingerprint. It resists accidental collisions but is not cryptographically secure."""
    return make_sliced_udf(lambda texts: PrefixHashes(texts).fingerprints(), "string")(
        text.cast("string")
    )


def compare_texts(text: Column, **others: Column) -> Column:
    """Return a struct with the text's ``fingerprint`` and one comparison field per keyword argument.

    Each comparison contains the other text's ``fingerprint``, the lengths of the ``common_prefix`` and the
    non-overlapping ``common_suffix``, and ``likeness``, their combined length as a fraction of the longer text.
    Equal texts have a likeness of 1, even when empty.
    """
    fields = ["fingerprint", *others]

    def compare(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts)
        comparisons = [
            _build_comparison(hashes, PrefixHashes(column)) for column in other_texts
        ]
        return pa.StructArray.from_arrays([hashes.fingerprints(), *comparisons], fields)

    field_type = "struct<fingerprint: string, common_prefix: long, common_suffix: long, likeness: double>"
    return_type = f"struct<{', '.join(['fingerprint: string', *(f'`{name}`: {field_type}' for name in others)])}>"
    return make_sliced_udf(compare, return_type)(
        *(column.cast("string") for column in (text, *others.values()))
    )


def compare_spans(text: Column, other: Column, queries: Column) -> Column:
    """Evaluate multiple span comparisons between two (possibly identical) texts, with one pass over each.

    ``queries`` is an array of ``(start, other_start, length)`` structs. Each result reports whether the two spans
    are ``equal``, and how many code points match to the ``left`` and ``right`` of the start positions.
    A query with a null or an out-of-bounds span returns null. A null array is treated as empty.
    """

    def evaluate_queries(
        texts: pa.Array, other_texts: pa.Array, query_lists: pa.Array
    ) -> pa.Array:
        hashes = PrefixHashes(texts)
        other_hashes = PrefixHashes(other_texts)
        flat_queries, offsets = from_list_array(query_lists)
        rows = parent_indices(offsets)
        spans = np.array(
            [field.fill_null(-1).to_numpy() for field in flat_queries.flatten()]
        )
        max_lengths = np.minimum(
            hashes.lengths[rows] - spans[0], other_hashes.lengths[rows] - spans[1]
        )
        is_valid = (spans >= 0).all(axis=0) & (spans[2] <= max_lengths)
        starts, other_starts, lengths = spans * is_valid
        results = {
            "equal": hashes.equal(other_hashes, rows, starts, other_starts, lengths),
            "left": hashes.extension(
                other_hashes, rows, starts, other_starts, leftward=True
            ),
            "right": hashes.extension(other_hashes, rows, starts, other_starts),
        }
        flat_results = pa.StructArray.from_arrays(
            list(results.values()), list(results), mask=pa.array(~is_valid)
        )
        return pa.ListArray.from_arrays(offsets, flat_results)

    def normalize_query(query: Column) -> Column:
        return F.struct(
            *(
                query[name].cast("long").alias(name)
                for name in ("start", "other_start", "length")
            )
        )

    compare_udf = make_sliced_udf(
        evaluate_queries, "array<struct<equal: boolean, left: long, right: long>>"
    )
    return compare_udf(
        text.cast("string"), other.cast("string"), F.transform(queries, normalize_query)
    )


def _build_comparison(hashes: PrefixHashes, other: PrefixHashes) -> pa.Array:
    rows = np.arange(len(hashes.lengths))
    min_len = np.minimum(hashes.lengths, other.lengths)
    max_len = np.maximum(hashes.lengths, other.lengths)
    prefix = hashes.extension(other, rows, np.zeros_like(rows), np.zeros_like(rows))
    suffix = np.minimum(
        hashes.extension(other, rows, hashes.lengths, other.lengths, leftward=True),
        min_len - prefix,
    )
    similarity = np.divide(
        prefix + suffix, max_len, out=np.ones(len(rows)), where=max_len > 0
    )
    return pa.StructArray.from_arrays(
        [other.fingerprints(), prefix, suffix, similarity],
        ["fingerprint", "common_prefix", "common_suffix", "likeness"],
    )
