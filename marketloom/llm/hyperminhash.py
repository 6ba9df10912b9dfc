"""HyperMinHash sketches of sets (Yu and Weber, 2017).

A set's hashes are bucketed by their high bits. A 16-bit register encodes each bucket's minimum hash like a
floating-point number: the count of leading zeros, then the ten bits after the first set bit. Empty buckets store 0.
Sketches are stored as the rows of a matrix.
"""

from __future__ import annotations

import numpy as np

from marketloom.llm.arrays import mix64, odd_constants, parent_indices, run_starts

BUCKET_BITS = 8
N_REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of bits used to order hashes within a bucket; a double represents them exactly.
_VALUE_BITS = 52
# For each register, a fixed random permutation of all registers.
_DENSIFICATION_ORDER = (
    odd_constants(N_REGISTERS**2)
    .reshape(N_REGISTERS, -1)
    .argsort(axis=0)
    .astype(np.uint8)
)


def sketch(sorted_sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the registers for each set. Each set's 64-bit hashes must be sorted in ascending order."""
    flat_indices = parent_indices(offsets) * N_REGISTERS + (
        sorted_sets >> (64 - BUCKET_BITS)
    ).view(np.int64)
    is_bucket_min = run_starts(flat_indices)
    values = (sorted_sets[is_bucket_min] << BUCKET_BITS >> (64 - _VALUE_BITS)) | 1
    fractions, n_bits = np.frexp(values.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), np.uint16)
    registers.flat[flat_indices[is_bucket_min]] = (
        _VALUE_BITS - n_bits + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``similarity`` is <= ``miss_rate``."""
    widths = range(1, N_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (N_REGISTERS // width) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit key for each LSH band of ``width`` registers. The sets must be non-empty."""
    n_bands = N_REGISTERS // width
    register_hashes = mix64(_densify(registers) + odd_constants(N_REGISTERS))[
        :, : n_bands * width
    ]
    return register_hashes.reshape(len(registers), n_bands, width).sum(axis=2)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from a non-empty one, so that small sets do not all collide on empty bands.

    Implements optimal densification (Shrivastava, 2017). Each register is tagged with its source bucket.
    """
    tagged = np.where(
        registers > 0, registers | np.arange(N_REGISTERS, dtype=np.uint64) << 16, 0
    )
    densified = tagged.copy()
    rows, columns = np.nonzero(registers == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, columns] = fill_values = tagged[rows, source_buckets[columns]]
        rows = rows[fill_values == 0]
        columns = columns[fill_values == 0]
    return densified


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of equal registers between sketches of disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. Between consecutive powers of two, two such values collide
    if they fall into the same one of 2^10 subintervals.
    """
    rate = sizes[:, None] / N_REGISTERS
    other_rate = other_sizes[:, None] / N_REGISTERS
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    p_both_above = np.exp(-(rate + other_rate) * lower_bounds)
    density = (
        rate * other_rate / (rate + other_rate) * p_both_above * (1 - p_both_above)
    )
    return N_REGISTERS * (density * lower_bounds).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's Jaccard estimate, corrected for random collisions, and the number of buckets used."""
    n_equal = ((registers == other_registers) & (registers > 0)).sum(axis=1)
    n_used = ((registers | other_registers) > 0).sum(axis=1)
    return (
        np.maximum(n_equal - expected_collisions(sizes, other_sizes), 0) / n_used,
        n_used,
    )
