"""HyperMinHash: a MinHash sketch whose minima are stored as compact floating-point numbers.

The top bits of an element's hash select a bucket. A 16-bit register encodes each bucket's minimum
hash as the number of leading zeros and the ten bits after the first set bit. See Yu and Weber,
"HyperMinHash: MinHash in LogLog space" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from ringledger.llm.arrays import is_run_start, splitmix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_REGISTERS = 2**BUCKET_BITS
EMPTY_REGISTER = 0

# Number of bits after the bucket prefix that are read as a fraction; a double holds them exactly.
_FRACTION_BITS = 53


def build_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted array of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    slots = rows * N_REGISTERS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    is_min = is_run_start(slots)
    fraction = (
        hashes[is_min] << BUCKET_BITS >> (64 - _FRACTION_BITS) | 1
    ) / 2.0**_FRACTION_BITS
    significand, exponent = np.frexp(fraction)
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.full(len(hash_sets) * N_REGISTERS, EMPTY_REGISTER, "<u2")
    registers[slots[is_min]] = (1 - exponent) << MANTISSA_BITS | mantissa
    return registers.reshape(len(hash_sets), N_REGISTERS)


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate within ``miss_rate`` at ``threshold``."""
    widths = range(1, N_REGISTERS // 8 + 1)
    valid_widths = [
        x for x in widths if (1 - threshold**x) ** (N_REGISTERS // x) <= miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash every LSH band of ``width`` registers in each sketch."""
    n_bands = N_REGISTERS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(
        len(registers), n_bands, width
    )
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) << 32
    for position in range(width):
        keys = splitmix64(keys + bands[:, :, position])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty one in its bucket's fixed probe sequence.

    Short texts would otherwise collide in every band they leave empty. After densification, two
    registers match with probability equal to the Jaccard similarity, regardless of set size
    (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
    """
    sort_keys = splitmix64(np.arange(1, N_REGISTERS**2 + 1, dtype=np.uint64))
    dense = registers.copy()
    rows, buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in np.argsort(sort_keys.reshape(N_REGISTERS, N_REGISTERS)).T:
        if not len(rows):
            break
        dense[rows, buckets] = values = registers[rows, source_buckets[buckets]]
        rows = rows[values == EMPTY_REGISTER]
        buckets = buckets[values == EMPTY_REGISTER]
    return dense


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint, non-empty sets.

    A bucket's minimum is approximately exponentially distributed. Two minima with the same number
    of leading zeros collide if they also share one of that range's ``2 ** MANTISSA_BITS`` steps.
    """
    rate = size / N_REGISTERS
    other_rates = other_sizes[:, None] / N_REGISTERS
    total_rates = rate + other_rates
    lower_bounds = 0.5 ** np.arange(1, 33)
    range_probs = np.exp(-total_rates * lower_bounds) - np.exp(
        -2 * total_rates * lower_bounds
    )
    collision_probs = (
        rate * other_rates / total_rates * range_probs * lower_bounds / 2**MANTISSA_BITS
    )
    return N_REGISTERS * collision_probs.sum(axis=1)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and non-empty bucket count for ``sketch`` against each other one."""
    n_equal = np.count_nonzero(
        (other_sketches == sketch) & (sketch != EMPTY_REGISTER), axis=1
    )
    n_filled = np.count_nonzero(other_sketches | sketch, axis=1)
    return (n_equal - expected_collisions(size, other_sizes)) / n_filled, n_filled


def hoeffding_margin(n_filled: np.ndarray, miss_rate: float) -> np.ndarray:
    """Return the Hoeffding bound on underestimation, exceeded with probability <= ``miss_rate``."""
    return np.sqrt(-math.log(miss_rate) / (2 * n_filled))
