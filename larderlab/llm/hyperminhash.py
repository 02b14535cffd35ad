"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2020).

The leading bits of a hash select its bucket. Each bucket stores its minimum hash in floating-point
form: the leading-zero count and a mantissa of the bits after the first set bit. This uses 16 bits
instead of MinHash's 64, at the cost of random collisions, whose expected count is known.
"""

from collections.abc import Sequence

import numpy as np

from larderlab.llm.batches import find_run_starts
from larderlab.llm.words import mix64

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS

# Probability that two sets exactly at the threshold share no LSH band (a false negative).
# It drops steeply above the threshold.
MISS_RATE = 1e-5

# A pair is pruned only if its estimate is this many standard errors below the threshold.
MARGIN = 5

# Number of hash bits after the bucket prefix that a double represents exactly.
_VALUE_BITS = 52


def build_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers per sorted hash set. An empty bucket's register is 0."""
    hashes = np.concatenate(sets)
    row_offsets = np.repeat(
        BUCKETS * np.arange(len(sets)), [len(members) for members in sets]
    )
    slots = row_offsets + (hashes >> (64 - BUCKET_BITS)).view(np.int64)
    min_indices = find_run_starts(slots)
    values = (hashes[min_indices] << BUCKET_BITS >> (64 - _VALUE_BITS)) | 1
    fraction, exponent = np.frexp(values.astype(float))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(sets) * BUCKETS, "<u2")
    registers[slots[min_indices]] = (
        _VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the widest band, in registers, that meets ``MISS_RATE`` at the threshold, or 1."""
    widths = range(1, BUCKETS + 1)
    valid = (
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= MISS_RATE
    )
    return max(valid, default=1)


def _build_probe_order() -> np.ndarray:
    """Build a matrix whose column ``b`` is the fixed pseudorandom probe order for bucket ``b``."""
    hashes = mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    return np.argsort(hashes, axis=0).astype(np.uint8)


_PROBE_ORDER = _build_probe_order()


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Small sets would otherwise match on all their empty buckets (Shrivastava, 2017).
    """
    tagged = np.where(
        registers > 0, np.arange(BUCKETS, dtype=np.uint32) << 16 | registers, 0
    )
    dense = tagged.copy()
    rows, buckets = np.nonzero((tagged == 0) & tagged.any(axis=1, keepdims=True))
    for probes in _PROBE_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = tagged[rows, probes[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return the LSH keys of each sketch, one hash per band of ``width`` registers."""
    n_bands = BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = np.arange(n_bands, dtype=np.uint64) << 32
    for offset in range(width):
        keys = mix64(keys + bands[:, :, offset])
    return keys.view(np.int64)


def expected_collisions(size: int, sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions between a set and disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall in the same mantissa interval; intervals have equal width between adjacent powers of two.
    """
    edges = 0.5 ** np.arange(_VALUE_BITS // 2)
    mass = np.diff(np.exp(-np.outer((size + sizes) / BUCKETS, edges)), axis=1)
    return size * (sizes / (size + sizes)) * (mass @ edges[1:]) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between a non-empty set and each of the other sets.

    Returns the collision-corrected estimates and the number of buckets compared for each pair.
    """
    n_matches = np.count_nonzero(
        (other_registers == registers) & (registers > 0), axis=1
    )
    n_compared = np.count_nonzero(other_registers | registers, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_compared, n_compared


def may_reach_threshold(
    estimates: np.ndarray, n_compared: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the estimates that could meet the threshold within the margin of error."""
    std_error = np.sqrt(threshold * (1 - threshold) / n_compared)
    return estimates + 1 / n_compared >= threshold - MARGIN * std_error
