"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with minima encoded as compact floats.

The hashes of a set are partitioned into buckets. Each bucket's 16-bit register stores the number of
leading zeros in its minimum hash and the ten bits after the first set bit. Small sets leave buckets
empty, so densification copies registers from non-empty buckets in an order fixed for all sets
(Shrivastava, 2017). This makes LSH banding work at any set size. The top bit flags a copied value.
"""

import numpy as np

from tickerloom.llm.shingles import mix64

BUCKET_BITS, MANTISSA_BITS, MAX_ZEROS = 8, 10, 31
NUM_BUCKETS = 2**BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_DENSIFIED_FLAG = 1 << 15
_FRACTION_BITS = 52

# Column i ranks all buckets as densification sources for bucket i.
_DENSIFICATION_RANKS = (
    mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort(0)
    .astype("u1")
)


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a non-empty set of sorted 64-bit hashes."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    is_bucket_min = np.append(True, buckets[1:] != buckets[:-1])
    filled_buckets = buckets[is_bucket_min]
    hash_bits = (
        hashes[is_bucket_min]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _FRACTION_BITS)
    )
    fraction, exponent = np.frexp(np.maximum(hash_bits, 1) / 2.0**_FRACTION_BITS)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    encoded_minima = (
        np.minimum(-exponent, MAX_ZEROS) << MANTISSA_BITS | mantissa
    ).astype(REGISTER_DTYPE)
    registers = np.full(NUM_BUCKETS, _DENSIFIED_FLAG, REGISTER_DTYPE)
    registers[filled_buckets] = encoded_minima
    empty_buckets = np.flatnonzero(registers == _DENSIFIED_FLAG)
    registers[empty_buckets] |= encoded_minima[
        _DENSIFICATION_RANKS[filled_buckets][:, empty_buckets].argmin(0)
    ]
    return registers


def compute_match_fraction(
    sketch: np.ndarray, other_sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per sketch pair, the fraction of occupied buckets that match and the number occupied."""
    num_occupied = np.count_nonzero((sketch & other_sketches) < _DENSIFIED_FLAG, axis=1)
    return (
        np.count_nonzero(
            (sketch == other_sketches) & (sketch < _DENSIFIED_FLAG), axis=1
        )
        / num_occupied,
        num_occupied,
    )


def estimate_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between unrelated sets of these sizes.

    Within a bucket, both minima are approximately exponentially distributed. They collide if they
    have the same number of leading zeros and the same quantised mantissa.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes / NUM_BUCKETS
    total_rates = (rate + other_rates)[:, None]
    lower_bounds = 2.0 ** -np.arange(1, MAX_ZEROS + 2)
    mean_bin_widths = (
        (np.exp(-total_rates * lower_bounds) - np.exp(-total_rates * 2 * lower_bounds))
        @ lower_bounds
        / 2**MANTISSA_BITS
    )
    return NUM_BUCKETS * rate * other_rates / (rate + other_rates) * mean_bin_widths


def estimated_jaccard_at_least(
    threshold: float,
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return whether each collision-corrected Jaccard estimate is at least ``threshold``."""
    similarity, num_occupied = compute_match_fraction(sketch, other_sketches)
    candidates = np.flatnonzero(similarity >= threshold)
    if len(candidates):
        collision_rate = (
            estimate_collisions(size, other_sizes[candidates])
            / num_occupied[candidates]
        )
        similarity[candidates] = (similarity[candidates] - collision_rate) / (
            1 - collision_rate
        )
    return similarity >= threshold
