"""Vectorised 64-bit XXH3 hashing of words.

For inputs of up to 16 bytes, XXH3 takes only a few multiplications, which are much faster on NumPy
arrays than calling ``xxhash`` per word. Formulas and constants follow the XXH3 spec for seed 0.
"""

import numpy as np
import xxhash

_LOW_32_MASK = 2**32 - 1


def word_digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``xxh3_64_intdigest(data[start:end])`` for each range. Ranges must be non-empty."""
    digests = np.empty(len(starts), np.uint64)
    sizes = ends - starts
    size_buckets = (
        (1, 3, _hash_len_1_to_3),
        (4, 8, _hash_len_4_to_8),
        (9, 16, _hash_len_9_to_16),
        (17, len(data), _hash_len_over_16),
    )
    for min_size, max_size, hash_fn in size_buckets:
        indices = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        if len(indices):
            digests[indices] = hash_fn(data, starts[indices], sizes[indices])
    return digests


def _hash_len_1_to_3(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    first, middle, last = (
        _read(data, starts + offset, 1) for offset in (0, sizes >> 1, sizes - 1)
    )
    value = (
        first << 16 | middle << 24 | last | sizes.view(np.uint64) << 8
    ) ^ 0x87275A9B
    value = (value ^ value >> 33) * 0xC2B2AE3D27D4EB4F
    value = (value ^ value >> 29) * 0x165667B19E3779F9
    return value ^ value >> 32


def _hash_len_4_to_8(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    value = _read(data, starts, 4) << 32 | _read(data, starts + sizes - 4, 4)
    value ^= 0xC73AB174C5ECD5A2
    value = (
        value ^ value << 49 ^ value >> 15 ^ value << 24 ^ value >> 40
    ) * 0x9FB21C651E98DF25
    value = (value ^ ((value >> 35) + sizes.view(np.uint64))) * 0x9FB21C651E98DF25
    return value ^ value >> 28


def _hash_len_9_to_16(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    input_lo = _read(data, starts, 8) ^ 0x6782737BEA4239B9
    input_hi = _read(data, starts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    folded_product = (input_lo * input_hi) ^ _multiply_high_64(input_lo, input_hi)
    value = sizes.view(np.uint64) + input_lo.byteswap() + input_hi + folded_product
    value = (value ^ value >> 37) * 0x165667919E3779F9
    return value ^ value >> 32


def _hash_len_over_16(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    words = [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _read(data: bytes, offsets: np.ndarray, width: int) -> np.ndarray:
    """Read a little-endian unsigned integer of ``width`` bytes at each offset."""
    values = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    return values[offsets].astype(np.uint64, copy=False)


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (a_hi, a_lo), (b_hi, b_lo) = (
        (factor >> 32, factor & _LOW_32_MASK) for factor in (left, right)
    )
    cross = a_hi * b_lo + (a_lo * b_lo >> 32)
    return a_hi * b_hi + (cross >> 32) + ((a_lo * b_hi + (cross & _LOW_32_MASK)) >> 32)
