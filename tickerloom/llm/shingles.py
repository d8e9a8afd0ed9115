"""64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.ranges import lengths_to_offsets
from tickerloom.llm.word_digests import word_digests

# SplitMix64 constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def word_hashes(text: bytes) -> np.ndarray:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words delimited by ASCII whitespace."""
    codes = np.frombuffer(text, np.uint8)
    is_whitespace = np.ones(len(text) + 2, bool)
    is_whitespace[1:-1] = (codes == ord(" ")) | (
        (codes >= ord("\t")) & (codes <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def concat_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``word_hashes`` of binary texts and the word count of each text."""
    joined = b" ".join(texts.to_numpy(zero_copy_only=False)).lower()
    starts, ends = word_spans(joined)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return word_digests(joined, starts, ends), np.diff(
        starts.searchsorted(text_offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


def representative_indices(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to the index of one of its occurrences, so equal hashes get the same index."""
    representatives = np.empty(len(hashes), np.int64)
    unresolved = np.arange(len(hashes))
    while len(unresolved):
        bits = len(unresolved).bit_length() + 1
        table = np.empty(2**bits, np.int32)
        buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
        table[buckets] = np.arange(len(unresolved), dtype=np.int32)
        candidates = table[buckets].astype(np.int64)
        representatives[unresolved] = unresolved[candidates]
        collisions = np.flatnonzero(hashes[candidates] != hashes)
        unresolved = unresolved[collisions]
        hashes = mix64(hashes[collisions])
    return representatives


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every ``width`` consecutive word hashes by recursive doubling."""
    if len(words) < width:
        return words[:0]
    if width == 1:
        return words
    half = width // 2
    half_hashes = ngram_hashes(words, half)
    hashes = half_hashes[:-half] + half_hashes[half:] * np.uint64(
        pow(GOLDEN_RATIO_64, half, 2**64)
    )
    if width % 2:
        return hashes[:-1] + words[width - 1 :] * np.uint64(
            pow(GOLDEN_RATIO_64, width - 1, 2**64)
        )
    return hashes


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text.

    A text shorter than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    shingles = np.sort(mix64(ngram_hashes(words, min(width, len(words)))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
