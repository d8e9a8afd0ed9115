"""Vectorised BPE merges over batches of words.

Most distinct words in a corpus are rare, so caching saves little, and encoding them one call at a
time dominates the runtime. Instead, words are concatenated into one array, and each iteration
applies the highest-priority merge in every word.
"""

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Preprocessing expected in the definition of a lower-casing tokenizer with an end-of-word suffix.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Short words of ASCII, Latin, Greek and Cyrillic characters, which are stable across Unicode versions.
_PLAIN_WORD = r"^[\x21-\xd3]{1,64}$"
_PRETOKEN_OR_NEWLINE = regex.compile(_PRETOKEN_PATTERN + r"|\n")
_LOW_BITS = 2**32 - 1
_NO_ID = np.int32(-1)


class WordMerger:
    """Batch encoder for a byte-level BPE model with an end-of-word suffix."""

    def __init__(self, model: dict, special_tokens: Iterable[str]):
        vocabulary = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"])
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64
        )
        self._results = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._bytes = np.array(
            [
                vocabulary[char + suffix]
                for suffix in suffixes
                for char in _bytes_to_unicode()
            ]
        )
        self._special = "|".join([*map(re.escape, special_tokens), "^$"])

    @classmethod
    def of(cls, tokenizer_json: str) -> "WordMerger | None":
        """Build a merger from a ``tokenizers`` JSON definition, or return None if unsupported."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        word_suffix = model.get("end_of_word_suffix")
        is_supported = (
            word_suffix
            and config["normalizer"]
            == {"type": "Sequence", "normalizers": _NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all(
                token["content"].isascii() and not token["normalized"]
                for token in added_tokens
            )
            and len(set(map(str, model["merges"]))) == len(model["merges"])
            and all(
                char + suffix in model["vocab"]
                for suffix in ("", word_suffix)
                for char in _bytes_to_unicode()
            )
        )
        return (
            cls(model, [token["content"] for token in added_tokens])
            if is_supported
            else None
        )

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Return each supported word with its packed 32-bit token ids; callers handle the rest."""
        word_array = pa.array(list(words), pa.binary())
        is_plain = pc.match_substring_regex(word_array, _PLAIN_WORD)
        word_array = word_array.filter(
            pc.and_not(is_plain, pc.match_substring_regex(word_array, self._special))
        )
        plain_words = word_array.to_numpy(zero_copy_only=False).tolist()
        if not plain_words:
            return iter(())
        # The tokenizer lower-cases each character independently, so it never produces a final sigma.
        text = unicodedata.normalize("NFC", b"\n".join([*plain_words, b""]).decode())
        pretokens = _PRETOKEN_OR_NEWLINE.findall(text.replace("Σ", "σ").lower())
        lengths = pc.binary_length(pa.array(pretokens, pa.string())).to_numpy()
        byte_indices = np.frombuffer("".join(pretokens).encode(), np.uint8).astype(
            np.intp
        )
        byte_indices[lengths.cumsum() - 1] += 256
        ids = self._merge(self._bytes[byte_indices], lengths)
        ids[ids == self._bytes[256 + ord("\n")]] = _NO_ID
        return zip(plain_words, ids.tobytes().split(_NO_ID.tobytes()))

    def _merge(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges within pre-tokens of the given lengths, skipping fully merged ones."""
        output_ids = np.full(len(ids), _NO_ID)
        positions = np.arange(len(ids))
        ranks = self._ranks(ids, np.roll(ids, -1))
        while len(ids):
            ends = lengths.cumsum()
            ranks[ends - 1] = len(self._pairs)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), ends - lengths
            )
            can_merge = best_merges >> 32 < len(self._pairs)
            merge_idx = best_merges[can_merge] & _LOW_BITS
            ids[merge_idx] = self._results[ranks[merge_idx]]
            ranks[merge_idx - 1] = self._ranks(ids[merge_idx - 1], ids[merge_idx])
            ranks[merge_idx] = self._ranks(
                ids[merge_idx], ids.take(merge_idx + 2, mode="clip")
            )
            is_active = can_merge.repeat(lengths)
            output_ids[positions[~is_active]] = ids[~is_active]
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            lengths = lengths[can_merge] - 1
        return output_ids[output_ids != _NO_ID]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair; pairs missing from the merge table rank last."""
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if printable, else to the next code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]
