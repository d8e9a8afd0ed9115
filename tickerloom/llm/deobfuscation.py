"""Restore words obfuscated with homoglyphs, separators or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspicious word is expanded into a lattice of
candidate letters, and the Viterbi algorithm finds the most likely decoding given the channel costs
and a character language model trained on the corpus. Words with no homoglyph, repeated letter or
internal separator are unambiguous and are skipped. A space ends a word unless it separates single
characters.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.llm.grams import (
    to_code_points,
    count_hash_buckets,
    hash_ngram,
    hash_ngrams,
)

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*"

# Channel costs, as negative log probabilities.
_LOOK_ALIKE_COST = 1.0
_MEANT_AS_WRITTEN_COST = 6.0
_STRETCH_COST, _DOUBLING_COST = 0.5, 2.0
_SPACER_COST, _TRUE_GAP_COST = 0.2, 2.0

_OTHER, _SPACER, _LOOK_ALIKE, _LETTER = range(4)
_CHAR_CLASSES = np.array(
    [_LETTER * chr(code).isalpha() for code in range(2**16)], np.uint8
)
_CHAR_CLASSES[to_code_points(SEPARATORS)] = _SPACER
_CHAR_CLASSES[to_code_points("".join(HOMOGLYPHS))] = _LOOK_ALIKE

_CACHE_SIZE = 2**17


@dataclass(frozen=True)
class CharacterModel:
    """Hashed character n-gram counts up to ``order``, each smoothed towards the next lower order."""

    counts: np.ndarray
    characters: float
    order: int
    bits: int
    smoothing: float = 10.0

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the last character of ``ngram`` given the rest."""
        probability = 1 / len(_CHAR_CLASSES)
        for start in range(len(ngram) - 1, -1, -1):
            context_count = self._count(ngram[start:-1])
            ngram_count = min(self._count(ngram[start:]), context_count)
            probability = (ngram_count + self.smoothing * probability) / (
                context_count + self.smoothing
            )
        return -math.log(probability)

    def _count(self, ngram: str) -> float:
        return (
            float(self.counts[hash_ngram(ngram, self.bits)])
            if ngram
            else self.characters
        )


def train_character_model(
    docs: DataFrame, order: int = 4, bits: int = 21
) -> CharacterModel:
    """Count character n-grams across all texts, collapsing each run of non-letters to one space."""

    def to_buckets(text: str) -> np.ndarray:
        codes = _mask_non_letters(f" {normalize_text(text)} ")
        is_letter = codes != ord(" ")
        return hash_ngrams(
            codes[np.append(True, is_letter[1:] | is_letter[:-1])], order, bits
        )

    counts = count_hash_buckets(docs, to_buckets, bits)
    return CharacterModel(counts.astype(np.float32), counts.sum() / order, order, bits)


def normalize_text(text: str) -> str:
    """Apply NFKC normalisation and convert to lower case."""
    return unicodedata.normalize("NFKC", text).lower()


def extract_words(text: str) -> list[str]:
    """Return the runs of consecutive letters in ``text``."""
    return _mask_non_letters(text).tobytes().decode("utf-32-le").split()


class Deobfuscator:
    """Decodes obfuscated text with a character model, keeping decoded words in an LRU cache."""

    def __init__(self, model: CharacterModel):
        self._memory = model.order - 1
        self._cost = lru_cache(_CACHE_SIZE)(model.cost)
        self._reading = lru_cache(_CACHE_SIZE)(self._viterbi)

    def restore(self, text: str) -> str:
        """Normalise ``text`` and replace each suspicious word with its most likely decoding."""
        text = normalize_text(text)
        segments, position = [], 0
        for start, end in _find_suspicious_spans(text):
            segments += text[position:start], self._reading(text[start:end])
            position = end
        return "".join(segments) + text[position:]

    def _viterbi(self, word: str) -> str:
        """Decode ``word``, tracking the lowest-cost path to each context with backpointers."""
        paths = {" ": (0.0, None)}
        for candidates in chain(_build_lattice(word), [[(" ", 0.0)]]):
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for letters, channel_cost in candidates:
                    next_context, model_cost = self._read(context, letters)
                    total = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total, (letters, backpointer)
            paths = next_paths
        _, (_, backpointer) = min(paths.values(), key=lambda path: path[0])
        segments = []
        while backpointer:
            letters, backpointer = backpointer
            segments.append(letters)
        return "".join(reversed(segments))

    def _read(self, context: str, characters: str) -> tuple[str, float]:
        cost = 0.0
        for character in characters:
            ngram = context + (character if character.isalpha() else " ")
            if not ngram.endswith("  "):
                cost += self._cost(ngram)
                context = ngram[-self._memory :]
        return context, cost


def _mask_non_letters(text: str) -> np.ndarray:
    codes = to_code_points(text)
    return np.where(
        _CHAR_CLASSES.take(codes, mode="clip") == _LETTER, codes, np.uint32(ord(" "))
    )


def _find_suspicious_spans(text: str) -> list[list[int]]:
    """Return spans of words with a letter plus a homoglyph, repeated letter or internal separator."""
    padding = "\n\n"
    codes = to_code_points(padding + text + padding)
    char_classes = _CHAR_CLASSES.take(codes, mode="clip")
    is_letter = char_classes == _LETTER
    is_exclamation = (
        (codes[1:-1] == ord("!")) & ~is_letter[2:] & (char_classes[:-2] != _SPACER)
    )
    char_classes[1:-1][is_exclamation] = _OTHER
    in_word = char_classes >= _LOOK_ALIKE
    is_separator = char_classes == _SPACER
    starts, ends = (
        (np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1).reshape(-1, 2).T
    )
    cumulative_spaces = (codes == ord(" ")).cumsum()
    has_space = cumulative_spaces[ends] > cumulative_spaces[starts - 1]
    between_single_chars = ~in_word[starts - 2] & ~in_word[ends + 1]
    is_internal = (
        in_word[starts - 1] & in_word[ends] & (between_single_chars | ~has_space)
    )
    is_internal_separator = np.zeros(len(codes), bool)
    is_internal_separator[is_separator] = is_internal.repeat(ends - starts)
    is_suspicious = (char_classes == _LOOK_ALIKE) | is_internal_separator
    is_suspicious[1:] |= is_letter[1:] & (codes[1:] == codes[:-1])
    suspicious_positions = np.flatnonzero(is_suspicious)
    if not len(suspicious_positions):
        return []
    in_word |= is_internal_separator
    spans = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
    suspicious_spans = spans[
        np.unique(spans[:, 0].searchsorted(suspicious_positions, "right") - 1)
    ] - len(padding)
    return [
        [a, b] for a, b in suspicious_spans.tolist() if any(map(str.isalpha, text[a:b]))
    ]


def _build_lattice(word: str) -> Iterator[list[tuple[str, float]]]:
    """Yield candidate decodings and costs for each run of separators or identical characters."""
    for character, group in groupby(
        word, lambda char: " " if char in SEPARATORS else char
    ):
        run = "".join(group)
        length = len(run)
        if character in SEPARATORS:
            yield [("", _SPACER_COST), (run, _TRUE_GAP_COST)]
            continue
        substitution_cost = _LOOK_ALIKE_COST if character in HOMOGLYPHS else 0.0
        repeat_costs = {1: {1: 0.0}, 2: {1: _DOUBLING_COST, 2: 0.0}}.get(length)
        repeat_costs = repeat_costs or {1: _STRETCH_COST, 2: _STRETCH_COST}
        candidates = [
            (letter * count, substitution_cost + cost)
            for letter in HOMOGLYPHS.get(character, character)
            for count, cost in repeat_costs.items()
        ]
        if substitution_cost or length == 3:
            candidates.append((character * length, _MEANT_AS_WRITTEN_COST))
        yield candidates
