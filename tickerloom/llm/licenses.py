"""Detect licence notices and SPDX tags in texts.

One Aho-Corasick automaton holds all notice phrases and the tag, so each text is scanned once
regardless of the number of phrases. Matching runs on normalised words, ignoring case, punctuation
and line breaks. The expression after a tag is parsed from the original text and evaluated.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from tickerloom.llm.columns import with_struct_fields, text_bytes
from tickerloom.llm.license_expressions import evaluate, parse_expression
from tickerloom.llm.tasks import map_rows

TAG = "spdx license identifier"
UNKNOWN = "unknown"

# Restriction score per licence family, from 0 (unrestricted reuse) to 1 (no reuse).
RESTRICTIONS = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "apache": 0.1,
    "cc-by": 0.2,
    "mpl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}

# Maps each notice phrase to its licence family.
NOTICES = {
    "all rights reserved": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "cc0": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}

# SPDX identifier prefixes that differ from their family name.
IDENTIFIER_FAMILIES = {
    "0bsd": "public-domain",
    "cc0": "public-domain",
    "isc": "mit",
    "unlicense": "public-domain",
}

# Lower-cases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")

_RESULT_SCHEMA = """
    n_words long,
    notices array<struct<word: long, phrase: string, label: string>>,
    expressions array<struct<word: long, expression: string, restriction: double>>,
    labels array<string>,
    restriction double
"""


class _PhraseMatch(NamedTuple):
    start: int
    end: int
    phrase: str


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``notices``, ``expressions``, the sorted ``labels`` and ``restriction``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Every phrase
    match is listed, including nested matches. The restriction is the maximum score of any
    expression or notice not nested in a longer one, or 0 if there is none. Malformed expressions
    and unrecognised identifiers are ``unknown``. A null or empty text has no words and no labels.
    Rows are scanned independently, so duplicate rows get the same result.
    """
    phrases = dict(notices)
    return with_struct_fields(
        docs, map_rows(lambda: _Scanner(phrases).scan, _RESULT_SCHEMA, text_bytes())
    )


def family_of(identifier: str) -> str:
    """Return the licence family of a lower-case SPDX identifier by longest-prefix match."""
    parts = identifier.rstrip("+").split("-", 3)
    for length in range(len(parts), 0, -1):
        prefix = "-".join(parts[:length])
        if (family := IDENTIFIER_FAMILIES.get(prefix, prefix)) in RESTRICTIONS:
            return family
    return UNKNOWN


def _normalize_spacing(words: list[bytes]) -> str:
    """Join and pad words with single spaces, decoding each byte as one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _Scanner:
    def __init__(self, notices: Mapping[str, str]):
        self._labels = notices
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG):
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            self._automaton.add_word(_normalize_spacing(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = self._hits(_normalize_spacing(words))
        notices = [
            (match, self._labels[match.phrase])
            for match in matches
            if match.phrase != TAG
        ]
        labels = {label for _, label in notices}
        scored_matches = [
            (match, RESTRICTIONS.get(label, RESTRICTIONS[UNKNOWN]))
            for match, label in notices
        ]
        expressions = []
        if tags := [match for match in matches if match.phrase == TAG]:
            original = text.decode("latin-1")
            word_ends = [word.end() for word in _WORD.finditer(normalized)]
            for tag in tags:
                spdx_match, restriction, families = _parse_spdx_tag(
                    original, tag, word_ends[tag.end - 1]
                )
                expressions.append((spdx_match.start, spdx_match.phrase, restriction))
                scored_matches.append((spdx_match, restriction))
                labels |= families
        notice_rows = [(match.start, match.phrase, label) for match, label in notices]
        return (
            len(words),
            notice_rows,
            expressions,
            sorted(labels),
            _max_outermost_restriction(scored_matches),
        )

    def _hits(self, normalized: str) -> list[_PhraseMatch]:
        matches, prev_offset, word_index = [], 0, 0
        for end_offset, (phrase, length) in self._automaton.iter(normalized):
            word_index += normalized.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            matches.append(_PhraseMatch(word_index - length, word_index, phrase))
        return sorted(matches)


def _parse_spdx_tag(
    text: str, tag: _PhraseMatch, offset: int
) -> tuple[_PhraseMatch, float, set[str]]:
    """Return a match spanning the tag and its expression, the restriction score and the families."""
    offset += text.startswith(":", offset)
    postfix, end = parse_expression(text, offset)
    expression = text[offset:end].strip()
    spdx_match = _PhraseMatch(
        tag.start,
        tag.end + len(expression.encode().translate(_NORMALIZATION_TABLE).split()),
        expression,
    )
    restriction, identifiers = evaluate(
        postfix or [UNKNOWN], lambda identifier: RESTRICTIONS[family_of(identifier)]
    )
    return spdx_match, restriction, set(map(family_of, identifiers))


def _max_outermost_restriction(
    scored_matches: list[tuple[_PhraseMatch, float]],
) -> float:
    max_restriction, max_end = 0.0, 0
    for match, restriction in sorted(
        scored_matches, key=lambda item: (item[0].start, -item[0].end)
    ):
        if match.end > max_end:
            max_restriction = max(max_restriction, restriction)
            max_end = match.end
    return max_restriction
