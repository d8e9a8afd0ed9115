"""Tests for license notice detection and SPDX expressions. The notices are synthetic."""

import re

import pytest

from tests.llm.support import create_corpus_df, ascii_lower
from tickerloom.llm.license_expressions import evaluate, parse_expression
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.queries import license_report

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_query_matches_brute_force_search(spark, sample_dir, sample_documents):
    rows_by_id = {
        row.doc_id: row for row in license_report(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(sample_documents)
    for document in sample_documents:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(document["text"])
        )
        spans = (
            (start, start + n) for n in (2, 3) for start in range(len(words) - n + 1)
        )
        ngrams = ((start, " ".join(words[start:end])) for start, end in spans)
        matches = {
            start: BASE_LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in BASE_LICENSE_PHRASES
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        row = rows_by_id[document["doc_id"]]
        assert row[1:6] == (
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
    assert {"mit", "apache", "cc-by,cc-by-nc"} <= {
        row.labels for row in rows_by_id.values()
    }


def test_scan_handles_edge_cases(spark):
    expected = [
        (None, 0, [], [], 0.0),
        (None, 0, [], [], 0.0),
        ("", 0, [], [], 0.0),
        ("CC_BY cc\nby", 4, [0, 2], ["cc-by"], 0.2),
        ("acc by, cc byé, cc\u00a0by", 5, [], [], 0.0),
        ("é GNU Lesser General Public License", 6, [2, 3], ["gpl", "lgpl"], 0.4),
        (
            "/* SPDX-License-Identifier: CC-BY-4.0 OR MIT */",
            9,
            [3],
            ["cc-by", "mit"],
            0.1,
        ),
        ("SPDX-License-Identifier: (MIT\nMIT License", 6, [4], ["mit", "unknown"], 0.9),
        ("x " * 200_000 + "All rights reserved", 200_003, [200_000], ["reserved"], 1.0),
    ]
    scanned_df = scan_licenses(
        create_corpus_df(spark, [(None, row[0]) for row in expected])
    )
    actual = scanned_df.select(
        "text", "n_words", "notices.word", "labels", "restriction"
    ).collect()
    assert [tuple(row) for row in actual] == expected


@pytest.mark.parametrize(
    "expression, postfix",
    [
        ("A OR B AND C", "a b c and or"),
        ("(A or B) and C WITH D", "a b or c d with and"),
        ("A AND B AND C", "a b and c and"),
        ("GPL-2.0+ applies here", "gpl-2.0+"),
        ("A) OR B", "a"),
        ("A OR", ""),
        ("(A OR B", ""),
        ("()", ""),
        ("(" * 5000 + "A" + ")" * 5000, "a"),
    ],
    ids=lambda value: value[:24],
)
def test_parser_handles_precedence_and_malformed_expressions(expression, postfix):
    assert parse_expression(expression)[0] == postfix.split()


def test_or_picks_more_permissive_license_and_exception_lowers_restriction():
    get_restriction = {"a": 0.8, "b": 0.2, "c": 0.4, "x": 1.0}.get
    postfix, _ = parse_expression("A OR B AND C WITH X")
    assert evaluate(postfix, get_restriction) == (pytest.approx(0.3), {"a", "b", "c"})


def test_empty_table(spark):
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []
