"""Tests for exact deduplication and content-defined chunking."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.llm.support import (
    create_corpus_df,
    generate_words,
    uses_python_udf,
    run_equivalent_sql,
    text_of,
)
from tests.support.data import assert_same_rows, collect_rows
from tickerloom.llm.exact_dedup import (
    ChunkingSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tickerloom.llm.queries import exact_duplicates

LONG_TEXT = text_of(generate_words("long", 40_000))
EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, "a \t b"),
    (2, "a \t b"),
    (3, "ab\r\n\x0b"),
    (None, "a\x0c  b"),
    (4, "a\u00a0b"),
    (4, "Ab"),
    (5, None),
    (6, ""),
    (7, " \n"),
    (8, LONG_TEXT),
    (9, LONG_TEXT.replace(" ", "\n")),
    (10, LONG_TEXT + "!"),
    (None, "é😀"),
]
COLLIDING_CHUNKING = ChunkingSettings(hash=lambda chunk: pmod(xxhash64(chunk), lit(2)))


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = exact_duplicates(spark, sample_dir)
    assert_same_rows(
        collect_rows(result_df), run_equivalent_sql("exact_duplicates", sample_dir)
    )
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), COLLIDING_CHUNKING], ids=["plain", "colliding"]
)
def test_groups_edge_cases_regardless_of_hash_collisions(
    spark, no_broadcasts, chunking
):
    rows = find_exact_duplicates(
        create_corpus_df(spark, EDGE_CASE_ROWS), chunking
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        [
            (1, 2, 5, False),
            (2, 2, 5, True),
            (2, 2, 5, False),
            (3, 2, 5, False),
            (None, 2, 5, False),
        ]
        + [
            (4, 4, 1, True),
            (4, 4, 1, True),
            (5, 7, 3, False),
            (6, 7, 3, False),
            (7, 7, 3, True),
        ]
        + [(8, 8, 2, True), (9, 8, 2, False), (10, 10, 1, True), (None, None, 1, True)]
    )
    assert {row.text_sha256 for row in rows if row.keep_id == 7} == {
        sha256().hexdigest()
    }


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 4, 4, 7, 8, 10, None]
    )


@pytest.mark.parametrize("shift", [0, 0x4E00], ids=["latin", "han"])
def test_chunking_is_lossless_and_stable_under_insertion(spark, shift):
    text = "".join(
        chr(ord(char) + shift + i % 7) for i, char in enumerate(LONG_TEXT[:60_000])
    )
    docs = create_corpus_df(spark, [(1, text), (2, "inserted" + text)])
    (original_chunks,), (shifted_chunks,) = docs.select(
        ChunkingSettings().split(col("text"))
    ).collect()
    assert b"".join(original_chunks) == text.encode()
    assert (
        len(set(original_chunks) & set(shifted_chunks))
        > 0.8 * len(original_chunks)
        > 10
    )


def test_empty_table(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).collect() == []
