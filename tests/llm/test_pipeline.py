"""Tests for the corpus pipeline, from raw documents to token ids."""

from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.support import create_corpus_df, replace_words, generate_words, text_of
from tickerloom.llm.queries import tokenizer_path
from tickerloom.llm.staging import materialize

INPUT_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    first_words = generate_words("first", 200)
    second_words = generate_words("second", 200)
    rows = [
        (1, text_of(first_words), "en", "a"),
        (1, text_of(first_words), "en", "a"),
        (2, "\n".join(first_words), None, "a"),
        (3, text_of(replace_words(first_words, [100])), "en", "b"),
        (4, text_of(second_words), "en", None),
        (5, None, None, None),
        (6, "", "en", "a"),
        (7, "spam " * 200, "en", "b"),
        (None, text_of(generate_words("long", 30_000)), "en", "b"),
    ]
    expected = [
        [1, 1, 2, 3, 4, None],
        [1, 3, 4, None],
        [1, 4, None],
        [1, 1, 1, 4, 4, 4, None],
    ]
    docs = input_df = create_corpus_df(spark, rows, INPUT_SCHEMA)
    for (_, stage), expected_ids in zip(STAGES, expected):
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        assert Counter(row.doc_id for row in docs.collect()) == Counter(expected_ids)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded_rows = STAGES[-1][1](spark, docs, "").collect()
    assert Counter((row.doc_id, *row.ids) for row in encoded_rows) == Counter(
        (row.doc_id, *tokenizer.encode(row.text).ids) for row in docs.collect()
    )


def test_encoding_stage_returns_digest_of_decoded_text(spark):
    texts = ["Héllo, world!", "", text_of(generate_words("long", 4000))]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    decoded = (tokenizer.decode(tokenizer.encode(text).ids, False) for text in texts)
    expected = [sha256(text.encode()).hexdigest() for text in decoded]
    rows = STAGES[-1][1](spark, create_corpus_df(spark, enumerate(texts)), "").collect()
    assert [row.decoded_sha256 for row in sorted(rows)] == expected


@pytest.mark.parametrize("count", [0, 1])
def test_run_handles_empty_and_single_document_input(spark, tmp_path, count):
    rows = [(1, text_of(generate_words("only", 60)), "en", "a")] * count
    create_corpus_df(spark, rows, INPUT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [row.doc_id for row in run(spark, str(tmp_path)).collect()] == [1] * count
