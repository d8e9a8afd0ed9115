"""Tests that passage deduplication incurs overhead per batch, not per word, n-gram or tile."""

import cProfile
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import create_corpus_df, replace_words, generate_words, text_of
from tests.llm.test_passage_tiles import SETTINGS, OUTPUT_TYPE, make_tile_record
from tickerloom.llm import substring_dedup
from tickerloom.llm.passage_tiles import _verify_tiles
from tickerloom.llm.shingles import (
    GOLDEN_RATIO_64,
    concat_word_hashes,
    ngram_hashes,
    word_hashes,
)
from tickerloom.llm.tasks import explode_hashes


def test_only_long_words_are_hashed_individually(monkeypatch):
    # Synthetic input made of random bytes.
    rng = np.random.default_rng(0)
    texts = [b" ".join(rng.bytes(size) for size in range(40)) for _ in range(200)]
    expected = np.concatenate(list(map(word_hashes, texts)))
    digest_spy = Mock(wraps=xxhash.xxh3_64_intdigest)
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", digest_spy)
    assert concat_word_hashes(pa.array(texts))[0].tolist() == expected.tolist()
    assert digest_spy.call_count == sum(
        len(word) > 16 for text in texts for word in text.split()
    )


@pytest.mark.parametrize("width", [1, 2, 5, 50, 60, 61])
def test_ngram_hashes_match_polynomial_hash(width):
    hashes = np.random.default_rng(0).integers(2**64, size=60, dtype=np.uint64)
    ngrams = (hashes[start : start + width].tolist() for start in range(61 - width))
    expected = [
        sum(word_hash * GOLDEN_RATIO_64**i for i, word_hash in enumerate(ngram)) % 2**64
        for ngram in ngrams
    ]
    assert ngram_hashes(hashes, width).tolist() == expected


def test_small_tiles_are_batched_without_cross_tile_matches():
    passage, rows = generate_words("passage", 120), []
    for tile_id in range(200):
        query, source = make_tile_record(
            1000 + tile_id, replace_words(passage, [60])
        ), make_tile_record(tile_id, passage)
        rows += [
            {**row, "crowd": tile_id, "is_source": row is source}
            for row in (query, source)
        ]
    batch = pa.RecordBatch.from_pylist(rows)
    with cProfile.Profile() as profile:
        matches = pa.Table.from_batches(
            _verify_tiles(SETTINGS, OUTPUT_TYPE, [batch])
        ).to_pylist()
    matched_pairs = [(row["doc_id"], row["passage"]["source_id"]) for row in matches]
    assert matched_pairs == [(1000 + tile_id, tile_id) for tile_id in range(200)]
    assert sum(entry.callcount for entry in profile.getstats()) < 200 * 200


def test_ngrams_unique_to_one_document_are_not_exploded(spark, monkeypatch):
    row_counts = []

    def explode_and_count(*args):
        exploded_df = explode_hashes(*args)
        row_counts.append(exploded_df.count())
        return exploded_df

    monkeypatch.setattr(substring_dedup, "explode_hashes", explode_and_count)
    passage = generate_words("passage", 50)
    doc_parts = [
        (passage[:40], generate_words(seed, 30), passage[30:]) for seed in range(30)
    ]
    doc_parts += [
        (generate_words("one", 20), passage),
        (generate_words("other", 9), passage, generate_words("after", 9)),
    ]
    docs = create_corpus_df(spark, enumerate(text_of(*parts) for parts in doc_parts))
    rows = substring_dedup.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.n_removed_words for row in rows] == [0] * 31 + [50]
    assert list(map(tuple, rows[-1].passages)) == [(9, 59, 30, 20, 1.0)]
    assert max(row_counts) == 2
