"""Tests for the function call overhead of verifying a tile of texts against their sources."""

import cProfile

import numpy as np
import pyarrow as pa

from tests.llm.support import replace_words, generate_words, text_of
from tickerloom.llm.alignment import Passage, PassageSettings
from tickerloom.llm.compact_windows import _compute_window_batches
from tickerloom.llm.passage_tiles import _verify_tiles

SETTINGS = PassageSettings()
PASSAGE_TYPE = pa.struct(zip(Passage._fields, [pa.int64()] * 4 + [pa.float64()]))
OUTPUT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("passage", PASSAGE_TYPE)]
)


def make_tile_record(doc_id, words):
    row = {"doc_id": doc_id, "text": text_of(words).encode()}
    min_tokens = SETTINGS.min_tokens
    batch = pa.RecordBatch.from_pylist([row])
    window_table = pa.Table.from_batches(
        _compute_window_batches(SETTINGS.width, min_tokens, SETTINGS.functions, [batch])
    )
    windows = sorted(
        (max(left, center - min_tokens + 1), min(center, right - min_tokens), signature)
        for _, _, signature, left, center, right in map(
            dict.values, window_table.to_pylist()
        )
    )
    tile_fields = {"crowd": 0, "block": 0, "part": 0, "text_hash": 0, "probes": [0]}
    return {
        **row,
        **tile_fields,
        **dict(zip(("first", "last", "signature"), zip(*windows))),
    }


def run_verification(query_rows, source_rows):
    rows = [{**row, "is_source": False} for row in query_rows]
    rows += [{**row, "is_source": True} for row in source_rows]
    batches = _verify_tiles(SETTINGS, OUTPUT_TYPE, [pa.RecordBatch.from_pylist(rows)])
    return [row for batch in batches for row in batch.to_pylist()]


def test_batch_verification_matches_per_document_results_with_few_calls_per_pair():
    # Synthetic near duplicates: one template with random edits.
    template = generate_words("template", 300)
    rng = np.random.default_rng(0)
    variants = [
        make_tile_record(n, replace_words(template, rng.choice(300, 8).tolist(), n))
        for n in range(80)
    ]
    per_doc_results = [
        row for query in variants for row in run_verification([query], variants)
    ]
    with cProfile.Profile() as profile:
        batch_results = run_verification(variants, variants)
    assert batch_results == per_doc_results
    assert {row["doc_id"] for row in batch_results} >= set(range(10, 80))
    assert sum(entry.callcount for entry in profile.getstats()) < 30 * (80 * 79 // 2)
