"""Tests for compact windows and substring deduplication."""

import numpy as np
import pytest

from tests.llm.support import (
    create_corpus_df,
    replace_words,
    ascii_lower,
    generate_words,
    build_shingles,
    text_of,
    split_words,
)
from tickerloom.llm import passage_tiles, staging
from tickerloom.llm.compact_windows import build_cartesian_nodes
from tickerloom.llm.queries import repeated_passages
from tickerloom.llm.substring_dedup import remove_repeated_passages


def assert_sound_and_complete(texts, rows):
    """Assert that removed passages meet the similarity threshold and cover all exact 50-word duplicates."""
    words_by_doc = {
        doc_id: split_words(ascii_lower(text)) for doc_id, text in texts.items()
    }
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    seen_hashes = set()
    for row in sorted(rows, key=lambda row: row.doc_id):
        words, removed_indices = words_by_doc[row.doc_id], set()
        for start, end, source_id, source_start, similarity in row.passages:
            assert end - start >= 50 and source_id < row.doc_id and similarity >= 0.8
            shingles = build_shingles(words[start:end], 5)
            assert len(
                shingles & build_shingles(words_by_doc[source_id], 5)
            ) >= 0.8 * len(shingles)
            assert (
                words[start : start + 5]
                == words_by_doc[source_id][source_start : source_start + 5]
            )
            removed_indices.update(range(start, end))
        window_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        duplicate_starts = (
            start
            for start, window_hash in enumerate(window_hashes)
            if window_hash in seen_hashes
        )
        assert all(
            removed_indices.issuperset(range(start, start + 50))
            for start in duplicate_starts
        )
        seen_hashes.update(window_hashes)
        original_words = split_words(texts[row.doc_id])
        assert split_words(row.text) == [
            word for i, word in enumerate(original_words) if i not in removed_indices
        ]
        assert row.n_removed_words == len(removed_indices) and (
            removed_indices or row.text == texts[row.doc_id]
        )


def test_query_removes_all_exact_duplicate_passages(
    spark, sample_dir, sample_documents
):
    rows = repeated_passages(spark, sample_dir).collect()
    assert_sound_and_complete(
        {row["doc_id"]: row["text"] for row in sample_documents}, rows
    )
    assert 0 < sum(row.has_repeat for row in rows) < len(rows) / 2


def test_removes_exact_and_near_duplicate_passages(spark, no_broadcasts):
    passage = generate_words("passage", 50)
    near_passage = generate_words("near", 150)
    long_passage = generate_words("long", 60_000)
    doc_segments = [
        # The first document contains every shingle of the passage, but not the contiguous passage.
        (passage[:40], generate_words(0, 9), passage[30:]),
        *(
            (generate_words(seed, seed), passage, generate_words(f"after {seed}", 20))
            for seed in range(1, 40)
        ),
        (generate_words("before", 30), near_passage),
        (
            generate_words("other", 7),
            replace_words(near_passage, [35, 75]),
            generate_words("after", 30),
        ),
        (
            generate_words("third", 3),
            near_passage[:45],
            ["inserted"],
            near_passage[45:90],
            near_passage[91:130],
        ),
        (replace_words(near_passage, range(5, 150, 12), "many"),),
        (passage[:49],),
        (long_passage,),
        (generate_words("end", 5), long_passage[-60:]),
        (["la"] * 5000,),
        (["La"] * 70, ["fin"]),
    ]
    texts = {doc_id: text_of(*segments) for doc_id, segments in enumerate(doc_segments)}
    rows = (
        remove_repeated_passages(create_corpus_df(spark, texts.items()))
        .orderBy("doc_id")
        .collect()
    )
    assert_sound_and_complete(texts, rows)
    removed_counts = [row.n_removed_words for row in rows]
    assert removed_counts == [0, 0] + [50] * 38 + [0, 150, 130, 0, 0, 0, 60, 0, 70]


@pytest.mark.parametrize("decoys", [1, 40])
def test_finds_near_duplicate_when_earlier_documents_share_its_shingles(spark, decoys):
    passage = generate_words("passage", 60)
    doc_segments = [
        (passage[:40], generate_words(seed, 30), passage[30:]) for seed in range(decoys)
    ]
    doc_segments += [
        (generate_words("before", 9), passage),
        (replace_words(passage, [20]), generate_words("after", 9)),
    ]
    texts = {doc_id: text_of(*segments) for doc_id, segments in enumerate(doc_segments)}
    rows = (
        remove_repeated_passages(create_corpus_df(spark, texts.items()))
        .orderBy("doc_id")
        .collect()
    )
    assert_sound_and_complete(texts, rows)
    assert [row.n_removed_words for row in rows] == [0] * (decoys + 1) + [60]
    assert [match.source_id for match in rows[-1].passages] == [decoys]


def test_finds_near_duplicate_when_source_is_also_a_duplicate(spark):
    original = generate_words("template", 60)
    variants = [
        original,
        replace_words(original, [20]),
        replace_words(original, [20, 40]),
    ]
    docs_df = create_corpus_df(spark, enumerate(map(text_of, variants)))
    rows = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [row.n_removed_words for row in rows] == [0, 60, 60]


def test_compares_similar_documents_without_materializing_all_pairs(spark, monkeypatch):
    original_write = staging._write
    staged_row_counts = []

    def write_and_count(df, path):
        staged_df = original_write(df, path)
        staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(staging, "_write", write_and_count)
    template = generate_words("template", 60)
    # These variants share most of their shingles, but no pair reaches the similarity threshold.
    variants = [replace_words(template, [20, 23], seed) for seed in range(200)]
    variants += [template, replace_words(template, [40])]
    docs_df = create_corpus_df(spark, enumerate(map(text_of, variants)))
    rows = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [row.n_removed_words for row in rows] == [0] * 201 + [60]
    assert [match.source_id for match in rows[-1].passages] == [200]
    assert max(staged_row_counts) <= sum(map(len, variants))


def test_results_are_independent_of_tile_size(spark, monkeypatch):
    template = generate_words("template", 200)
    rng = np.random.default_rng(0)
    variants = [
        replace_words(template, rng.choice(200, 6).tolist(), seed) for seed in range(40)
    ]
    docs_df = create_corpus_df(spark, enumerate(map(text_of, variants)))
    expected = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    monkeypatch.setattr(passage_tiles, "_TILE_BYTES", 4000)
    monkeypatch.setattr(passage_tiles, "_TILE_SOURCES", 5)
    assert remove_repeated_passages(docs_df).orderBy("doc_id").collect() == expected


def test_handles_edge_case_rows(spark):
    text = text_of(generate_words("text", 60))
    cases = [
        (None, text, text),
        (1, None, None),
        (2, "", ""),
        (3, text, text),
        (3, text, text),
        (3, f"{text} {text}", f"{text} {text}"),
        (4, f" é\n{text.upper()}\n😀", " é\n😀"),
        (4, f" é\n{text.upper()}\n😀", " é\n😀"),
        (4, "short", "short"),
    ]
    rows = [(i, *row[:2]) for i, row in enumerate(cases)]
    docs_df = create_corpus_df(spark, rows, "at int, doc_id int, text string")
    deduplicated_rows = remove_repeated_passages(docs_df).orderBy("at").collect()
    assert [row.text for row in deduplicated_rows] == [row[2] for row in cases]


@pytest.mark.parametrize("different_values", [3, 1000])
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(different_values):
    lengths = np.array([40, 0, 4, 5, 61])
    hashes = (
        np.random.default_rng(0).integers(different_values, size=110).astype(np.uint64)
        << 32
    )
    nodes = build_cartesian_nodes(hashes, lengths, 5).T.tolist()
    for doc_index, doc_hashes in enumerate(np.split(hashes, lengths.cumsum())):
        for start in range(len(doc_hashes)):
            for end in range(start + 5, len(doc_hashes) + 1):
                min_hashes = [
                    doc_hashes[centre]
                    for node_doc_index, left, centre, right in nodes
                    if node_doc_index == doc_index
                    and left <= start <= centre < end <= right
                ]
                assert min_hashes == [doc_hashes[start:end].min()]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []
