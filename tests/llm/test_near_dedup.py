"""Tests for HyperMinHash sketches and near-duplicate connected components."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    brute_force_components,
    create_corpus_df,
    replace_words,
    ascii_lower,
    generate_words,
    build_shingles,
    text_of,
    split_words,
)
from tickerloom.llm.group_links import BlockingSettings
from tickerloom.llm.hyperminhash import (
    estimate_collisions,
    compute_match_fraction,
    build_sketch,
)
from tickerloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tickerloom.llm.queries import near_duplicates


def test_query_matches_brute_force_components(spark, sample_dir, sample_documents):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    component_ids = brute_force_components(texts, width=2)
    assert sorted(map(tuple, near_duplicates(spark, sample_dir).collect())) == [
        (
            doc_id,
            len(build_shingles(split_words(ascii_lower(text)), 2)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in sorted(texts.items())
    ]


def test_small_blocks_preserve_components_near_similarity_threshold(
    spark, no_broadcasts
):
    rng = random.Random(1)
    base_words = generate_words("base", 60)
    chain_words = generate_words("chain", 200)
    variants = [
        replace_words(base_words, rng.sample(range(60), rng.randint(1, 4)), seed)
        for seed in range(150)
    ]
    variants += [chain_words[start : start + 50] for start in range(0, 150, 5)]
    rng.shuffle(variants)
    texts = dict(enumerate(map(text_of, variants)))
    docs = create_corpus_df(spark, texts.items())
    result_df = find_near_duplicates(
        docs, SimilarityConfig(width=2), BlockingSettings(6, 16, 1)
    )
    expected = brute_force_components(texts, width=2)
    assert {row.doc_id: row.component_id for row in result_df.collect()} == expected
    assert 10 < len(set(expected.values())) < 100


def test_dedup_handles_edge_cases(spark):
    long_doc_words = generate_words("long", 100_000)
    expected = [
        (1, None, 0, 1, True),
        (2, " \n", 0, 2, True),
        (3, "One", 1, 3, True),
        (4, " oNE\t", 1, 3, False),
        (4, " oNE\t", 1, 3, False),
        (4, "", 0, 3, False),
        (None, "one", 1, None, True),
        (5, "É", 1, 5, True),
        (6, "é", 1, 6, True),
        (-7, "a b c d e f g h", 4, -7, True),
        (8, "a b c d e f g h i", 5, -7, False),
        (9, "a b c d e f g", 3, 9, True),
        (10, text_of(long_doc_words), 99_996, 10, True),
        (
            11,
            text_of(replace_words(long_doc_words, range(0, 100_000, 100))),
            99_996,
            10,
            False,
        ),
    ]
    docs = create_corpus_df(spark, [row[:2] for row in expected])
    actual = Counter(map(tuple, find_near_duplicates(docs).collect()))
    assert actual == Counter((row[0], *row[2:]) for row in expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        r[0] for r in expected if r[4]
    )


@pytest.mark.parametrize("size", [10, 200, 20_000])
def test_register_match_rate_approximates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    match_rates = []
    estimates = []
    for _ in range(100):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        sketch_a = build_sketch(np.sort(hashes[size // 10 :]))
        sketch_b = build_sketch(np.sort(hashes[: -size // 10]))
        match_rates.append((sketch_a == sketch_b).mean())
        estimates.append(compute_match_fraction(sketch_a, sketch_b[None])[0][0])
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.015)
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015) and min(estimates) > 0.7


def test_collisions_between_disjoint_sets_match_estimate():
    rng = np.random.default_rng(0)
    hash_sets = np.sort(rng.integers(2**64, size=(300, 3000), dtype=np.uint64))
    sketches = np.array([build_sketch(hashes) for hashes in hash_sets])
    mean_collisions = np.mean(
        [
            np.prod(compute_match_fraction(sketch, sketches[100:]), axis=0)
            for sketch in sketches[:100]
        ]
    )
    assert mean_collisions == pytest.approx(
        estimate_collisions(3000, np.array([3000]))[0], rel=0.15
    )


def test_empty_table(spark):
    assert find_near_duplicates(create_corpus_df(spark, [])).collect() == []
