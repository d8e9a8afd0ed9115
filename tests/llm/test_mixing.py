"""Tests for source mixing: water-filling allocation and document resampling."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.support import create_corpus_df, uses_python_udf, split_words
from tickerloom.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tickerloom.llm.queries import source_mix

INPUT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_ROWS = [
    *((doc_id, "word " * (1 + doc_id % 9), "big") for doc_id in range(3000)),
    *((doc_id, "word " * 20, "Zeta") for doc_id in range(3000, 3010)),
    *((doc_id, "word " * 20, None) for doc_id in range(3010, 3075)),
    *[(None, "word " * 5, "é")] * 2,
    (4000, None, "void"),
    (4001, "", "big"),
]


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        water_level = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if water_level * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: water_level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows, texts_and_sources):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for text, source in texts_and_sources:
        source_sizes[source] += len(split_words(text))
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    assert len(plan_rows) == len(texts_and_sources)
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        copies = [row.copies for row in rows]
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert max(copies) <= min(3, min(copies) + 1)
        abs_error = abs(sum(row.size * row.copies for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6


def test_query_meets_targets_without_python_udfs(spark, sample_dir, sample_documents):
    result_df = source_mix(spark, sample_dir)
    rows = result_df.collect()
    assert_meets_targets(
        rows, [(row["text"], row["source"]) for row in sample_documents]
    )
    assert all(
        row.taken == row.size * row.copies for row in rows
    ) and not uses_python_udf(result_df)


def test_mixed_rows_match_plan_with_iterative_clamping(spark, no_broadcasts):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS, INPUT_SCHEMA)
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))
    plan_rows = plan_mix(docs, weights_df).collect()
    assert_meets_targets(plan_rows, [row[1:] for row in EDGE_CASE_ROWS])
    mixed_df = mix_sources(docs.repartition(7), weights_df)
    assert mixed_df.columns == docs.columns
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_sampling_depends_on_seed_and_excludes_sources_without_positive_weight(spark):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS, INPUT_SCHEMA)
    weights_df = spark.createDataFrame(
        [("big", 1.0), ("Zeta", -1.0)], "source string, weight double"
    )
    sample_a, sample_b = (
        mix_sources(docs, weights_df, MixConfig(0.5, seed=seed)).collect()
        for seed in (1, 2)
    )
    assert {row.source for row in sample_a + sample_b} == {"big"}
    assert {row.doc_id for row in sample_a} != {row.doc_id for row in sample_b}


def test_empty_table(spark):
    docs = create_corpus_df(spark, [], INPUT_SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == []
