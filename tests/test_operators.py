"""Tests for the generic operators, using inputs that exercise their large-group and skew paths."""

import random
import statistics
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lag, row_number, spark_partition_id

from tickerloom.operators import cooccurrence, series
from tickerloom.operators.components import connected_components
from tickerloom.operators.correlation import (
    find_top_correlations,
    find_spanning_edges,
    group_by_tile_pair,
)
from tickerloom.operators.neighbours import find_nearest_neighbours
from tickerloom.operators.offsets import audit_offsets
from tickerloom.operators.ordering import with_position
from tickerloom.operators.substrings import contains_join

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture
def many_ranges(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def skewed(spark, tiny_blocks, many_ranges):
    """Skewed data with two hot keys, two low-volume keys and long runs of nulls."""
    rng = random.Random(5)
    sizes = {"hot": 400, "warm": 61, "cold": 4, "single": 1}
    values = {
        key: [
            rng.randrange(9) if step % 50 in (3, 4, 20) else None
            for step in range(size)
        ]
        for key, size in sizes.items()
    }
    rows = [
        (key, step, value) for key in values for step, value in enumerate(values[key])
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, step int, value int"), values


def test_positions_are_contiguous_across_range_partitions(spark, many_ranges):
    numbered_df = with_position(spark.range(5000).repartition(5), [desc("id")])
    assert all(row.position == 5000 - row.id for row in numbered_df.collect())
    assert with_position(spark.range(0), ["id"]).isEmpty()


@pytest.mark.parametrize("lookback", [1, 7, 20])
def test_rolling_window_covers_full_lookback_with_bounded_block_size(skewed, lookback):
    df, values = skewed

    def compute(blocks_df, window):
        lagged_step = lag("step", lookback).over(window)
        return blocks_df.withColumns(
            {"earlier": lagged_step, "held": row_number().over(window)}
        )

    result = series.apply_rolling_window(
        df, ["key"], ["step"], lookback, compute
    ).collect()
    assert len(result) == sum(map(len, values.values()))
    assert all(
        r.earlier == (r.step - lookback if r.step >= lookback else None) for r in result
    )
    assert max(row.held for row in result) <= max(7, lookback) + lookback


def test_row_numbers_restart_in_each_group(skewed):
    numbered_df = series.with_row_number(skewed[0], ["key"], ["step"], "number")
    assert all(row.number == row.step + 1 for row in numbered_df.collect())


def test_forward_fill_spans_all_null_blocks(skewed):
    df, values = skewed
    for key, step, value in series.forward_fill(
        df, ["key"], ["step"], "value"
    ).collect():
        non_null = [v for v in values[key][: step + 1] if v is not None]
        assert value == (non_null[-1] if non_null else None)


def test_medians_are_exact(skewed):
    df, values = skewed
    non_null = {
        key: [v for v in group if v is not None] for key, group in values.items()
    }
    expected = {
        key: statistics.median(group) for key, group in non_null.items() if group
    }
    assert (
        dict(series.median_per_key(df, ["key"], "value", "median").collect())
        == expected
    )


@few_examples
@given(
    texts=st.sets(st.text("ab .𝔘", max_size=300), min_size=10, max_size=30),
    patterns=st.sets(
        st.text("ab .𝔘", min_size=1, max_size=7), min_size=10, max_size=40
    ),
)
def test_contains_join_matches_python_substring_search(spark, texts, patterns):
    long_text = "".join(sorted(texts)) + "ab" * 200 + "end"
    texts, patterns = texts | {long_text}, patterns | {
        long_text[-290:],
        long_text[120:140],
    }
    matches_df = contains_join(
        spark.createDataFrame(list(zip(texts)), "text string"),
        "text",
        spark.createDataFrame(list(zip(patterns)), "pattern string"),
        "pattern",
    )
    expected = [
        (text, pattern) for text in texts for pattern in patterns if pattern in text
    ]
    assert sorted((row.text, row.pattern) for row in matches_df.collect()) == sorted(
        expected
    )


@few_examples
@given(
    runs=st.lists(
        st.tuples(st.integers(-200, 200), st.integers(1, 130)), min_size=1, max_size=6
    )
)
def test_offset_gaps_are_counted_across_bitmap_word_boundaries(spark, runs):
    offsets = [start + step for start, length in runs for step in range(length)]
    log_df = spark.createDataFrame(
        [(0, o, 0) for o in offsets], "part int, msg_offset long, logged_at int"
    )
    report = audit_offsets(log_df, ["part"]).first()
    distinct = set(offsets)
    assert (report.messages, report.redelivered) == (
        len(distinct),
        len(offsets) - len(distinct),
    )
    assert report.gaps == sum(offset - 1 not in distinct for offset in distinct) - 1
    assert report.missing_offsets == max(offsets) - min(offsets) + 1 - len(distinct)


def test_connected_components_resolves_long_chains(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (502, 501), (900, 900)]
    roots = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert sorted(roots) == [
        *((node, 0) for node in range(1, 200)),
        (501, 500),
        (502, 500),
    ]


def test_cooccurrence_avoids_pair_explosion_on_large_set(spark):
    sets = [(list(range(100_000)), 1), ([1, 2, 3], 2), ([2, 3, -1], 3)]
    df = spark.createDataFrame(sets, "items array<int>, seen int")
    memberships_df = cooccurrence.build_set_memberships(df, col("items"), "seen")
    pairs = sorted(cooccurrence.count_frequent_pairs(memberships_df).collect())
    assert pairs == [(1, 2, 2, 2), (1, 3, 2, 2), (2, 3, 3, 3)]
    counts_df = cooccurrence.count_distinct_partners(memberships_df).where("item < 3")
    assert dict(counts_df.collect()) == {-1: 2, 0: 99_999, 1: 99_999, 2: 100_000}


@pytest.fixture(scope="module")
def correlated(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(60, 4))[:, np.arange(40) % 4] + rng.normal(
        0, 0.7, (60, 40)
    )
    values[rng.random(values.shape) < 0.25] = np.nan
    pdf = pd.DataFrame(values, columns=[f"s{i:02}" for i in range(40)])
    pdf["s38"], pdf["s39"] = pdf["s00"], 0.3
    rows = [("all", name, list(pdf[name].dropna().items())) for name in pdf]
    schema = "team string, id string, points array<struct<step int, value double>>"
    return spark.createDataFrame(rows, schema), pdf.corr(min_periods=30).round(6)


@pytest.mark.parametrize("tile", [3, 512])
def test_top_correlations_are_independent_of_tile_size(correlated, tile):
    df, matrix = correlated
    actual = find_top_correlations(df, ["team"], 5, 30, tile).collect()
    expected = [
        (name, position, partner, value)
        for name in matrix
        for position, (partner, value) in enumerate(
            matrix[name].drop(name).dropna().nlargest(5).items(), 1
        )
    ]
    assert (
        sorted((r.id, r.position, r.partner, float(r.correlation)) for r in actual)
        == expected
    )


@pytest.mark.parametrize("tile", [3, 512])
def test_spanning_edges_preserve_connected_components(spark, correlated, tile):
    df, matrix = correlated
    all_edges = [(a, b) for a, b in combinations(matrix, 2) if matrix[a][b] >= 0.7]
    expected = connected_components(spark.createDataFrame(all_edges)).collect()
    actual = connected_components(
        find_spanning_edges(df, ["team"], 0.7, 30, tile)
    ).collect()
    assert sorted(actual) == sorted(expected)


def test_single_group_tile_pairs_are_spread_across_all_partitions(
    correlated, no_broadcasts
):
    sizes_df = (
        group_by_tile_pair(correlated[0], ["team"], 3)
        .count()
        .groupBy(spark_partition_id())
        .count()
    )
    pair_counts = [row["count"] for row in sizes_df.collect()]
    assert len(pair_counts) == 8 and max(pair_counts) < sum(pair_counts) / 3


def test_neighbour_search_recall_on_random_vectors_with_duplicates(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 30))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(rows, "id string, vector array<double>")
    result_pdf = find_nearest_neighbours(points_df, 5).toPandas()
    query_ids = result_pdf.id.astype(int)
    neighbour_ids = result_pdf.neighbour.astype(int)
    similarities = vectors @ vectors.T - 9 * np.eye(3000)
    assert len(result_pdf) == len(set(zip(query_ids, neighbour_ids))) == 15_000
    assert np.allclose(result_pdf.similarity, similarities[query_ids, neighbour_ids])
    in_top_k = (
        result_pdf.similarity >= np.sort(similarities, axis=1)[query_ids, -5] - 1e-9
    )
    assert (
        in_top_k[query_ids % 3 == 0].all()
        and in_top_k[query_ids % 3 != 0].mean() >= 0.85
    )


@pytest.mark.parametrize("count", [1, 4])
def test_neighbour_search_returns_all_pairs_with_fewer_than_k_points(spark, count):
    rows = [(str(i), vector) for i, vector in enumerate(np.eye(4)[:count].tolist())]
    points_df = spark.createDataFrame(rows, "id string, vector array<double>")
    assert find_nearest_neighbours(points_df, 5).count() == count * (count - 1)
