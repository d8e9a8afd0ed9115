"""Tests for the vectorized hashing and grouping helpers."""

import numpy as np
import pyarrow as pa

from tickerloom.llm.shingles import (
    concat_word_hashes,
    representative_indices,
    word_hashes,
)
from tickerloom.llm.tasks import collect_by_key, explode_hashes, pack_hashes


def test_sliced_array_word_hashes_match_per_text_hashes():
    # Synthetic input that includes invalid UTF-8.
    texts = [
        b"left out",
        b" A\tb\r\n",
        b"",
        b" ",
        b"e\xff\xa0\x1c\x0bF\x0c\xc3\x89",
        b"a  B",
    ]
    hashes, lengths = concat_word_hashes(pa.array(texts).slice(1))
    expected = [word_hashes(text) for text in texts[1:]]
    assert lengths.tolist() == list(map(len, expected))
    assert hashes.tolist() == np.concatenate(expected).tolist()


def test_only_equal_hashes_share_a_representative():
    hashes = np.random.default_rng(0).integers(500, size=2000).astype(np.uint64)
    indices = representative_indices(hashes)
    assert (hashes[indices] == hashes).all() and len(set(indices)) == len(set(hashes))


def test_collect_by_key_handles_keys_spanning_batches(spark):
    df = spark.range(40_000).selectExpr("id", "if(id < 25000, 7, id % 50) AS key")
    grouped_df = collect_by_key(df, "key", "items").selectExpr(
        "key", "sort_array(items.id)"
    )
    expected = df.groupBy("key").agg({"id": "collect_list"}).collect()
    assert sorted(map(tuple, grouped_df.collect())) == sorted(
        (k, sorted(ids)) for k, ids in expected
    )


def test_packed_hashes_round_trip_with_positions(spark):
    packed = pack_hashes(np.array([7, 2**64 - 1, 0], np.uint64), np.array([0, 2, 2, 3]))
    rows = zip("abc", [10, 20, 30], packed.to_pylist())
    df = spark.createDataFrame(rows, "key string, first int, hashes binary")
    actual = (
        explode_hashes(df, "hashes", "hash").select("key", "place", "hash").collect()
    )
    assert sorted(map(tuple, actual)) == [("a", 10, 7), ("a", 11, -1), ("c", 30, 0)]
