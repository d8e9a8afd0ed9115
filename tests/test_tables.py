"""Test that keyed Parquet tables have key-value semantics and atomic writes."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support.data import create_df, append_landing_file, get_physical_plan
from tickerloom.news.articles import combine_versions
from tickerloom.operators import keyed
from tickerloom.schemas import NEWS, TIME, Dataset
from tickerloom.session import overridden
from tickerloom.sources.folders import Folder
from tickerloom.sources.layers import get_layer_path
from tickerloom.sources.tables import MAX_LAYERS, Table

COUNTS = Dataset(
    "counts", {"name": "string", "n": "bigint", "note": "string"}, key=("name",)
)
TICKS = Dataset("ticks", {"ts": TIME, "n": "bigint"}, key=("ts",), day_of="ts")


def counts(spark, **values):
    return create_df(
        spark, COUNTS, [{"name": name, "n": n} for name, n in values.items()]
    )


def read_counts(table, days=None):
    rows = table.read(days).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row.n for row in rows}


def snapshot_parquet_files(table):
    return {path: path.read_bytes() for path in Path(table.path).rglob("*.parquet")}


@pytest.mark.parametrize("with_base", [False, True])
def test_random_upserts_and_deletes_match_dict_across_compactions(
    spark, warehouse, with_base
):
    rng = random.Random(3)
    keys = [datetime(2025, 3, day, hour) for day in (28, 29, 30) for hour in range(4)]
    expected = dict.fromkeys(keys[::2], -1) if with_base else {}
    if with_base:
        append_landing_file(
            warehouse, TICKS, [{"ts": ts, "n": n} for ts, n in expected.items()]
        )
    table = warehouse.table(TICKS)
    for batch_index in range(2 * MAX_LAYERS + 3):
        batch_keys = rng.sample(keys[2:], 3)
        batch_df = create_df(
            spark, TICKS, [{"ts": ts, "n": batch_index} for ts in batch_keys]
        )
        if batch_index % 3 == 2:
            table.delete(batch_df)
            expected = {ts: n for ts, n in expected.items() if ts not in batch_keys}
        else:
            table.upsert(batch_df)
            expected |= dict.fromkeys(batch_keys, batch_index)
        assert read_counts(table) == expected
    assert len(list(Path(table.path).iterdir())) - len(table.superseded()) <= MAX_LAYERS
    assert read_counts(table, [date(2025, 3, 29)]) == {
        t: n for t, n in expected.items() if t.day == 29
    }
    assert read_counts(table, []) == {}
    assert (
        dict(spark.read.parquet(table.compact()).select("ts", "n").collect())
        == expected
    )
    assert read_counts(table) == expected


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_read_touched_returns_latest_rows_and_respects_broadcast_limit(
    spark, warehouse, monkeypatch, no_broadcasts, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_DIGESTS", broadcast_limit)
    append_landing_file(
        warehouse,
        COUNTS,
        [{"name": name, "n": 0} for name in ("old", "new", "gone", "other")],
    )
    table = warehouse.table(COUNTS)
    table.upsert(counts(spark, new=1, gone=1))
    table.delete(counts(spark, gone=0))
    matched_df = table.read_touched(counts(spark, old=9, new=9, gone=9, unknown=9))
    assert sorted((row.name, row.n) for row in matched_df.collect()) == [
        ("new", 1),
        ("old", 0),
    ]
    assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) == bool(
        broadcast_limit
    )


def test_missing_table_is_created_with_declared_schema(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(TICKS)
    warehouse.table(TICKS).create()
    assert dict(warehouse.read(TICKS).dtypes) == TICKS.columns
    assert warehouse.read(TICKS).isEmpty()


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, warehouse):
    table = warehouse.table(COUNTS)
    table.upsert(counts(spark, a=1))
    error_expr = when(col("name") == "b", raise_error("no space left")).otherwise(
        col("n")
    )
    with pytest.raises(Exception, match="no space left"):
        table.replace(counts(spark, a=2, b=2).withColumn("n", error_expr))
    assert read_counts(table) == {"a": 1}
    table.upsert(counts(spark, c=3))
    assert read_counts(table) == {"a": 1, "c": 3}


def test_writes_preserve_existing_files_and_snapshot_isolation(spark, warehouse):
    table = warehouse.table(COUNTS)
    table.upsert(counts(spark, a=1))
    files_before = snapshot_parquet_files(table)
    snapshot_df = table.read()
    table.replace(counts(spark, b=2))
    assert files_before.items() <= snapshot_parquet_files(table).items()
    assert [row.name for row in snapshot_df.collect()] == ["a"]
    assert read_counts(table) == {"b": 2}


def test_patch_updates_only_given_columns_and_never_inserts(spark, warehouse):
    table = warehouse.table(COUNTS)
    table.upsert(counts(spark, a=1, b=1).withColumn("note", lit("kept")))
    table.patch(counts(spark, a=None, c=5).drop("note"))
    assert sorted(map(tuple, table.read().collect())) == [
        ("a", None, "kept"),
        ("b", 1, "kept"),
    ]


def test_patch_with_skip_nulls_preserves_existing_values(spark, warehouse):
    table = warehouse.table(COUNTS)
    table.upsert(counts(spark, a=1, b=1))
    table.patch(counts(spark, a=None, b=2), skip_nulls=True)
    assert read_counts(table) == {"a": 1, "b": 2}


def test_replace_groups_writes_only_changed_rows(spark, warehouse):
    table = warehouse.table(COUNTS)
    table.upsert(counts(spark, same=1, changed=1, gone=1, outside=1))
    group_keys_df = counts(spark, same=0, changed=0, gone=0, new=0).select("name")
    table.replace_groups(group_keys_df, counts(spark, same=1, changed=2, new=3))
    assert read_counts(table) == {"same": 1, "changed": 2, "new": 3, "outside": 1}
    assert spark.read.parquet(str(max(Path(table.path).iterdir()))).count() == 3


def test_directory_listings_per_write_stay_small_as_history_grows(
    spark, tmp_path, monkeypatch
):
    names, listings = Folder.names, []
    monkeypatch.setattr(
        Folder, "names", lambda self: listings.append(names(self)) or listings[-1]
    )
    listing_counts = {}
    for num_writes in (10, 10_250):
        table = Table(spark, str(tmp_path / str(num_writes)), COUNTS)
        for version in range(1, num_writes):
            Path(get_layer_path(table.path, version, version), "_SUCCESS").mkdir(
                parents=True
            )
        table.replace(counts(spark, a=1))
        listings.clear()
        table.patch(counts(spark, a=2))
        listing_counts[num_writes] = len(listings)
        assert max(map(len, listings)) < 300 and read_counts(table) == {"a": 2}
        assert len(table.superseded()) == num_writes - 1
    assert listing_counts[10_250] <= 3 * listing_counts[10]


def test_active_layers_are_discovered_across_nested_directories(spark, warehouse):
    table = warehouse.table(COUNTS)
    for name, failed_version in (("a", 98), ("b", 99), ("c", 9_998), ("d", 20_000)):
        Path(get_layer_path(table.path, failed_version, failed_version)).mkdir(
            parents=True, exist_ok=True
        )
        table.upsert(counts(spark, **{name: 1, "last": failed_version}))
    assert read_counts(table) == {"a": 1, "b": 1, "c": 1, "d": 1, "last": 20_000}


def test_day_filter_is_pushed_down_to_base_scan(spark, warehouse):
    ticks = [{"ts": datetime(2025, 3, day, 23, 59), "n": day} for day in (28, 29, 30)]
    append_landing_file(warehouse, TICKS, ticks)
    df = warehouse.table(TICKS).read_touched(
        create_df(spark, TICKS, ticks), days=["2025-03-29"]
    )
    pushed_filters = (
        "GreaterThanOrEqual(ts,2025-03-29T00:00), LessThan(ts,2025-03-30T00:00)"
    )
    assert pushed_filters in get_physical_plan(df) and [
        row.n for row in df.collect()
    ] == [29]


def test_point_lookup_by_link_scans_small_fraction_of_articles(spark, warehouse):
    table = warehouse.table(NEWS)
    table.replace(
        spark.range(400_000, numPartitions=1).selectExpr("md5(string(id)) AS link")
    )
    keys_df = spark.range(7, 8).selectExpr("md5(string(id)) AS link")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read_touched(keys_df).select("link")
        assert matched_df.collect() == keys_df.collect()
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 40_000
    )


def test_merge_preserves_concurrent_patch(spark, warehouse):
    append_landing_file(
        warehouse, NEWS, [{"link": "a", "title": "old"}, {"link": "b", "attempts": 1}]
    )

    def patch_then_combine(versions):
        patch_df = spark.createDataFrame(
            [("a", 5), ("unknown", 5)], "link string, attempts int"
        )
        warehouse.table(NEWS).patch(patch_df)
        return combine_versions(versions)

    updates_df = create_df(spark, NEWS, [{"link": "a", "title": "rewritten"}])
    warehouse.table(NEWS).merge(updates_df, patch_then_combine)
    expected = [("a", "rewritten", 5), ("b", None, 1)]
    for df in (
        warehouse.read(NEWS),
        spark.read.parquet(warehouse.table(NEWS).compact()),
    ):
        assert sorted(df.select("link", "title", "attempts").collect()) == expected


def test_merge_maintains_row_count_without_full_scan(spark, warehouse, monkeypatch):
    table = warehouse.table(COUNTS)
    table.upsert(counts(spark, a=1, b=1))
    assert table.count() == 2
    with monkeypatch.context() as patcher:
        patcher.delattr(Table, "read")
        table.merge(counts(spark, b=1, c=1), lambda versions: versions.distinct())
        assert table.count() == 3
    table.delete(counts(spark, a=0))
    assert table.count() == 2
