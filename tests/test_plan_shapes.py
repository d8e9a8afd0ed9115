"""Tests for physical plan properties that determine query performance on large tables."""

import re
from datetime import date

import pytest

from tests.support.data import get_broadcast_columns, get_physical_plan
from tickerloom.market.measures import daily_measures
from tickerloom.market.quotes import validate_format
from tickerloom.news.linking import with_symbols
from tickerloom.operators import substrings
from tickerloom.plans import views
from tickerloom.plans.catalog import discover_plans, get_equivalent_sql
from tickerloom.schemas import DAILY_BARS, QUOTE_MESSAGES, QUOTES
from tickerloom.sources.warehouse import Warehouse


def get_plan_operators(df):
    """Return the operator names in the physical plan, from the scans up."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", sorted(get_equivalent_sql()))
def test_plan_uses_equi_joins_and_avoids_row_wise_python_udfs(
    spark, odd_dir, no_broadcasts, name
):
    slow_operators = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    assert slow_operators.isdisjoint(
        get_plan_operators(discover_plans()[name](spark, odd_dir))
    )


def test_all_measures_share_one_shuffle_and_one_sort(spark, odd_dir):
    operators = get_plan_operators(
        daily_measures(Warehouse(spark, odd_dir).read(DAILY_BARS))
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_snapshot_prunes_columns_and_applies_group_limit_before_shuffle(spark, odd_dir):
    df = views.asset_snapshot(spark, odd_dir)
    assert (
        "struct<symbol:string,trade_date:date,close:decimal(14,4)>"
        in get_physical_plan(df)
    )
    assert get_plan_operators(df).index("WindowGroupLimit") < get_plan_operators(
        df
    ).index("Exchange")


@pytest.mark.parametrize(
    "series", [views.symbol_price_series, views.symbol_measure_series]
)
def test_symbol_filter_is_pushed_down(spark, odd_dir, series):
    assert "EqualTo(symbol,O'Q)" in get_physical_plan(series(spark, odd_dir, "O'Q"))


def test_payload_is_parsed_once_with_multiple_filters(spark, odd_dir):
    validated_df = validate_format(Warehouse(spark, odd_dir).read(QUOTE_MESSAGES))
    plan = get_physical_plan(
        validated_df.filter("reason IS NULL AND close > 0 AND symbol <> ''")
    )
    assert (plan.count("regexp_replace("), plan.count("from_json(")) == (1, 1)


def test_read_touched_prunes_partitions_by_day(spark, odd_dir, warehouse):
    quotes_df = Warehouse(spark, odd_dir).read(QUOTES)
    table = warehouse.table(QUOTES)
    for _ in range(2):
        table.upsert(quotes_df)
    plan = get_physical_plan(table.read_touched(quotes_df, days=[date(2025, 3, 30)]))
    assert len(re.findall(r"PartitionFilters: .*= 2025-03-30", plan)) == 2


def test_linking_broadcasts_only_keyword_prefixes_and_respects_limit(
    spark, monkeypatch
):
    metadata_expr = (
        "named_struct('actifs_concernes', array('the firm' || id || '!')) AS metadata"
    )
    articles = spark.range(3).selectExpr("id", metadata_expr)
    keywords = spark.range(1, 500).selectExpr(
        "'S' || id AS symbol", "'m' || id || '!' AS keyword"
    )
    broadcast_df = with_symbols(articles, ["id"], keywords)
    assert get_broadcast_columns(broadcast_df) == {"_anchor", "_lengths"}
    monkeypatch.setattr(substrings, "_MAX_BROADCAST_LENGTHS", 10)
    shuffled_df = with_symbols(articles, ["id"], keywords)
    assert get_broadcast_columns(shuffled_df) == set()
    for result_df in (broadcast_df, shuffled_df):
        assert dict(result_df.drop("metadata").collect()) == {
            0: [],
            1: ["S1"],
            2: ["S2"],
        }
