"""Tests that approximate plans match the exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.support import plain_news
from tests.support.data import read_folder, collect_rows
from tests.support.plain_market import (
    daily_returns,
    group_by,
    get_last_by_key,
    order_by,
    get_non_null_values,
)
from tickerloom.news.flow import find_frequent_mentions
from tickerloom.plans import news, prices


def assert_quantiles_within_tolerance(row, values, tolerance):
    values = sorted(values)
    for name in (name for name in row if name[0] == "p"):
        quantile = int(name[1:]) / 100
        min_rank = max(1, math.floor((quantile - tolerance) * len(values)))
        max_rank = min(len(values), math.ceil((quantile + tolerance) * len(values)) + 1)
        assert values[min_rank - 1] - 1e-14 <= row[name] <= values[max_rank - 1] + 1e-14


def test_return_quantiles(spark, data_dir):
    data = read_folder(data_dir)
    groups = defaultdict(list)
    assets = get_last_by_key(data.assets, "symbol")
    closes = {
        (q["symbol"], q["ts"]): float(q["close"])
        for q in data.quotes
        if (q["close"] or 0) > 0
    }
    for (symbol, ts), close in closes.items():
        prev_close = closes.get((symbol, ts - timedelta(minutes=1)))
        if prev_close and symbol in assets:
            groups[assets[symbol]["type"] or "", ts.date()].append(
                math.log(close / prev_close)
            )
    rows = get_last_by_key(
        collect_rows(prices.approx_return_quantiles(spark, data_dir)),
        "type",
        "quote_date",
    )
    assert rows.keys() == groups.keys()
    for key, row in rows.items():
        assert row["return_count"] == len(groups[key])
        assert_quantiles_within_tolerance(row, groups[key], 0.002)


def test_delay_quantiles(spark, data_dir):
    data = read_folder(data_dir)
    groups = defaultdict(list)
    exchanges = {asset["symbol"]: asset["exchange"] for asset in data.assets}
    for quote in data.quotes:
        hour = quote["ts"].replace(minute=0, second=0, microsecond=0)
        delay = (quote["ingested_at"] - quote["ts"]).total_seconds()
        groups[exchanges.get(quote["symbol"]) or "", hour].append(delay)
    rows = get_last_by_key(
        collect_rows(prices.approx_quote_delay(spark, data_dir)),
        "exchange",
        "hour_start",
    )
    assert rows.keys() == groups.keys()
    for key, row in rows.items():
        assert (row["quote_count"], row["max_delay"]) == (
            len(groups[key]),
            max(groups[key]),
        )
        assert_quantiles_within_tolerance(row, groups[key], 0.005)


def test_distinct_articles(spark, data_dir):
    links = defaultdict(list)
    for article in plain_news.get_accepted_articles(read_folder(data_dir)):
        links[article["categorie"], article["ingested_at"].date()].append(
            article["link"]
        )
    rows = get_last_by_key(
        collect_rows(news.approx_distinct_articles(spark, data_dir)),
        "categorie",
        "log_date",
    )
    assert rows.keys() == links.keys()
    for (category, day), row in rows.items():
        daily_links = [links[category, day - timedelta(days=lag)] for lag in range(3)]
        assert row["messages"] == len(daily_links[0])
        assert row["links"] == pytest.approx(len(set(daily_links[0])), rel=0.05, abs=2)
        assert row["links_3d"] == pytest.approx(
            len(set().union(*daily_links)), rel=0.05, abs=2
        )


def assert_frequency_estimates(rows, counts):
    total = counts.total()
    reported = get_last_by_key(rows, "mention")
    assert all(
        mention in reported
        for mention, count in counts.items()
        if count >= 0.01 * total
    )
    for mention, row in reported.items():
        assert row["total_mentions"] == total and counts[mention] >= 0.005 * total
        assert abs(row["estimate"] - counts[mention]) <= 0.005 * total


def test_frequent_mentions(spark, data_dir):
    rows = group_by(
        collect_rows(news.approx_frequent_mentions(spark, data_dir)), "categorie"
    )
    for category, articles in group_by(read_folder(data_dir).news, "categorie").items():
        mentions = (
            m for article in articles for m in plain_news.extract_mentions(article) if m
        )
        assert_frequency_estimates(rows[category], Counter(mentions))


def test_frequent_mentions_when_the_sketch_overflows(spark):
    mention = "CASE WHEN id % 100 = 0 THEN 'é' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    articles = spark.range(200_000).selectExpr(
        "'finance' AS categorie",
        f"struct(array({mention}) AS actifs_concernes) AS metadata",
    )
    (row,) = find_frequent_mentions(articles).collect()
    assert row.mention == "é" and abs(row.estimate - 2000) <= 200


def test_similar_assets(spark, data_dir):
    bars = read_folder(data_dir).daily_bars
    days = [
        max(get_non_null_values(bars, "trade_date")) - timedelta(days=lag)
        for lag in range(30)
    ]
    vectors = {
        s: np.array([r.get(day, 0) for day in days])
        for s, r in daily_returns(bars).items()
    }
    normalized = {
        s: v / np.linalg.norm(v)
        for s, v in vectors.items()
        if np.count_nonzero(v) >= 10
    }
    rows = order_by(
        collect_rows(prices.approx_similar_assets(spark, data_dir)), "position"
    )
    assert group_by(rows, "symbol").keys() == normalized.keys()
    hits = 0
    for symbol, top_k in group_by(rows, "symbol").items():
        cosines = {
            s: normalized[symbol] @ normalized[s] for s in normalized if s != symbol
        }
        similarities = get_non_null_values(top_k, "similarity")
        assert get_non_null_values(top_k, "position") == [1, 2, 3, 4, 5]
        assert len(set(get_non_null_values(top_k, "neighbour"))) == 5
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [cosines[row["neighbour"]] for row in top_k], abs=1e-9
        )
        hits += sum(
            value >= sorted(cosines.values())[-5] - 1e-6 for value in similarities
        )
    assert hits >= 0.8 * len(rows)


def test_similar_assets_in_the_larger_sample(spark, sample_dir):
    test_similar_assets(spark, str(Path(sample_dir).with_name("sf0.1")))
