"""Tests that ML models beat baselines on held-out data, avoid data leakage and can be reloaded."""

import random
import statistics
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, when

from tests.support.data import create_df, read_folder, collect_rows
from tests.support.plain_market import (
    daily_returns,
    group_by,
    get_last_by_key,
    order_by,
    get_non_null_values,
)
from tickerloom.learning import labels, volatility
from tickerloom.learning.risk_groups import RiskGroups, cluster_by_risk
from tickerloom.learning.themes import discover_themes
from tickerloom.news.models import load_chat_model
from tickerloom.plans.learning import news_theme_discovery, volatility_forecast
from tickerloom.schemas import DAILY_BARS, METADATA, NEWS
from tickerloom.sources.warehouse import Warehouse


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


@pytest.mark.parametrize(
    "target", [labels.EVENT_TYPE, labels.IMPACT], ids=lambda t: t.field
)
def test_classifier_splits_by_time_and_beats_majority_baseline(
    spark, data_dir, target, model_path
):
    news = Warehouse(spark, data_dir).read(NEWS)
    result, accuracy = labels.train_and_label(news, target, model_path)
    rows = get_last_by_key(collect_rows(result), "link")
    articles = order_by(read_folder(data_dir).news, "ingested_at", "link")
    y_true = {
        article["link"]: (article["metadata"] or {}).get(target.field)
        for article in articles
    }
    labelled = [link for link, label in y_true.items() if label in target.labels]
    train = labelled[: len(labelled) * 4 // 5]
    test = labelled[len(labelled) * 4 // 5 :]
    expected = dict.fromkeys(y_true, ("unlabelled", None))
    expected |= {
        link: ("train" if link in train else "test", y_true[link]) for link in labelled
    }
    assert {
        link: (row["split"], row["label"]) for link, row in rows.items()
    } == expected
    assert all(
        r["predicted"] in target.labels and 0 <= r["confidence"] <= 1
        for r in rows.values()
    )
    assert accuracy == pytest.approx(
        np.mean([rows[x]["predicted"] == y_true[x] for x in test])
    )
    if len(test) >= 100:
        majority_label = statistics.mode(y_true[link] for link in train)
        assert (
            accuracy
            >= np.mean([y_true[link] == majority_label for link in test]) + 0.15
        )
    rescored = (
        labels.TextClassifier.load(target, model_path)
        .predict(news.drop("metadata"))
        .collect()
    )
    assert all(row.confidence == rows[row.link]["confidence"] for row in rescored)


@pytest.mark.parametrize("examples, predicted", [(1, None), (5, "neutre")])
def test_classifier_with_empty_or_single_class_training_set(
    spark, model_path, examples, predicted
):
    metadata = dict.fromkeys(METADATA) | {"impact_attendu": "neutre"}
    article = {
        "title": "calme plat",
        "ingested_at": datetime(2025, 1, 1),
        "metadata": metadata,
    }
    news = create_df(spark, NEWS, [article | {"link": str(i)} for i in range(examples)])
    result, _ = labels.train_and_label(news, labels.IMPACT, model_path)
    assert [row.predicted for row in result.collect()] == [predicted] * examples


def cost(points, groups):
    return sum(
        ((points[group] - points[group].mean(axis=0)) ** 2).sum() for group in groups
    )


def test_risk_cluster_cost_does_not_exceed_quartile_baseline(
    spark, data_dir, model_path
):
    bars = read_folder(data_dir).daily_bars
    result = cluster_by_risk(Warehouse(spark, data_dir).read(DAILY_BARS), model_path)
    rows = get_last_by_key(collect_rows(result), "symbol")
    returns = {
        symbol: r.values() for symbol, r in daily_returns(bars).items() if len(r) >= 20
    }
    priced_bars = group_by((bar for bar in bars if (bar["close"] or 0) > 0), "symbol")
    assert rows.keys() == returns.keys()
    for symbol, row in rows.items():
        avg_volume = statistics.mean(
            max(bar["volume"] or 0, 0) for bar in priced_bars[symbol]
        )
        assert row["volatility"] == pytest.approx(statistics.stdev(returns[symbol]))
        assert row["liquidity"] == pytest.approx(np.log1p(float(avg_volume)))
    points = np.array([(row["volatility"], row["liquidity"]) for row in rows.values()])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array(get_non_null_values(rows.values(), "cluster_id"))
    quartiles = (np.array_split(np.argsort(feature), 4) for feature in points.T)
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert cost(points, (cluster_ids == n for n in range(4))) <= min(
        cost(points, q) for q in quartiles
    )
    reassigned_df = RiskGroups.load(spark, model_path).assign(result.drop("cluster_id"))
    assert get_last_by_key(collect_rows(reassigned_df), "symbol") == rows


def test_symbols_with_identical_prices_share_one_cluster(spark, model_path):
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(25)]
    bars = [
        {"symbol": s, "trade_date": day, "close": Decimal(day.day)}
        for s in "ABC"
        for day in days
    ]
    clusters = cluster_by_risk(create_df(spark, DAILY_BARS, bars), model_path)
    assert [row.cluster_id for row in clusters.collect()] == [0, 0, 0]


def test_forecast_reports_correct_baseline_and_realized_volatility(spark, data_dir):
    bars = read_folder(data_dir).daily_bars
    cutoff = max(get_non_null_values(bars, "trade_date")) - timedelta(days=28)
    rows = get_last_by_key(collect_rows(volatility_forecast(spark, data_dir)), "symbol")
    for symbol, returns in daily_returns(bars).items():
        before = [value for day, value in returns.items() if day <= cutoff]
        after = [value for day, value in returns.items() if day > cutoff]
        if len(before) >= 30 and len(after) >= 10:
            row = rows.pop(symbol)
            assert row["baseline"] == pytest.approx(statistics.stdev(before[-30:]))
            assert row["actual"] == pytest.approx(statistics.stdev(after))
            assert 0 <= row["forecast"] < float("inf")
    assert not rows


def test_forecast_beats_baselines_without_lookahead_bias(spark, sample_dir, model_path):
    bars = Warehouse(spark, str(Path(sample_dir).with_name("sf0.1"))).read(DAILY_BARS)
    result, errors = volatility.backtest(bars, model_path)
    pdf = result.toPandas().set_index("symbol")
    assert errors["forecast"] == pytest.approx((pdf.forecast - pdf.actual).abs().mean())
    assert errors["forecast"] < errors["baseline"]
    assert errors["forecast"] < (pdf.baseline.mean() - pdf.actual).abs().mean()
    assert LinearRegressionModel.load(model_path).coefficients.norm(1) > 0

    is_holdout = col("trade_date") > date_sub(
        bars.select(F.max("trade_date")).scalar(), 28
    )
    altered = bars.withColumn(
        "close", when(is_holdout, F.day("trade_date")).otherwise(col("close"))
    )
    altered_pdf = (
        volatility.backtest(altered, model_path + "-altered")[0]
        .toPandas()
        .set_index("symbol")
    )
    assert np.allclose(altered_pdf.forecast[pdf.index], pdf.forecast, rtol=1e-9)


def test_forecast_trains_on_twelve_weeks_of_bars(spark, sample_dir, model_path):
    bars = Warehouse(spark, sample_dir).read(DAILY_BARS)
    start = bars.agg(F.max("trade_date")).first()[0] - timedelta(weeks=12)
    rows = volatility.backtest(bars.where(col("trade_date") > start), model_path)[
        0
    ].collect()
    assert rows and all(row.forecast != row.baseline for row in rows if row.baseline)
    assert LinearRegressionModel.load(model_path).coefficients.norm(1) > 0


def test_constant_prices_produce_zero_forecast_and_saved_model(spark, model_path):
    days = (date(2025, 1, 1) + timedelta(days=i) for i in range(60))
    bars = [{"symbol": "A", "trade_date": day, "close": Decimal(1)} for day in days]
    (row,) = volatility.backtest(create_df(spark, DAILY_BARS, bars), model_path)[
        0
    ].collect()
    assert row.forecast == pytest.approx(0) and Path(model_path).exists()


def test_imbalanced_corpus_produces_all_requested_themes(spark, model_path):
    subjects = [("blé récolte", "moisson grange"), ("chip wafer", "foundry silicon")]
    texts = subjects * 15 + [("volcan lave", "volcan lave")] * 2
    articles = [
        {"link": str(n), "title": a, "summary": b} for n, (a, b) in enumerate(texts)
    ]
    rows = discover_themes(
        create_df(spark, NEWS, articles), model_path, themes=3
    ).collect()
    assert {row.theme_id for row in rows} == {0, 1, 2}


def test_theme_discovery_recovers_synthetic_topics(spark, model_path):
    rng = random.Random(6)
    subjects = [
        "blé récolte moisson grange",
        "chip wafer foundry silicon",
        "scrutin urne vote sénat",
    ]
    titles = [
        " ".join(["the", "pour", *rng.sample(s.split(), 3)]) for s in subjects * 20
    ]
    articles = [
        {"link": str(n), "title": title}
        for n, title in enumerate([*titles, None, "unique"])
    ]
    rows = collect_rows(
        discover_themes(create_df(spark, NEWS, articles), model_path, themes=3)
    )
    themes = group_by(rows, "theme_id")
    assert sorted(get_non_null_values(themes.pop(None), "link")) == ["60", "61"]
    assert len(themes) == 3
    for members in themes.values():
        (subject,) = {subjects[int(row["link"]) % 3] for row in members}
        assert set(members[0]["theme_terms"]) == set(subject.split())


def test_theme_discovery_returns_one_row_per_article(spark, data_dir):
    links = get_non_null_values(
        collect_rows(news_theme_discovery(spark, data_dir)), "link"
    )
    assert sorted(links) == sorted(
        get_non_null_values(read_folder(data_dir).news, "link")
    )


def test_chat_model_uses_greedy_decoding_and_token_limit(monkeypatch):
    # Mock the transformers library and use dummy chat messages.
    chat = Mock(return_value=[[{"generated_text": "{}"}]])
    monkeypatch.setitem(
        sys.modules, "transformers", Mock(**{"pipeline.return_value": chat})
    )
    assert load_chat_model("some-model")(["role"], ["article"], 220) == ["{}"]
    (conversations,), kwargs = chat.call_args
    assert conversations == [
        [{"role": "system", "content": "role"}, {"role": "user", "content": "article"}]
    ]
    assert (kwargs["do_sample"], kwargs["max_new_tokens"]) == (False, 220)
