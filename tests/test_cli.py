"""End-to-end tests that run each CLI subcommand from its command-line arguments."""

import json
import shutil

import pytest

from tests.support import plain_market, plain_news
from tests.support.data import assert_same_rows, read_folder, collect_rows
from tickerloom import schemas
from tickerloom.cli import main
from tickerloom.cli.tables import TABLES
from tickerloom.jobs.maintenance import IntegrityError
from tickerloom.plans.catalog import discover_plans
from tickerloom.sources.warehouse import Warehouse


@pytest.fixture
def data(odd_dir):
    return read_folder(odd_dir)


@pytest.fixture
def filled(warehouse, odd_dir):
    """Copy all inputs and stored tables into the warehouse as plain files."""
    shutil.copytree(odd_dir, warehouse.root)


@pytest.fixture
def run(warehouse, capfd):
    def run_command(*arguments):
        main([*map(str, arguments), "--warehouse", warehouse.root])
        return capfd.readouterr().out

    return run_command


@pytest.fixture
def result_of(spark, run, tmp_path_factory):
    def run_and_collect(*arguments):
        output_path = tmp_path_factory.mktemp("output") / "result"
        run(*arguments, "--output", output_path)
        return collect_rows(spark.read.parquet(str(output_path)))

    return run_and_collect


@pytest.mark.parametrize(
    "command, table, expected",
    [
        ("load-assets", "assets", plain_market.asset_dimension_load),
        ("backfill", "daily_bars", plain_market.daily_history_backfill),
        ("validate-bars", "bar_rejects", plain_market.vendor_bar_rejects),
        (
            "stream-quotes --tables price_alerts",
            "price_alerts",
            plain_market.stream_price_alerts,
        ),
        ("stream-overview", "live_overview", plain_market.stream_market_overview),
        ("stream-topic-health", "topic_health", plain_market.stream_topic_health),
        ("stream-news", "news", plain_news.news_stream_upsert),
        ("stream-news-volume", "news_volume", plain_news.stream_news_volume),
        ("stream-enrichment", "streamed_enrichment", plain_news.stream_news_enrichment),
        ("stream-reactions", "news_reactions", plain_news.stream_news_quote_join),
        ("ingest", "fetch_rejects", plain_news.feed_fetch_rejects),
    ],
)
def test_command_writes_expected_table(
    filled, run, warehouse, data, command, table, expected
):
    assert json.loads(run(*command.split()))
    assert_same_rows(collect_rows(warehouse.read(TABLES[table])), expected(data))


@pytest.mark.parametrize(
    "command, expected",
    [
        ("relink", plain_news.news_relink),
        ("retry-enrichment", plain_news.enrichment_retry_rounds),
        ("query asset_keywords", plain_news.asset_keywords),
    ],
)
def test_command_writes_expected_output(filled, result_of, data, command, expected):
    assert_same_rows(result_of(*command.split()), expected(data))


def test_rebuild_and_maintenance_from_empty_warehouse(
    spark, run, result_of, odd_dir, data
):
    run("rebuild", "--landing", odd_dir)
    assert result_of("refresh-measures", "--landing", odd_dir) == []
    assert "ZZZ" in run("rename-symbols", "--landing", odd_dir)
    prune_results = result_of("prune-assets", "--landing", odd_dir)
    assert {row["symbol"]: row["deleted"] for row in prune_results}["ZZZ"] is False
    run("verify")
    expected = plain_market.get_last_by_key(
        plain_market.warehouse_rebuild(data), "symbol"
    )
    snapshot_path = json.loads(run("compact", "quotes"))["snapshot"]
    quotes_df = spark.read.parquet(snapshot_path).filter("symbol = 'ZZZ'")
    assert quotes_df.count() == expected["AAA"]["quote_rows"]
    count_result = result_of(
        "sql", "SELECT count(*) AS n FROM {measures} WHERE symbol = ?", "O'Q"
    )
    assert count_result == [{"n": expected["O'Q"]["measure_rows"]}]


def test_ingest_can_alternate_with_consumers_of_other_topics(filled, run):
    for command in ("stream-quotes", "stream-news"):
        run(command)
    counts = json.loads(run("ingest"))
    assert counts["quotes"]["accepted"] and counts["articles"]["accepted"]
    assert json.loads(run("stream-quotes")) == {}


def test_sql_reports_unknown_table_name(run):
    with pytest.raises(SystemExit, match="No table is named nothing"):
        run("sql", "SELECT * FROM {nothing}")


def test_help_describes_every_query(capfd):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capfd.readouterr().out
    assert all(
        plan.__doc__.splitlines()[0] in help_text for plan in discover_plans().values()
    )


def test_verification_fails_on_orphans(filled, run):
    with pytest.raises(IntegrityError, match="GHOST"):
        run("verify")


def test_consumers_read_published_messages(spark, filled, run, odd_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    groups_path = tmp_path / "groups.json"
    shutil.copytree(
        odd_dir, landing_dir, ignore=shutil.ignore_patterns("*_messages.parquet")
    )
    groups_path.write_text(
        json.dumps({"groups": {"actions": ["AAA"], "crypto": ["ETH-X", "AAA"]}})
    )
    run("track", groups_path, "--landing", landing_dir)
    run("publish-quotes", "--landing", landing_dir)
    quote_messages = (
        Warehouse(spark, landing_dir).read(schemas.QUOTE_MESSAGES).collect()
    )
    assert {message.msg_key for message in quote_messages} == {"AAA", "ETH-X"}
    run("replay-quotes", "--landing", landing_dir)
    counts = json.loads(run("stream-quotes", "--landing", landing_dir))
    assert sum(counts.values()) == len(quote_messages) + len(
        read_folder(odd_dir).quotes
    )
    run("publish-news", "--landing", landing_dir)
    counts = json.loads(run("stream-news", "--landing", landing_dir))
    published_entries = plain_news.news_publish(read_folder(odd_dir))
    assert counts["accepted"] == sum(bool(entry["link"]) for entry in published_entries)


def test_inspect_quotes_does_not_truncate_values(filled, run):
    assert ":00+05:30|" in run("inspect-quotes", "--rows-per-batch", 100)


def test_inference_and_enrichment_respect_limit(filled, result_of):
    assert len(result_of("ask-model", "--model", "recorded", "--limit", 5)) == 5
    outcomes = result_of("enrich", "--model", "recorded", "--limit", 7)
    assert sum(row["count"] for row in outcomes) == 7


def test_rebuild_news_loads_articles_from_feeds(filled, run, data):
    counts = json.loads(run("rebuild-news", "--model", "recorded"))
    assert counts["articles"]["stored"] == len(
        list(plain_news.news_store_rebuild(data))
    )


@pytest.mark.parametrize("kind", ["impact", "themes", "risk-groups"])
def test_saved_model_reproduces_training_predictions(filled, result_of, tmp_path, kind):
    training_predictions = result_of("train", kind, tmp_path / "model")
    predictions = result_of("score", kind, tmp_path / "model")
    assert_same_rows(
        predictions,
        [
            plain_market.select_fields(row, *predictions[0])
            for row in training_predictions
        ],
    )


def test_saved_volatility_model_forecasts_from_last_trade_date(
    filled, run, result_of, data, tmp_path
):
    run("train", "volatility", tmp_path / "model")
    forecasts = result_of("score", "volatility", tmp_path / "model")
    last_trade_date = max(
        plain_market.get_non_null_values(data.daily_bars, "trade_date")
    )
    assert forecasts and all(
        row["as_of"] == last_trade_date and row["forecast"] >= 0 for row in forecasts
    )


def test_news_command_filters_by_impact(filled, result_of, data):
    rows = result_of("news", "--impacts", "hausse", "baisse")
    impacts = {
        a["link"]: (a["metadata"] or {}).get("impact_attendu") for a in data.news
    }
    expected = {
        link for link, impact in impacts.items() if impact in ("hausse", "baisse")
    }
    assert {(row["link"], row["shown"]) for row in rows} == {
        (x, len(expected)) for x in expected
    }


def test_asset_command_returns_measures_for_configured_window(
    filled, run, result_of, data
):
    run("rebuild-measures", "--short", 1)
    rows_by_date = plain_market.get_last_by_key(result_of("asset", "O'Q"), "trade_date")
    closes = {
        bar["trade_date"]: bar["close"]
        for bar in data.daily_bars
        if bar["symbol"] == "O'Q"
    }
    assert {
        day: (row["close"], row["sma_20"]) for day, row in rows_by_date.items()
    } == {day: (close, close) for day, close in closes.items()}
