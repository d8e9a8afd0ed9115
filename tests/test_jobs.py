"""Tests for batch job output, idempotency and recovery after a failure."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import plain_market, plain_news
from tests.support.data import (
    assert_same_rows,
    get_broadcast_columns,
    append_landing_file,
    read_folder,
    collect_rows,
)
from tests.support.faults import stopped_at
from tickerloom import schemas
from tickerloom.jobs import enrichment, loads, maintenance, publishing
from tickerloom.jobs.rebuild import rebuild_market_tables, rebuild_news_store
from tickerloom.market.integrity import summarize_asset_data
from tickerloom.news.linking import build_asset_keywords
from tickerloom.news.models import generative_model, recorded_model
from tickerloom.plans.quality import quote_rejects
from tickerloom.schemas import (
    ASSETS,
    DAILY_BARS,
    MEASURES,
    NEWS,
    QUOTES,
    UNIVERSE,
    VENDOR_BARS,
)
from tickerloom.sources import quarantine
from tickerloom.sources.topics import FolderTopics
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.quotes import consume_quotes


@pytest.fixture
def inputs(spark, odd_dir):
    return Warehouse(spark, odd_dir)


@pytest.fixture
def data(odd_dir):
    return read_folder(odd_dir)


@pytest.fixture
def stored(inputs):
    return inputs.sandbox(ASSETS, DAILY_BARS, QUOTES, NEWS)


@pytest.fixture
def keywords(inputs):
    return build_asset_keywords(inputs.read(ASSETS), inputs.read(UNIVERSE))


def assert_table_rows(warehouse, dataset, expected):
    assert_same_rows(collect_rows(warehouse.read(dataset)), expected)


def test_load_assets_is_idempotent(inputs, stored, data):
    for _ in range(2):
        counts = loads.load_assets(
            stored, inputs.read(schemas.ASSET_PROFILES), inputs.read(UNIVERSE)
        )
        assert_table_rows(stored, ASSETS, plain_market.asset_dimension_load(data))
        assert_table_rows(
            stored, quarantine.PROFILE_REJECTS, plain_market.asset_profile_rejects(data)
        )
    initial_load = plain_market.asset_dimension_load(
        plain_market.replace_tables(data, assets=[])
    )
    assert counts["assets"] == len(initial_load)
    assert counts["accepted"] + counts["rejected"] == len(data.asset_profiles)


def test_backfill_recovers_from_failure_and_refreshes_measures(inputs, stored, data):
    bars = inputs.read(VENDOR_BARS)
    universe = inputs.read(UNIVERSE)
    loads.rebuild_measures(stored)
    loads.backfill_history(stored, bars.limit(0), universe)
    with stopped_at(DAILY_BARS.name):
        loads.backfill_history(stored, bars, universe)
    assert_table_rows(stored, DAILY_BARS, data.daily_bars)
    history = plain_market.daily_history_backfill(data)
    for is_rerun in (False, True):
        loads.backfill_history(stored, bars, universe)
        assert loads.refresh_measures(stored, bars).isEmpty() == is_rerun
        assert_table_rows(stored, DAILY_BARS, history)
        assert_table_rows(stored, MEASURES, plain_market.measures(history))


def test_quote_validation_fail_fast_raises_on_first_reject(spark, odd_dir, data):
    first = plain_market.order_by(
        plain_market.quote_rejects(data), *plain_market.MESSAGE_ID_COLUMNS
    )[0]
    with pytest.raises(
        quarantine.RejectedRowError, match=f"msg_offset={first['msg_offset']}"
    ):
        quote_rejects(spark, odd_dir, fail_fast=True)


def test_every_bar_is_accepted_or_quarantined(inputs, stored, data):
    loads.validate_bars(stored, inputs.read(VENDOR_BARS), inputs.read(UNIVERSE))
    tables = map(stored.read, (loads.VALID_BARS, quarantine.BAR_REJECTS))
    written_ids = [row.bar_id for table in tables for row in table.collect()]
    assert sorted(written_ids) == [bar["bar_id"] for bar in data.vendor_bars]


def test_rebuild_recovers_from_failure_at_every_stage(inputs, warehouse, data):
    def rebuild():
        source_dfs = map(inputs.read, (UNIVERSE, schemas.ASSET_PROFILES, VENDOR_BARS))
        rebuild_market_tables(
            warehouse, *source_dfs, inputs.stream(schemas.QUOTE_MESSAGES)
        )

    tables = (ASSETS, QUOTES, DAILY_BARS, MEASURES)
    for dataset in tables:
        with stopped_at(dataset.name):
            rebuild()
    rebuild()
    summary = summarize_asset_data(
        *map(warehouse.read, (ASSETS, DAILY_BARS, MEASURES, QUOTES))
    )
    assert_same_rows(collect_rows(summary), plain_market.warehouse_rebuild(data))
    assert all(
        dict(warehouse.read(dataset).dtypes) == dataset.columns for dataset in tables
    )


def test_rebuild_over_existing_tables_matches_clean_rebuild(inputs, stored, data):
    consume_quotes(stored, inputs.stream(schemas.QUOTE_MESSAGES))
    source_dfs = map(inputs.read, (UNIVERSE, schemas.ASSET_PROFILES, VENDOR_BARS))
    rebuild_market_tables(stored, *source_dfs, inputs.stream(schemas.QUOTE_MESSAGES))
    summary = summarize_asset_data(
        *map(stored.read, (ASSETS, DAILY_BARS, MEASURES, QUOTES))
    )
    assert_same_rows(collect_rows(summary), plain_market.warehouse_rebuild(data))


def test_news_store_is_replaced_only_after_rebuild_completes(
    inputs, stored, data, keywords
):
    model = recorded_model(inputs.read(schemas.MODEL_REPLIES))
    stored.table(NEWS).patch(
        stored.read(NEWS).select("link", lit(99).alias("attempts"))
    )
    with stopped_at(schemas.NEWS_ENRICHMENT.name, after_writing=True):
        rebuild_news_store(inputs, stored, model, keywords)
    assert_table_rows(
        stored, NEWS, [article | {"attempts": 99} for article in data.news]
    )
    counts = rebuild_news_store(inputs, stored, model, keywords)["articles"]
    expected = {
        row["link"]: 1 - row["enriched"] for row in plain_news.news_store_rebuild(data)
    }
    assert dict(stored.read(NEWS).select("link", "attempts").collect()) == expected
    assert (
        counts["stored"] == len(expected) == counts["enriched"] + sum(expected.values())
    )


def test_integrity_check_reports_duplicate_keys_and_orphans(warehouse, data):
    append_landing_file(warehouse, ASSETS, data.assets * 2)
    append_landing_file(warehouse, QUOTES, data.quotes)
    with pytest.raises(
        maintenance.IntegrityError, match="repeated key in assets.*GHOST"
    ):
        maintenance.verify_integrity(warehouse)


def test_symbol_rename_resumes_with_same_mapping_after_failure(inputs, stored, data):
    renames = {"AAA": "ZZZ", "^IDX": "é" * 16}
    loads.rebuild_measures(stored)
    before = {
        d.name: collect_rows(stored.read(d)) for d in (ASSETS, *maintenance.FACT_TABLES)
    }
    with stopped_at(QUOTES.name):
        maintenance.rename_symbols(stored, inputs.read(UNIVERSE))
    assert (
        dict(maintenance.rename_symbols(stored, inputs.read(UNIVERSE)).collect())
        == renames
    )
    for dataset in (ASSETS, *maintenance.FACT_TABLES):
        rows = before[dataset.name]
        assert_table_rows(
            stored,
            dataset,
            [r | {"symbol": renames.get(r["symbol"], r["symbol"])} for r in rows],
        )
    assert_table_rows(stored, NEWS, data.news)
    rejected_df = stored.read(maintenance.RENAMES).filter("status = 'refused'")
    assert dict(rejected_df.select("symbol", "reason").collect()) == {
        **dict.fromkeys(("BBB", "CCC", "FLAT", "GROW"), "target_taken"),
        **dict.fromkeys(("DDD", "EEE", "ETH-X"), "conflicting_requests"),
        "O'Q": "bad_length",
        "NEW": "unknown_symbol",
    }


def test_only_assets_without_prices_are_deleted(inputs, stored, data):
    maintenance.delete_untracked_assets(stored, inputs.read(UNIVERSE))
    assert_table_rows(
        stored, ASSETS, [asset for asset in data.assets if asset["symbol"] != "IDLE"]
    )
    assert_table_rows(stored, DAILY_BARS, data.daily_bars)


def test_replayed_quotes_round_trip_through_consumer(spark, inputs, tmp_path):
    minute_aligned_df = inputs.read(QUOTES).filter("extract(second FROM ts) = 0")
    quotes = minute_aligned_df.filter(~col("symbol").isin("aaa", "GHOST")).drop(
        "ingested_at"
    )
    topic = FolderTopics(str(tmp_path / "topic"))
    target = inputs.sandbox(ASSETS)
    publishing.replay_quotes(topic, quotes)
    assert consume_quotes(target, topic.subscribe(spark))["rejected"] == 0
    assert_same_rows(
        collect_rows(target.read(QUOTES).drop("ingested_at")), collect_rows(quotes)
    )


def test_publish_news_quarantines_invalid_fetches_and_applies_limit(
    spark, inputs, warehouse
):
    source_dfs = map(inputs.read, (schemas.FEED_FETCHES, schemas.FEED_ROUTES))
    topics = FolderTopics(warehouse.path("topics"))
    publishing.publish_news(warehouse, topics, *source_dfs, per_fetch=2)
    assert {row.msg_offset for row in spark.read.parquet(topics.path).collect()} == {
        1,
        2,
    }
    reasons = {row.reason for row in warehouse.read(quarantine.FETCH_REJECTS).collect()}
    assert reasons == {"malformed", "not_a_feed", "unrouted"}


def test_enrichment_patches_only_pending_articles(inputs, stored, data, keywords):
    enrichment.enrich_news(
        stored, recorded_model(inputs.read(schemas.MODEL_REPLIES)), keywords
    )
    outcomes = plain_market.get_last_by_key(plain_news.news_enrichment(data), "link")
    articles = plain_market.get_last_by_key(collect_rows(stored.read(NEWS)), "link")
    assert len(articles) == len(data.news)
    for before in data.news:
        after = articles[before["link"]]
        outcome = outcomes.get(before["link"])
        if outcome is None:
            assert after == before
        elif outcome["enriched"]:
            assert after["metadata"]["impact_attendu"] == outcome["impact_attendu"]
            assert after["symboles_associes"] == outcome["symboles_associes"]
            assert after["enriched_at"] and after["summary"] == before["summary"]
        else:
            assert after == before | {"attempts": outcome["attempts"]}


def test_inference_runs_once_per_article_across_restarts(
    stored, data, keywords, tmp_path
):
    def load_model(log_dir):
        def generate(system_prompts, user_prompts, max_tokens):
            with open(Path(log_dir) / "questions", "a") as log:
                log.write("?" * len(user_prompts))
            # Stubbed model reply.
            return [json.dumps({"impact_attendu": "up", "limit": max_tokens})] * len(
                system_prompts
            )

        return generate

    model = generative_model(partial(load_model, str(tmp_path)), batch_size=4)
    with stopped_at(schemas.NEWS_ENRICHMENT.name):
        enrichment.enrich_news(stored, model, keywords)
    assert enrichment.enrich_news(stored, model, keywords).count() == len(
        plain_news.pending(data)
    )
    assert enrichment.enrich_news(stored, model, keywords).isEmpty()
    assert len((tmp_path / "questions").read_text()) == len(plain_news.pending(data))
    metadata_df = (
        stored.table(NEWS)
        .read_all_columns()
        .select("metadata_json")
        .dropna()
        .distinct()
    )
    parsed_metadata = [json.loads(text) for (text,) in metadata_df.collect()]
    assert parsed_metadata == [{"impact_attendu": "up", "limit": 220}]


def test_rerun_after_inference_failure_retries_only_failed_batch(
    stored, data, keywords
):
    batches = []

    def flaky_model(prompts):
        batches.append({row.link for row in prompts.collect()})
        if len(batches) == 2:
            raise InterruptedError
        # Stubbed model reply.
        return prompts.select("link", lit('{"resume": "ok"}').alias("reply"))

    pending = len(plain_news.pending(data))
    run = partial(
        enrichment.enrich_news, stored, flaky_model, keywords, per_slice=pending - 1
    )
    with pytest.raises(InterruptedError):
        run()
    assert (
        stored.read(NEWS).filter("metadata IS NULL").count()
        == len(batches[1])
        < pending
    )
    assert (
        run().count() == len(batches[1]) == pending - len(batches[0])
        and batches[2] == batches[1]
    )


def test_reply_join_does_not_broadcast_articles_or_replies(inputs, stored):
    articles = enrichment.next_to_enrich(stored.read(NEWS))
    model = recorded_model(inputs.read(schemas.MODEL_REPLIES))
    joined_df = enrichment._with_replies(stored, model, articles)
    assert get_broadcast_columns(joined_df) == {"_digest"}
    assert joined_df.count() == articles.count()


def test_stored_enrichment_and_prompt_links_are_not_broadcast(inputs, stored, keywords):
    model = recorded_model(inputs.read(schemas.MODEL_REPLIES))
    assert get_broadcast_columns(model(stored.read(NEWS))) == set()
    enrichment.enrich_news(stored, model, keywords)
    assert get_broadcast_columns(stored.read(NEWS)) == set()


def test_failing_articles_do_not_starve_the_others(warehouse, data, keywords):
    append_landing_file(
        warehouse,
        NEWS,
        [a | {"metadata": None, "attempts": None} for a in data.news[:25]],
    )

    def non_json_model(prompts):
        return prompts.select("link", lit("no idea").alias("reply"))

    for _ in range(2):
        assert (
            enrichment.enrich_news(
                warehouse, non_json_model, keywords, limit=20
            ).count()
            == 20
        )
    assert dict(warehouse.read(NEWS).groupBy("attempts").count().collect()) == {
        1: 10,
        2: 15,
    }


def test_keywords_are_computed_once_across_batches(spark, inputs, stored, data):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        return batches

    keyword_df = spark.range(0, 1, 1, 1).selectExpr("'A' AS symbol", "'a' AS keyword")
    model = recorded_model(inputs.read(schemas.MODEL_REPLIES))
    pending = plain_news.pending(data)
    keywords = keyword_df.mapInArrow(count_calls, keyword_df.schema)
    outcomes = enrichment.enrich_news(
        stored, model, keywords, per_slice=len(pending) - 1
    )
    assert (outcomes.count(), call_count.value) == (len(pending), 1)


def test_relink_news_stores_sorted_symbols_and_is_idempotent(stored, data, keywords):
    assert not enrichment.relink_news(stored, keywords).isEmpty()
    assert enrichment.relink_news(stored, keywords).isEmpty()
    asset_keywords = list(plain_news.asset_keywords(data))

    def relink(article):
        symbols = plain_news.match_symbols(
            plain_news.extract_mentions(article), asset_keywords
        )
        return (
            article
            if article["metadata"] is None
            else article | {"symboles_associes": symbols}
        )

    assert_table_rows(stored, NEWS, map(relink, data.news))


def test_retry_enrichment_resumes_from_stored_outcomes(inputs, stored, data, keywords):
    replies = inputs.read(schemas.MODEL_REPLIES)
    with stopped_at(schemas.NEWS_ENRICHMENT.name):
        enrichment.retry_enrichment(stored, replies.filter("reply_id < 300"), keywords)
    for available_replies in (replies.filter("reply_id < 300"), replies, replies):
        report = collect_rows(
            enrichment.retry_enrichment(stored, available_replies, keywords)
        )
    assert_same_rows(report, plain_news.enrichment_retry_rounds(data))
    pending_count = min(plain_market.get_non_null_values(report, "still_pending"))
    assert stored.read(NEWS).filter("metadata IS NULL").count() == pending_count


def test_retry_enrichment_reports_thousands_of_failed_attempts_in_one_pass(
    spark, stored, data, keywords
):
    link = plain_news.pending(data)[0]["link"]
    reply = when(col("reply_id") == 9000, '{"resume": ""}').otherwise("{}")
    replies = (
        spark.range(1, 9999)
        .toDF("reply_id")
        .withColumns({"link": lit(link), "reply": reply})
    )
    report = enrichment.retry_enrichment(stored, replies, keywords)
    report = report.select("round_no", "tried", "enriched")
    assert sorted(report.collect()) == [(n, 1, int(n == 9000)) for n in range(1, 9001)]
