"""Test that stream consumer output is independent of batching, restarts, failures and replays."""

import json
import random
import re
import threading
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import plain_market, plain_news
from tests.support.data import (
    assert_same_rows,
    append_landing_file,
    get_physical_plan,
    read_folder,
    collect_rows,
)
from tests.support.faults import stopped_at
from tickerloom import schemas
from tickerloom.jobs.cycle import Broker, repeat_cycles, run_cycle
from tickerloom.schemas import (
    ASSETS,
    MODEL_REPLIES,
    NEWS,
    NEWS_MESSAGES,
    QUOTE_MESSAGES,
    QUOTES,
)
from tickerloom.sources.files import BYTES_PER_BATCH_SETTING
from tickerloom.sources.quarantine import NEWS_REJECTS, QUOTE_REJECTS
from tickerloom.sources.tables import Table
from tickerloom.sources.topics import FolderTopics
from tickerloom.streaming import monitoring, prices, summaries
from tickerloom.streaming.enrichment import STREAMED_ENRICHMENT, enrich_from_streams
from tickerloom.streaming.news import NEWS_VOLUME, consume_news, track_news_volume
from tickerloom.streaming.quotes import STORED_QUOTES, consume_quotes
from tickerloom.streaming.reactions import NEWS_REACTIONS, track_news_reactions
from tickerloom.streaming.runner import STATE_PARTITIONS_SETTING

NOON = datetime(2025, 3, 28, 12)


@pytest.fixture
def data(odd_dir, warehouse):
    """Return the edge-case data after seeding the warehouse with the consumers' lookup tables."""
    tables = read_folder(odd_dir)
    for dataset in (
        ASSETS,
        schemas.UNIVERSE,
        schemas.DAILY_BARS,
        schemas.FEED_ROUTES,
        NEWS,
    ):
        append_landing_file(warehouse, dataset, getattr(tables, dataset.name))
    return tables


@pytest.fixture
def setting(spark, request):
    """Return a function that sets a Spark config value for the duration of the test."""

    def set_config(key, value):
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_config


def split_into_batches(rows):
    """Shuffle rows into three batches; the last also redelivers some rows from the first."""
    shuffled = random.Random(11).sample(rows, len(rows))
    return shuffled[::3], shuffled[1::3], shuffled[2::3] + shuffled[::6]


def quote(offset, minute, close=1):
    timestamp = (NOON + timedelta(minutes=minute)).isoformat()
    payload = f'{{"symbol": "AAA", "timestamp": "{timestamp}", "close": {close}}}'
    return dict(
        topic="q", partition_id=0, msg_offset=offset, logged_at=NOON, payload=payload
    )


def assert_table_rows(warehouse, dataset, expected):
    assert_same_rows(collect_rows(warehouse.read(dataset)), expected)


def test_quote_consumer_writes_all_sinks_and_recovers_from_failure(warehouse, data):
    sinks = [
        (STORED_QUOTES, plain_market.quote_stream_upsert),
        (prices.FIVE_MINUTE_BARS, plain_market.stream_five_minute_bars),
        (prices.PRICE_ALERTS, plain_market.stream_price_alerts),
        (monitoring.QUOTE_CORRECTIONS, plain_market.stream_quote_corrections),
        (prices.LIVE_MEASURES, plain_market.stream_intraday_measures),
        (monitoring.QUOTE_SESSIONS, plain_market.stream_quote_sessions),
    ]

    def run_consumer():
        return consume_quotes(
            warehouse, warehouse.stream(QUOTE_MESSAGES), [s for s, _ in sinks]
        )

    for batch_index, batch in enumerate(split_into_batches(data.quote_messages)):
        append_landing_file(warehouse, QUOTE_MESSAGES, batch)
        if batch_index == 1:
            with stopped_at("quote_sessions"):
                run_consumer()
        assert run_consumer().total() == len(batch)
    append_landing_file(warehouse, QUOTE_MESSAGES, [])
    assert run_consumer().total() == 0
    for sink, reference_fn in sinks:
        assert_table_rows(
            warehouse,
            sink.dataset,
            reference_fn(plain_market.replace_tables(data, quotes=[])),
        )
    assert_table_rows(warehouse, QUOTE_REJECTS, plain_market.quote_rejects(data))


@pytest.mark.parametrize(
    "track, dataset, expected",
    [
        (
            summaries.track_overview,
            summaries.LIVE_OVERVIEW,
            plain_market.stream_market_overview,
        ),
        (
            summaries.track_topic_health,
            summaries.TOPIC_HEALTH,
            plain_market.stream_topic_health,
        ),
    ],
)
def test_state_recovers_from_pre_and_post_write_failures(
    warehouse, data, track, dataset, expected
):
    batches = split_into_batches(data.quote_messages)
    for batch_index, batch in enumerate(batches):
        append_landing_file(warehouse, QUOTE_MESSAGES, batch)
        if batch_index:
            with stopped_at(dataset.name, after_writing=batch_index == 2):
                track(warehouse, warehouse.stream(QUOTE_MESSAGES))
        assert track(warehouse, warehouse.stream(QUOTE_MESSAGES))["changed"]
    assert track(warehouse, warehouse.stream(QUOTE_MESSAGES)).total() == 0
    delivered = plain_market.replace_tables(data, quote_messages=sum(batches, []))
    assert_table_rows(warehouse, dataset, expected(delivered))


def test_state_uses_default_parallelism_without_changing_session_config(
    spark, warehouse, data
):
    append_landing_file(warehouse, QUOTE_MESSAGES, [quote(1, 0)])
    summaries.track_topic_health(warehouse, warehouse.stream(QUOTE_MESSAGES))
    state_dir = Path(
        warehouse.path("checkpoints", summaries.TOPIC_HEALTH.name, "state", "0")
    )
    assert len(list(state_dir.glob("[0-9]*"))) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_state_partition_count_is_configurable(warehouse, setting):
    setting(STATE_PARTITIONS_SETTING, "3")
    append_landing_file(warehouse, QUOTE_MESSAGES, [quote(1, 0)])
    summaries.track_topic_health(warehouse, warehouse.stream(QUOTE_MESSAGES))
    state_dir = Path(
        warehouse.path("checkpoints", summaries.TOPIC_HEALTH.name, "state", "0")
    )
    assert len(list(state_dir.glob("[0-9]*"))) == 3


def test_incremental_batch_scans_only_current_and_previous_day(
    warehouse, data, monkeypatch
):
    sinks = [
        (prices.PRICE_ALERTS, plain_market.stream_price_alerts),
        (monitoring.QUOTE_CORRECTIONS, plain_market.stream_quote_corrections),
        (prices.LIVE_MEASURES, plain_market.stream_intraday_measures),
        (monitoring.QUOTE_SESSIONS, plain_market.stream_quote_sessions),
    ]
    boundary_minutes = [
        1440 * day + minute for day in range(4) for minute in (718, 721)
    ]
    messages = [
        quote(minute, minute)
        for minute in (*boundary_minutes, boundary_minutes[-1] + 1)
    ]
    original_fn, plans = Table._visible, []

    def capture_plan(table, rows, days):
        plans.append(
            (table.dataset, get_physical_plan(result := original_fn(table, rows, days)))
        )
        return result

    for batch in (messages[:-1], messages[-1:]):
        append_landing_file(warehouse, QUOTE_MESSAGES, batch)
        consume_quotes(
            warehouse, warehouse.stream(QUOTE_MESSAGES), [sink for sink, _ in sinks]
        )
        monkeypatch.setattr(Table, "_visible", capture_plan)
    monkeypatch.undo()
    for dataset, plan in plans:
        if dataset.key != ("symbol",):
            days = set(re.findall(r"PartitionFilters: .* = (\d{4}-\d\d-\d\d)", plan))
            assert days and days <= {"2025-03-31", "2025-04-01"}, dataset.name
    delivered = plain_market.replace_tables(data, quotes=[], quote_messages=messages)
    for sink, reference_fn in sinks:
        assert_table_rows(warehouse, sink.dataset, reference_fn(delivered))


def test_quote_upsert_preserves_first_seen_time_across_batches(warehouse, data):
    append_landing_file(warehouse, QUOTES, data.quotes)
    for batch in (*split_into_batches(data.quote_messages), data.quote_messages):
        append_landing_file(warehouse, QUOTE_MESSAGES, batch)
    consume_quotes(warehouse, warehouse.stream(QUOTE_MESSAGES, files_per_batch=1))
    assert_table_rows(warehouse, QUOTES, plain_market.quote_stream_upsert(data))


def test_extreme_timestamps_do_not_block_stream(warehouse, data):
    times = (
        "0001-01-01T00:00:00+01:00",
        "1582-10-10T12:00:00Z",
        "9999-12-31T23:59:00-05:00",
    )
    for close in (1, 2):
        payloads = (
            json.dumps({"symbol": "AAA", "timestamp": ts, "close": close})
            for ts in times
        )
        messages = [
            quote(10 * close + n, 0) | {"payload": x} for n, x in enumerate(payloads)
        ]
        append_landing_file(warehouse, QUOTE_MESSAGES, messages)
        consume_quotes(
            warehouse, warehouse.stream(QUOTE_MESSAGES), [prices.FIVE_MINUTE_BARS]
        )
    for dataset, minute in ((QUOTES, 59), (prices.FIVE_MINUTE_BARS.dataset, 55)):
        expected = (
            "0000-12-31 23:00:00",
            "1582-10-10 12:00:00",
            f"+10000-01-01 04:{minute}:00",
        )
        stored_df = warehouse.read(dataset).selectExpr(
            f"string({dataset.day_of})", "close"
        )
        assert sorted(stored_df.collect()) == sorted((ts, 2) for ts in expected)


def test_fail_fast_raises_before_writing(warehouse, data):
    append_landing_file(
        warehouse, QUOTE_MESSAGES, [quote(1, 0), quote(2, 1, close='"n/a"')]
    )
    with pytest.raises(Exception, match="msg_offset=2, reason='bad_number'"):
        consume_quotes(warehouse, warehouse.stream(QUOTE_MESSAGES), fail_fast=True)
    assert not warehouse.has(QUOTES)


def test_running_consumer_picks_up_new_files(spark, warehouse, data):
    def wait_for_price(close):
        deadline = time.monotonic() + 90
        overview = warehouse.table(summaries.LIVE_OVERVIEW)
        while [row.close for row in overview.read().collect()] != [close]:
            assert time.monotonic() < deadline
            time.sleep(0.5)

    append_landing_file(warehouse, QUOTE_MESSAGES, [quote(1, 5, close=1)])
    args = (warehouse, warehouse.stream(QUOTE_MESSAGES), 1)
    consumer = threading.Thread(target=summaries.track_overview, args=args)
    consumer.start()
    try:
        wait_for_price(1)
        warehouse.spark.createDataFrame(
            [quote(2, 5, close=2), quote(3, 4, close=3)]
        ).write.parquet(warehouse.path("quote_messages.parquet"), mode="append")
        wait_for_price(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        consumer.join()


def test_articles_merge_field_by_field_across_restarts(warehouse, data):
    rejected_count = 0
    for batch in split_into_batches(data.news_messages):
        append_landing_file(warehouse, NEWS_MESSAGES, batch)
        with stopped_at("news", after_writing=True):
            consume_news(warehouse, warehouse.stream(NEWS_MESSAGES))
        counts = consume_news(warehouse, warehouse.stream(NEWS_MESSAGES))
        assert counts["accepted"] + counts["rejected"] == len(batch)
        rejected_count += counts["rejected"]
    expected = plain_news.news_stream_upsert(data)
    assert_table_rows(warehouse, NEWS, expected)
    assert counts["stored"] == len(expected)
    reasons = [row.reason for row in warehouse.read(NEWS_REJECTS).collect()]
    assert set(reasons) == {"unknown_topic", "malformed", "missing_link"}
    assert len(reasons) < rejected_count


def test_news_volume_recomputes_windows_when_first_seen_time_changes(warehouse, data):
    for batch, fail_at in zip(
        split_into_batches(data.news_messages),
        ("news_first_sightings", "news_volume") * 2,
    ):
        append_landing_file(warehouse, NEWS_MESSAGES, batch)
        with stopped_at(fail_at):
            track_news_volume(warehouse, warehouse.stream(NEWS_MESSAGES))
        track_news_volume(warehouse, warehouse.stream(NEWS_MESSAGES))
    assert_table_rows(warehouse, NEWS_VOLUME, plain_news.stream_news_volume(data))
    backdated = [
        m | {"partition_id": 9, "msg_offset": n, "logged_at": NOON}
        for n, m in enumerate(batch[:9])
    ]
    append_landing_file(warehouse, NEWS_MESSAGES, backdated)
    track_news_volume(warehouse, warehouse.stream(NEWS_MESSAGES))
    delivered = plain_market.replace_tables(
        data, news_messages=data.news_messages + backdated
    )
    assert_table_rows(warehouse, NEWS_VOLUME, plain_news.stream_news_volume(delivered))


def test_enrichment_is_independent_of_article_and_reply_arrival_order(warehouse, data):
    def run_enrichment():
        streams = warehouse.stream(NEWS_MESSAGES), warehouse.stream(MODEL_REPLIES)
        enrich_from_streams(warehouse, *streams, warehouse.read(schemas.UNIVERSE))

    first, second, third = split_into_batches(data.news_messages)
    reply_batches = (*split_into_batches(data.model_replies), [])
    for messages, replies in zip(([], first + second, [], third), reply_batches):
        append_landing_file(warehouse, NEWS_MESSAGES, messages)
        append_landing_file(warehouse, MODEL_REPLIES, replies)
        if messages is third:
            with stopped_at(STREAMED_ENRICHMENT.name, after_writing=True):
                run_enrichment()
        run_enrichment()
    expected = list(plain_news.stream_news_enrichment(data))
    assert_table_rows(warehouse, STREAMED_ENRICHMENT, expected)
    patches_by_link = {row["link"]: row for row in expected}
    originals_by_link = plain_market.get_last_by_key(
        plain_news.news_stream_upsert(data), "link"
    )
    stored_articles = collect_rows(warehouse.read(NEWS))
    assert sorted(article["link"] for article in stored_articles) == sorted(
        originals_by_link
    )
    for article in stored_articles:
        if patch := patches_by_link.get(article["link"]):
            columns = (
                "type_evenement",
                "impact_attendu",
                "symboles_associes",
                "enriched_at",
            )
            assert all(
                (article | article["metadata"])[name] == patch[name] for name in columns
            )
        else:
            assert article == originals_by_link[article["link"]]


def run_reactions_stream(warehouse, replies, messages):
    append_landing_file(warehouse, MODEL_REPLIES, replies)
    append_landing_file(warehouse, QUOTE_MESSAGES, messages)
    streams = warehouse.stream(MODEL_REPLIES), warehouse.stream(QUOTE_MESSAGES)
    track_news_reactions(warehouse, *streams, warehouse.read(schemas.UNIVERSE))
    return collect_rows(warehouse.read(NEWS_REACTIONS))


def test_reply_quote_join_is_independent_of_arrival_order(warehouse, data):
    for batches in zip(
        ([], *split_into_batches(data.model_replies)),
        (*split_into_batches(data.quote_messages), []),
    ):
        matches = run_reactions_stream(warehouse, *batches)
    assert_same_rows(matches, plain_news.stream_news_quote_join(data))


def test_quote_correction_can_retract_match(warehouse, data):
    # Synthetic model reply.
    reply = dict(
        reply_id=1, link="a", replied_at=NOON, reply='{"actifs_concernes": "Zorva"}'
    )
    (match,) = run_reactions_stream(
        warehouse, [reply], [quote(1, 0), quote(2, 60), quote(3, 61)]
    )
    assert match["bars"] == 1
    assert run_reactions_stream(warehouse, [], [quote(4, 60, close="null")]) == []


def test_cycles_read_incrementally_and_match_single_cycle(warehouse, data):
    append_landing_file(warehouse, QUOTES, data.quotes)
    cycles = repeat_cycles(warehouse, warehouse, every_seconds=0)
    for parity in (1, 0):
        bars = [
            bar for bar in data.vendor_bars if bar["fetched_at"].minute % 2 == parity
        ]
        append_landing_file(warehouse, schemas.VENDOR_BARS, bars)
        append_landing_file(
            warehouse, schemas.FEED_FETCHES, data.feed_fetches[parity::2]
        )
        counts = next(cycles)
        assert counts["bars"]["read"] == len(bars)
        assert counts["fetches"].total() == len(data.feed_fetches[parity::2])
    assert next(cycles)["quotes"].total() == 0
    tables = {
        "quotes": plain_market.group_by(collect_rows(warehouse.read(QUOTES)), "symbol"),
        "news": plain_market.group_by(collect_rows(warehouse.read(NEWS)), "categorie"),
    }
    for row in plain_news.ingestion_cycle(data):
        timestamps = plain_market.get_non_null_values(
            tables[row["table_name"]][row["item"]], "ingested_at"
        )
        assert (len(timestamps), max(timestamps)) == (
            row["total_rows"],
            row["last_ingested_at"],
        )


def test_multi_batch_fetch_is_published_once_to_custom_topics(
    spark, warehouse, data, setting
):
    setting(BYTES_PER_BATCH_SETTING, "1")
    for file_index in range(2):
        append_landing_file(
            warehouse, schemas.VENDOR_BARS, data.vendor_bars[file_index::2]
        )
    append_landing_file(warehouse, schemas.FEED_FETCHES, [])
    broker = Broker(
        "own", *(FolderTopics(warehouse.path("elsewhere", kind)) for kind in "qn")
    )
    expected = [message["payload"] for message in plain_market.quote_publish(data)]
    assert run_cycle(warehouse, warehouse, broker)["sent"]["quotes"] == len(expected)
    assert run_cycle(warehouse, warehouse, broker)["sent"].total() == 0
    published = [
        json.loads(message.payload) for message in broker.quotes.read(spark).collect()
    ]
    assert sorted(published, key=str) == sorted(expected, key=str)
