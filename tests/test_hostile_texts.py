"""Tests that a single bad payload cannot fail or stall a task.

All payloads are synthetic and deliberately adversarial.
"""

from datetime import datetime

import pytest

from tests.support.data import create_df
from tickerloom import schemas
from tickerloom.market.assets import validate_profiles
from tickerloom.market.quotes import decode, validate_format
from tickerloom.news.articles import validate_articles
from tickerloom.news.feeds import validate_fetches
from tickerloom.news.replies import parse_replies

# Valid JSON values that are neither a string nor a storable number.
ADVERSARIAL_JSON_VALUES = {
    "deep list": "[" * 990 + "]" * 990,
    "deep object": '{"a":' * 990 + "1" + "}" * 990,
    "list of many shapes": "["
    + ",".join(f'{{"k{n}":{n}}}' for n in range(50_000))
    + "]",
    "vast exponent": "1e999999999",
    "many digits": "9" * 900,
}


@pytest.fixture(params=ADVERSARIAL_JSON_VALUES)
def value(request):
    return ADVERSARIAL_JSON_VALUES[request.param]


def create_messages_df(spark, payload):
    topic = next(iter(schemas.NEWS_CATEGORIES))
    return create_df(
        spark, schemas.QUOTE_MESSAGES, [{"topic": topic, "payload": payload}]
    )


def test_quote_with_adversarial_value_is_rejected(spark, value):
    payload = (
        f'{{"symbol": {value}, "timestamp": "2025-01-01T00:00:00", "close": {value}}}'
    )
    assert (
        validate_format(create_messages_df(spark, payload)).first().reason
        == "bad_number"
    )
    assert (
        decode(create_messages_df(spark, payload)).first().timestamp
        == "2025-01-01T00:00:00"
    )


def test_article_with_adversarial_value_nulls_only_that_field(spark, value):
    article = validate_articles(
        create_messages_df(spark, f'{{"link": "a", "title": {value}}}')
    ).first()
    assert (article.link, article.title, article.reason) == ("a", None, None)


def test_profile_with_adversarial_value_is_rejected(spark, value):
    profile = {"symbol": "A", "info": f'{{"sector": {value}}}'}
    dfs = (
        create_df(spark, dataset, [profile])
        for dataset in (schemas.ASSET_PROFILES, schemas.UNIVERSE)
    )
    assert validate_profiles(*dfs).first().reason == "wrong_type"


def test_reply_with_adversarial_value_stays_usable(spark, value):
    reply = (
        f'{{"impact_attendu": {value}, "actifs_concernes": {value}, "resume": "kept"}}'
    )
    parsed = parse_replies(
        create_df(spark, schemas.MODEL_REPLIES, [{"reply": reply}])
    ).first()
    assert parsed.usable and parsed.metadata.resume == "kept"


def test_large_unterminated_json_is_malformed(spark):
    texts = ["{" * 10**6, "[" * 10**6, '{"a":' * 10**5 + "}", "{" + " " * 10**6]
    replies = parse_replies(
        create_df(spark, schemas.MODEL_REPLIES, [{"reply": x} for x in texts])
    )
    assert not any(row.usable for row in replies.collect())
    assert {
        validate_format(create_messages_df(spark, x)).first().reason for x in texts
    } == {"malformed"}


def test_feed_parser_blocks_billion_laughs_and_xxe(spark):
    entities = "".join(
        f'<!ENTITY e{n + 1} "' + f"&e{n};" * 10 + '">' for n in range(12)
    )
    template = "<rss><channel><item><title>%s</title></item></channel></rss>"
    bodies = [
        f'<!DOCTYPE rss [<!ENTITY e0 "ha">{entities}]>' + template % "&e12;",
        '<!DOCTYPE rss [<!ENTITY file SYSTEM "file:///dev/null">]>'
        + template % "&file;",
        template % ("<b>" * 20_000 + "deep" + "</b>" * 20_000),
    ]
    fetch = {"feed_url": "feed", "fetched_at": datetime(2025, 1, 1), "topic": "t"}
    fetches = [fetch | {"fetch_id": i, "body": body} for i, body in enumerate(bodies)]
    routes = create_df(spark, schemas.FEED_ROUTES, [fetch])
    validated_df = validate_fetches(
        create_df(spark, schemas.FEED_FETCHES, fetches), routes
    )
    assert validated_df.orderBy("fetch_id").select(
        "reason", "entries.title"
    ).collect() == [
        ("malformed", []),
        ("malformed", []),
        (None, ["deep"]),
    ]


@pytest.mark.parametrize("tail", [',{"#end-of-text":0}] junk {}', ",{}] {}", "] {}"])
def test_trailing_content_cannot_spoof_end_of_text_sentinel(spark, tail):
    payload = '{"link": "a", "symbol": "A", "timestamp": "2025-01-01T00:00:00", "#end-of-text": 0}'
    for text, is_valid in ((payload, True), (payload + tail, False)):
        row = {"symbol": "A", "info": text, "reply": text}
        datasets = (schemas.ASSET_PROFILES, schemas.UNIVERSE)
        validated_dfs = (
            validate_format(create_messages_df(spark, text)),
            validate_articles(create_messages_df(spark, text)),
            validate_profiles(
                *(create_df(spark, dataset, [row]) for dataset in datasets)
            ),
        )
        assert [df.first().reason is None for df in validated_dfs] == [is_valid] * 3
        assert (
            parse_replies(create_df(spark, schemas.MODEL_REPLIES, [row])).first().usable
            == is_valid
        )


def test_feed_parser_accepts_nested_default_namespaces_and_ignores_extensions(spark):
    item = '<item><m:title>no</m:title><title xmlns="urn:t">yes</title><link>a</link></item>'
    bodies = [
        f'<rss xmlns:m="urn:m"><channel xmlns="urn:x">{item}</channel></rss>',
        f'<rss xmlns="urn:r" xmlns:m="urn:m"><channel xmlns="">{item}</channel></rss>',
        '<a:feed xmlns:a="urn:a"><a:entry><a:title>yes</a:title>'
        '<a:link href="a"/></a:entry></a:feed>',
    ]
    fetch = {"feed_url": "feed", "fetched_at": datetime(2025, 1, 1), "topic": "t"}
    fetches = create_df(
        spark, schemas.FEED_FETCHES, [fetch | {"body": body} for body in bodies]
    )
    validated_df = validate_fetches(
        fetches, create_df(spark, schemas.FEED_ROUTES, [fetch])
    )
    assert (
        validated_df.select("entries.title", "entries.link").collect()
        == [(["yes"], ["a"])] * 3
    )
