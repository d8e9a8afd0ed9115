"""Generators for small input tables with many edge cases.

All data is synthetic, including the deliberately malformed JSON, XML and model
replies.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tickerloom.schemas import EVENT_TYPES, IMPACTS, NEWS_CATEGORIES, PRICE_COLUMNS

# Shortly before the European daylight saving time (DST) transition from 02:00 to 03:00.
START = datetime(2025, 3, 29, 23, 30)
NAN, INFINITY = float("nan"), float("inf")

ASSET_NAMES = {
    "AAA": "Zorva, Inc.",
    "BBB": "Zorva\u00a0Mining",
    "CCC": " Énergie Bleue ",
    "DDD": "Banque du Nord",
    "EEE": "Banque d'Azur",
    "FLAT": "",
    "GROW": "\u2003",
    "ETH-X": "Etherion USD",
    "^IDX": "CAC (40)+",
    "O'Q": None,
    "aaa": "X",
    "IDLE": "Idle 𝔘nit",
    "ONE": "One",
}
SYMBOLS = [*ASSET_NAMES, "GHOST"]
MESSAGE_SYMBOLS = ["AAA"] * 9 + [
    "BBB",
    "bbb",
    "CCC",
    "ETH-X",
    "^IDX",
    "O'Q",
    " AAA",
    "NEW",
    "GHOST",
]
LINKS = [f"https://news.example/{i}" for i in range(90)]
LINKS += ["", " ", "HTTPS://NEWS.EXAMPLE/1", "https://news.example/é"]
TOPICS = list(NEWS_CATEGORIES)

INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00Z",
    "2025-03-30T24:00:00",
    "2025-03-30T10:00:60",
    "2025-03-30 10:00:00",
    "2025-03-30T10:00",
    "2025-03-30T10:00:00.5Z",
    "2025-03-30T10:00:00+0100",
    "2025-03-30T10:00:00+25:00",
    "2025-03-30T10:00:00Z\n",
    "0000-01-01T00:00:00",
    "２０２５-03-30T10:00:00",
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    "{'a': 1}",
    "plain text",
]
EDGE_CASE_NUMBERS = (
    "null 0 -3.5 0.00005 -0.00015 1e2 10.0 9999999999.99994 9999999999.99995 1e300 NaN -Infinity "
    '"NaN" "12.5" "" true [1] {"k":1} 9223372036854775807 9223372036854775808'
).split()
MENTIONS = [
    "Zorva",
    "ZORVA, INC.",
    "zorva\u00a0mining et Banque d'Azur",
    "Netherlands",
    "eth",
    "eth2 or meth or (eth)",
    "éeth",
    "ÉNERGIE",
    "energie",
    "cac (40)+",
    "cac 400",
    "BBB",
    "AAA",
    "idle 𝔘nit",
    "",
    " ",
    None,
    "…" * 125 + " banque du nord" + "," * 114 + "eth" + "é" * 300 + " one",
]
FEED_BODIES = [
    None,
    "",
    "<html><body>Denied</body></html>",
    "<rss><channel><item><title>cut off",
    "<rss><channel><item><title>R&D</title></item></channel></rss>",
    "<rss><channel><title>t</title></channel></rss> trailing",
    "<rss/>",
    "<rss><channel><title/><item/></channel></rss>",
    '<?xml version="1.0" encoding="ISO-8859-1"?><rss xmlns="urn:x" xmlns:m="urn:m"><channel>'
    "<image><title>logo</title></image><item><m:title>no</m:title><title> é &amp;amp; </title>"
    "<description><![CDATA[<b>a &amp; b</b>]]></description><link>\n kept </link></item>"
    "</channel></rss>",
    '<feed xmlns="urn:private"><title> Atom </title><entry><link rel="self" href="no"/>'
    '<link href=" first "/><link rel="alternate" href="second"/><summary>&lt;p&gt;</summary>'
    '<published>2025-03-30T01:00:00Z</published></entry><entry><link rel="self" href="no"/>'
    "<source><title>no</title></source></entry></feed>",
]


def generate_inputs(seed=7):
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    generators = (
        universe,
        feed_routes,
        asset_profiles,
        vendor_bars,
        feed_fetches,
        model_replies,
        quote_messages,
        news_messages,
        assets,
        quotes,
        daily_bars,
        news,
    )
    return {generator.__name__: list(generator(rng)) for generator in generators}


def universe(rng):
    rows = [
        ("AAA", "actions", ["Zorva", None, " "], "ZZZ"),
        ("AAA", "actions", ["Zorva", None, " "], "ZZZ"),
        ("AAA", "indices", None, None),
        ("BBB", "actions", [], "CCC"),
        ("CCC", "actions", None, "BBB"),
        ("DDD", "actions", None, "SAME"),
        ("EEE", "actions", None, "SAME"),
        ("FLAT", "actions", None, "GHOST"),
        ("GROW", "actions", None, "AAA"),
        ("ETH-X", "crypto", ["ETH", ""], "E1"),
        ("ETH-X", "crypto", ["etherion"], "E2"),
        ("^IDX", "indices", None, "é" * 16),
        ("O'Q", "actions", None, ""),
        ("NEW", "actions", ["zorva"], "NEWER"),
        ("L" * 17, "actions", None, None),
    ]
    rng.shuffle(rows)
    return (
        dict(zip(("symbol", "asset_group", "aliases", "rename_to"), row))
        for row in rows
    )


def assets(rng):
    for i, (symbol, name) in enumerate(ASSET_NAMES.items()):
        use_defaults = i < 7
        yield {
            "symbol": symbol,
            "name": name,
            "type": (
                "EQUITY"
                if use_defaults
                else rng.choice([None, "", "INDEX", "equity", "EQUITY"])
            ),
            "sector": rng.choice(["Energy", "", None]),
            "industry": (
                "Drilling" if use_defaults else rng.choice([None, "", "Drilling"])
            ),
            "exchange": "NORTH" if use_defaults else rng.choice([None, "", "north"]),
            "updated_at": datetime(2025, 1, 1),
        }


def daily_bars(rng):
    trade_dates = [
        date(2024, 11, 1) + timedelta(days=n) for n in range(150) if n % 7 < 5
    ]
    market_returns = [rng.gauss(0, 0.02) for _ in trade_dates]
    for symbol in SYMBOLS:
        price = 100.0
        num_days = {"IDLE": 0, "ONE": 1, "GROW": 40, "EEE": 80}.get(
            symbol, len(trade_dates)
        )
        for i, (trade_date, market_return) in enumerate(
            zip(trade_dates[:num_days], market_returns)
        ):
            price *= 1 + market_return + rng.gauss(0, 0.012)
            bar = _random_stored_bar(rng, price)
            close_overrides = {
                "FLAT": Decimal("0.1000"),
                "GROW": Decimal(2**i) / 10_000,
            }
            bar["close"] = close_overrides.get(symbol, bar["close"])
            is_halted = symbol == "DDD" and trade_date.month == 12
            if (
                symbol in close_overrides
                or not i
                or not (is_halted or rng.random() < 0.06)
            ):
                yield {"symbol": symbol, "trade_date": trade_date, **bar}


def quotes(rng):
    for symbol in ("AAA", "BBB", "CCC", "ETH-X", "^IDX", "O'Q", "aaa", "GHOST"):
        for start in (START - timedelta(days=6), START)[: 1 if symbol == "CCC" else 2]:
            for minute in rng.sample(range(240), 150 if symbol == "AAA" else 25):
                ts = start + timedelta(
                    minutes=minute, microseconds=rng.choice([0] * 20 + [500])
                )
                ingestion_lag = timedelta(seconds=rng.choice([-1.5, 60, 61.25, 7200]))
                bar = _random_stored_bar(rng, rng.uniform(99, 101))
                yield {
                    "symbol": symbol,
                    "ts": ts,
                    **bar,
                    "ingested_at": ts + ingestion_lag,
                }


def asset_profiles(rng):
    values = [None, "", "é" * 8, "𝔘" * 8, "USD", "usd"] * 4 + [
        "x" * 21,
        "x" * 129,
        5,
        ["a"],
    ]
    keys = (
        "shortName",
        "quoteType",
        "sector",
        "industry",
        "country",
        "currency",
        "exchange",
    )
    for profile_id in range(120):
        info = {
            key: json.dumps(rng.choice(values)) for key in keys if rng.random() < 0.7
        }
        yield {
            "profile_id": profile_id,
            "symbol": rng.choice(MESSAGE_SYMBOLS + ["l" * 17]),
            "fetched_at": _random_timestamp(rng, 5),
            "info": _random_json_object(rng, info),
        }


def vendor_bars(rng):
    edge_cases = [
        None,
        NAN,
        INFINITY,
        1e10,
        9999999999.99994,
        0.00015,
        -2.00005,
        2.0**63,
        -(2.0**63),
        -0.9,
    ]
    for bar_id in range(700):
        interval = rng.choice(["1d", "1d", "1m", "1m", "5m"])
        trade_date = date(2025, 3, 30) - timedelta(
            days=rng.choice([*range(12), 29, 30, 31, 90, 91, 92])
        )
        bar_time = (
            _random_timestamp_string(rng)
            if interval == "1m"
            else f"{trade_date}T00:00:00+09:00"
        )
        prices = {
            name: _maybe_replace(rng, rng.choice([100.0, 101.123456]), edge_cases, 0.05)
            for name in PRICE_COLUMNS
        }
        yield {
            "bar_id": bar_id,
            "symbol": rng.choice(MESSAGE_SYMBOLS),
            "bar_interval": interval,
            "fetched_at": _maybe_replace(
                rng, _random_timestamp(rng, 6), [datetime(2025, 5, 31)]
            ),
            "bar_time": _maybe_replace(rng, bar_time, INVALID_TIMESTAMPS),
            **prices,
            "volume": _maybe_replace(rng, 12.9, edge_cases),
        }


def quote_messages(rng):
    def generate_payload():
        numeric_fields = {
            name: rng.choice(["100", "100.00004"]) for name in PRICE_COLUMNS
        }
        numeric_fields.update(
            close=rng.choice(["60", "100", "100", "140.5"]), volume="7"
        )
        timestamp = _maybe_replace(
            rng, _random_timestamp_string(rng), ["2025-03-30T02:30:00"], 0.2
        )
        fields = {
            "symbol": json.dumps(
                _maybe_replace(
                    rng, rng.choice(MESSAGE_SYMBOLS), [None, 5, {"z": 1, "a": []}]
                )
            ),
            "timestamp": json.dumps(
                _maybe_replace(rng, timestamp, [*INVALID_TIMESTAMPS, 17, True])
            ),
            **{
                name: _maybe_replace(rng, text, EDGE_CASE_NUMBERS, 0.06)
                for name, text in numeric_fields.items()
            },
        }
        return _random_json_object(
            rng, {k: text for k, text in fields.items() if rng.random() < 0.98}
        )

    return _generate_message_log(
        rng, ["quotes"], [generate_payload() for _ in range(1500)]
    )


def news_messages(rng):
    def generate_payload():
        fields = {
            name: _maybe_replace(
                rng, f"{name} é{rng.randrange(9)}", [None, 5, "", ["a"]]
            )
            for name in ("source", "title", "summary", "published")
        }
        fields["link"] = _maybe_replace(
            rng, rng.choice(LINKS[40:]), [None, 5, LINKS[0], LINKS[0]], 0.3
        )
        sampled_fields = {
            k: json.dumps(value) for k, value in fields.items() if rng.random() < 0.8
        }
        return _random_json_object(rng, sampled_fields)

    return _generate_message_log(
        rng, TOPICS * 5 + ["stray"], [generate_payload() for _ in range(300)]
    )


def feed_routes(rng):
    return (
        {"feed_url": f"feed-{n}", "topic": TOPICS[n % 2]}
        for n in rng.sample(range(4), 4)
    )


def feed_fetches(rng):
    def generate_rss_feed():
        items = (
            f"<item><title>t{rng.randrange(99)}</title><link>{rng.choice(LINKS[60:])}</link></item>"
            for _ in range(rng.choice([3, 10, 13]))
        )
        return f"<rss><channel><title>Gazette</title>{''.join(items)}</channel></rss>"

    for fetch_id, body in enumerate(
        FEED_BODIES * 2 + [generate_rss_feed() for _ in range(14)]
    ):
        url = (
            "feed-0"
            if fetch_id < len(FEED_BODIES)
            else rng.choice(["feed-1", "feed-2", "FEED-0"])
        )
        yield {
            "fetch_id": fetch_id,
            "feed_url": url,
            "fetched_at": _random_timestamp(rng, 2),
            "body": body,
        }


def model_replies(rng):
    for reply_id in rng.sample(range(1000), 260):
        fields = {
            "type_evenement": _maybe_replace(
                rng, rng.choice(EVENT_TYPES), [None, 3, "Autre"]
            ),
            "impact_attendu": rng.choice(
                [
                    *IMPACTS,
                    "UP",
                    "down",
                    "Neutral",
                    " up",
                    "",
                    None,
                    -1,
                    True,
                    {"Z": 1, "a": [2]},
                ]
            ),
            "actifs_concernes": _maybe_replace(
                rng,
                rng.choices([*MENTIONS, 40, False, {"n": "Zorva"}], k=rng.randrange(4)),
                ["Zorva", "", '["eth"]', None, 3, {"Zorva": 1}],
                0.3,
            ),
            "localisation": rng.choice(["Nord", None, ["a"]]),
            "resume": 'See {annex} "b".',
        }
        sampled_fields = {
            k: json.dumps(value) for k, value in fields.items() if rng.random() < 0.9
        }
        payload = _maybe_replace(
            rng,
            _random_json_object(rng, sampled_fields),
            ["{}", "{ \n}", '{"a": NaN}', '{"a": 1}'],
            0.2,
        )
        yield {
            "reply_id": reply_id,
            "link": rng.choice(LINKS),
            "replied_at": _random_timestamp(rng, 200)
            + timedelta(seconds=rng.choice([0, 0, 0.5, 30])),
            "reply": payload
            and rng.choice(["%s", "Here:\n```json\n%s\n```"]) % payload,
        }


def news(rng):
    published_dates = [
        "Sun, 30 Mar 2025 02:05:00 +0530",
        "Mon, 2 Mar 2025 09:05:00 GMT",
        "Sat, 29 Mar 2025 09:05:00 -0330",
        "Fri, 30 Feb 2025 09:05:00 GMT",
        "Fri, 28 mar 2025 09:05:00 GMT",
        "Fri, 28 Mar 2025 09:05:00 EST",
        " 2025-03-01T00:00:00Z",
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00-08:00",
        "",
        None,
    ]
    for link in LINKS[:70] + LINKS[-4:]:
        metadata = {
            "type_evenement": rng.choice([*EVENT_TYPES, None, "", "Économique"]),
            "impact_attendu": rng.choice([*IMPACTS, *IMPACTS, None, "Hausse"]),
            "actifs_concernes": _maybe_replace(
                rng, rng.choices(MENTIONS, k=rng.randrange(5)), [None]
            ),
        }
        symbols = rng.choices(
            [*SYMBOLS[:9], "AAA", "AAA", None], k=rng.choice([0, 1, 2, 2, 3, 9])
        )
        yield {
            "link": link,
            "source": rng.choice(["Gazette"] * 5 + ["gazette", "", None]),
            "title": rng.choice([None, "", ' 100% "sûr" %s ', "𝔘" * 60]),
            "summary": rng.choice([None, "<p>mot</p> " * 400]),
            "published": rng.choice(published_dates),
            "categorie": rng.choice(list(NEWS_CATEGORIES.values())),
            "ingested_at": _random_timestamp(rng, 240)
            - timedelta(days=rng.choice([0, 0, 0, 6, 7, 13, 40])),
            "metadata": rng.choice([None, None, None, {}, *[metadata] * 5]),
            "symboles_associes": _maybe_replace(
                rng, symbols, [None, ["LONER"], ["BBB", "AAA"]], 0.2
            ),
            "attempts": rng.choice([None, 0, 1, 3]),
        }


def _maybe_replace(rng, value, replacements, probability=0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_timestamp(rng, window_minutes):
    return START + timedelta(minutes=rng.randrange(window_minutes))


def _random_stored_bar(rng, price):
    edge_cases = [
        None,
        Decimal(0),
        Decimal("-1.0001"),
        Decimal("-2.5"),
        Decimal("9999999999.9999"),
    ]
    prices = {
        name: _maybe_replace(rng, round(Decimal(price * factor), 4), edge_cases, 0.02)
        for name, factor in zip(PRICE_COLUMNS, (1, 1.01, 0.99, 1))
    }
    return {
        **prices,
        "volume": _maybe_replace(
            rng, rng.randrange(100), [None, 0, -777, 900, 2**63 - 1], 0.05
        ),
    }


def _random_timestamp_string(rng):
    tz_suffix, offset_minutes = rng.choice(
        [("", 0), ("Z", 0), ("+05:30", 330), ("-03:30", -210), ("-00:00", 0)]
    )
    local_ts = _random_timestamp(rng, 240) + timedelta(
        minutes=offset_minutes, seconds=rng.choice([0] * 9 + [1])
    )
    return local_ts.isoformat() + tz_suffix


def _random_json_object(rng, fields):
    """Build a JSON object from serialized values, randomly adding extra or duplicate keys or corrupting it."""
    pairs = [f'"{key}": {text}' for key, text in fields.items()]
    if pairs and rng.random() < 0.15:
        key = rng.choice(list(fields))
        extra_pairs = [
            f'"{key}": "older"',
            f'"{key}": {{"k": 1, "k": 2}}',
            f'"{key.upper()}": 1',
        ]
        pairs.insert(0, rng.choice(extra_pairs))
    text = "{" + ", ".join(pairs) + "}"
    malformed_payloads = [
        text[:-1],
        text + text,
        f"{text},{text}",
        text + "]",
        text + " x",
        text[:-1] + ",}",
    ]
    return _maybe_replace(
        rng,
        text,
        [*NON_OBJECT_PAYLOADS, *malformed_payloads, f"[{text}]", f" {text}\n"],
        0.12,
    )


def _generate_message_log(rng, topics, payloads):
    """Generate messages with offset gaps, tied and out-of-order timestamps, and duplicate deliveries."""
    offsets, rows = {}, []
    for payload in payloads:
        topic_partition = rng.choice(topics), rng.randrange(2)
        offsets[topic_partition] = offsets.get(
            topic_partition, 2**31 - 70
        ) + _maybe_replace(rng, 1, [2, 64, 65, 200])
        row = {
            "topic": topic_partition[0],
            "partition_id": topic_partition[1],
            "msg_offset": offsets[topic_partition],
            "logged_at": _random_timestamp(rng, 240),
            "payload": payload,
        }
        rows += [row] * _maybe_replace(rng, 1, [2, 3])
    rng.shuffle(rows)
    return rows
