"""Plain Python reference implementations of the news jobs. All inputs are lists of dicts."""

import json
import re
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count, permutations
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import plain_market
from tests.support.plain_market import (
    MESSAGE_ID_COLUMNS,
    get_reject_reason,
    group_by,
    deduplicate_and_sort_messages,
    parse_json_object,
    to_json_text,
    get_last_by_key,
    order_by,
    select_fields,
    get_non_null_values,
    replace_tables,
    symbols,
    parse_utc_timestamp,
)

CATEGORIES = {
    "topic_actualites_finance": "finance",
    "topic_evenements_mondiaux": "evenement",
}
TEXT_FIELDS = ("source", "title", "summary", "published")
PAYLOAD_FIELDS = ("source", "title", "summary", "link", "published")
LABEL_FIELDS = ("type_evenement", "impact_attendu")


def find_children(node, name):
    return [child for child in node.childNodes if child.nodeName == name]


def get_child_text(node, name, default=""):
    children = find_children(node, name)
    return (
        "".join(part.data for part in children[0].childNodes).strip()
        if children
        else default
    )


def parse_xml_root(fetch):
    try:
        return minidom.parseString(fetch["body"] or "").documentElement
    except ExpatError:
        return None


def parse_feed_entries(fetch):
    """Return the articles in a fetched body, or None if it is not an RSS or Atom feed."""
    root = parse_xml_root(fetch)
    if root is None or root.tagName not in ("rss", "feed"):
        return None
    is_rss, articles = root.tagName == "rss", []
    for feed in find_children(root, "channel") if is_rss else [root]:
        for node in find_children(feed, "item" if is_rss else "entry"):
            links = find_children(node, "link")
            alternate_links = [
                x for x in links if x.getAttribute("rel") in ("", "alternate")
            ]
            alternate_url = (
                alternate_links[0].getAttribute("href").strip()
                if alternate_links
                else ""
            )
            values = (
                get_child_text(feed, "title", fetch["feed_url"]),
                get_child_text(node, "title"),
                get_child_text(node, "description" if is_rss else "summary"),
                get_child_text(node, "link") if is_rss else alternate_url,
                get_child_text(node, "pubDate" if is_rss else "published"),
            )
            articles.append(dict(zip(PAYLOAD_FIELDS, values)))
    return articles


def sightings(data):
    routes = {route["feed_url"]: route["topic"] for route in data.feed_routes}
    for fetch in order_by(data.feed_fetches, "fetched_at", "fetch_id"):
        topic = routes.get(fetch["feed_url"])
        for entry_no, entry in enumerate(parse_feed_entries(fetch) or [], 1):
            is_sent = topic and entry_no <= 10
            yield fetch | entry | {
                "entry_no": entry_no,
                "topic": topic,
                "sent": is_sent,
            }


def news_publish(data):
    return [
        select_fields(
            entry,
            "fetch_id",
            "entry_no",
            "topic",
            *PAYLOAD_FIELDS,
            payload=select_fields(entry, *PAYLOAD_FIELDS),
        )
        for entry in sightings(data)
        if entry["sent"]
    ]


def feed_article_counts(data):
    for route in data.feed_routes:
        fetches = group_by(data.feed_fetches, "feed_url")[route["feed_url"]]
        valid_fetches = [
            fetch for fetch in fetches if parse_feed_entries(fetch) is not None
        ]
        entry_counts = [len(parse_feed_entries(fetch)) for fetch in valid_fetches]
        yield route | {
            "fetches": len(fetches),
            "failed_fetches": len(fetches) - len(valid_fetches),
            "entries": sum(entry_counts),
            "sent": sum(min(entry_count, 10) for entry_count in entry_counts),
            "last_good_at": max(
                get_non_null_values(valid_fetches, "fetched_at"), default=None
            ),
        }


def feed_article_archive(data):
    for occurrences in group_by(
        (entry for entry in sightings(data) if entry["link"]), "link"
    ).values():
        yield select_fields(occurrences[-1], "link", "title") | {
            "sightings": len(occurrences),
            "feeds": len(set(get_non_null_values(occurrences, "feed_url"))),
            "first_seen": occurrences[0]["fetched_at"],
            "last_seen": occurrences[-1]["fetched_at"],
            "ever_sent": any(entry["sent"] for entry in occurrences),
        }


def feed_fetch_rejects(data):
    for fetch in data.feed_fetches:
        reason = get_reject_reason(
            malformed=parse_xml_root(fetch) is None,
            not_a_feed=parse_feed_entries(fetch) is None,
            unrouted=fetch["feed_url"]
            not in get_non_null_values(data.feed_routes, "feed_url"),
        )
        if reason:
            yield select_fields(
                fetch, "fetch_id", "feed_url", "fetched_at", reason=reason
            )


def news_message_rejects(data):
    for message in deduplicate_and_sort_messages(data.news_messages):
        payload = parse_json_object(message["payload"])
        link = (payload or {}).get("link")
        reason = get_reject_reason(
            unknown_topic=message["topic"] not in CATEGORIES,
            malformed=payload is None,
            missing_link=not (isinstance(link, str) and link),
        )
        if reason:
            yield select_fields(
                message, *MESSAGE_ID_COLUMNS, reason=reason, payload=message["payload"]
            )


def get_accepted_articles(data):
    for message in deduplicate_and_sort_messages(data.news_messages):
        payload = parse_json_object(message["payload"]) or {}
        if (
            message["topic"] in CATEGORIES
            and isinstance(payload.get("link"), str)
            and payload["link"]
        ):
            text_fields = {
                k: payload[k] if isinstance(payload[k], str) else None
                for k in PAYLOAD_FIELDS
                if k in payload
            }
            ingestion_metadata = {
                "categorie": CATEGORIES[message["topic"]],
                "ingested_at": message["logged_at"],
            }
            yield text_fields | ingestion_metadata


def upsert_articles(news, articles):
    table = get_last_by_key(news, "link")
    enrichment_columns = ("metadata", "symboles_associes", "enriched_at", "attempts")
    null_row = dict.fromkeys(
        ("link", *TEXT_FIELDS, "categorie", "ingested_at", *enrichment_columns)
    )
    for article in articles:
        table[article["link"]] = table.get(article["link"], null_row) | article
    return list(table.values())


def news_stream_upsert(data):
    return upsert_articles(data.news, get_accepted_articles(data))


def get_published_quotes(data):
    return [
        {
            "topic": "",
            "partition_id": 0,
            "msg_offset": offset,
            "logged_at": quote["fetched_at"],
        }
        | {"payload": json.dumps(quote["payload"])}
        for offset, quote in enumerate(plain_market.quote_publish(data))
    ]


def get_published_articles(data):
    return [
        select_fields(
            entry,
            *PAYLOAD_FIELDS,
            categorie=CATEGORIES[entry["topic"]],
            ingested_at=entry["fetched_at"],
        )
        for entry in sightings(data)
        if entry["sent"] and entry["link"]
    ]


def broker_ingestion_cycle(data):
    quotes = get_published_quotes(data)
    messages_by_key = defaultdict(list)
    rejects = plain_market.quote_rejects(replace_tables(data, quote_messages=quotes))
    for quote in quotes:
        is_accepted = quote["msg_offset"] not in get_non_null_values(
            rejects, "msg_offset"
        )
        symbol = json.loads(quote["payload"])["symbol"]
        messages_by_key["topic_cours", symbol].append((quote["logged_at"], is_accepted))
    for entry in sightings(data):
        if entry["sent"]:
            messages_by_key[entry["topic"], entry["link"]].append(
                (entry["fetched_at"], bool(entry["link"]))
            )
    for (topic, item), messages in messages_by_key.items():
        yield {
            "topic": topic,
            "item": item,
            "messages": len(messages),
            "accepted": sum(is_accepted for _, is_accepted in messages),
            "first_fetched_at": min(messages)[0],
            "last_fetched_at": max(messages)[0],
        }


def ingestion_cycle(data):
    messages = get_published_quotes(data)
    articles = get_published_articles(data)
    quotes = plain_market.quote_stream_upsert(
        replace_tables(data, quote_messages=messages)
    )
    tables = (
        ("quotes", quotes, "symbol", ("symbol", "ts")),
        ("news", upsert_articles(data.news, articles), "categorie", ("link",)),
    )
    for name, table, group_column, key_columns in tables:
        stored_keys = get_last_by_key(getattr(data, name), *key_columns).keys()
        for item, rows in group_by(table, group_column).items():
            yield {
                "table_name": name,
                "item": item,
                "total_rows": len(rows),
                "new_rows": len(
                    get_last_by_key(rows, *key_columns).keys() - stored_keys
                ),
                "last_ingested_at": max(get_non_null_values(rows, "ingested_at")),
            }


def stream_news_volume(data):
    windows, first_seen_by_key = defaultdict(list), {}
    for article in get_accepted_articles(data):
        ingested_at = article["ingested_at"]
        category = article["categorie"]
        first_seen = first_seen_by_key.setdefault(
            (category, article["link"]), ingested_at
        )
        bucket_start = ingested_at.replace(
            minute=ingested_at.minute // 15 * 15, second=0, microsecond=0
        )
        for offset_minutes in (0, 15, 30, 45):
            windows[category, bucket_start - timedelta(minutes=offset_minutes)].append(
                (article["link"], first_seen)
            )
    for (category, start), occurrences in windows.items():
        yield {
            "categorie": category,
            "window_start": start,
            "messages": len(occurrences),
            "links": len(set(occurrences)),
            "new_links": sum(first_seen >= start for _, first_seen in set(occurrences)),
        }


def parsed(reply):
    text = reply["reply"] or ""
    payload = parse_json_object(
        text[text.find("{") : text.rfind("}") + 1], parse_constant=int
    )
    if not payload:
        return reply | {"usable": False}
    impact = to_json_text(payload.get("impact_attendu", ""))
    impact = "none" if impact is None else impact.lower()
    mentions = payload.get("actifs_concernes")
    if not isinstance(mentions, list):
        mentions = [mentions] if mentions and isinstance(mentions, str) else []
    return {key: value for key, value in payload.items() if isinstance(value, str)} | {
        **reply,
        "usable": True,
        "impact_attendu": dict(up="hausse", down="baisse", neutral="neutre").get(
            impact, impact
        ),
        "mentions": [
            to_json_text(item).lower() for item in mentions if item is not None
        ],
    }


def group_replies_by_link(data):
    return group_by(map(parsed, order_by(data.model_replies, "reply_id")), "link")


def reply_parsing(data):
    columns = (
        "reply_id",
        "link",
        "usable",
        *LABEL_FIELDS,
        "mentions",
        "localisation",
        "resume",
    )
    return [select_fields(parsed(reply), *columns) for reply in data.model_replies]


def asset_keywords(data):
    universe_by_symbol = group_by(data.universe, "symbol")
    for asset in data.assets:
        name = (asset["name"] or "").lower()
        names = {name, *name.split()[:1]}
        aliases = {
            a.lower()
            for row in universe_by_symbol[asset["symbol"]]
            for a in row["aliases"] or []
            if a
        }
        for keyword in filter(str.strip, names | aliases):
            source_flags = {
                "from_name": keyword in names,
                "from_alias": keyword in aliases,
            }
            yield select_fields(asset, "symbol", keyword=keyword, **source_flags)


def match_symbols(mentions, keywords):
    return sorted(
        {k["symbol"] for k in keywords if any(k["keyword"] in m for m in mentions)}
    )


def extract_mentions(article):
    mentions = (article["metadata"] or {}).get("actifs_concernes") or []
    return {mention.lower() for mention in mentions if mention is not None}


def group_articles_by_mention(data):
    rows = (
        article | {"mention": m}
        for article in data.news
        for m in extract_mentions(article)
    )
    return group_by(rows, "mention")


def get_stored_symbols(article):
    return set(article["symboles_associes"] or []) - {None}


def pending(data):
    return [article for article in data.news if article["metadata"] is None]


def entity_links(data):
    keywords = sorted(
        asset_keywords(data), key=lambda k: (-len(k["keyword"]), k["keyword"])
    )
    for mention, articles in group_articles_by_mention(data).items():
        matches = (k for k in keywords if k["keyword"] in mention)
        for longest_match, *_ in group_by(matches, "symbol").values():
            yield {"mention": mention} | select_fields(
                longest_match, "symbol", "keyword", articles=len(articles)
            )


def unmatched_mentions(data):
    keywords = list(asset_keywords(data))
    for mention, articles in group_articles_by_mention(data).items():
        if mention and not match_symbols([mention], keywords):
            tickers = [
                symbol for symbol in symbols(data.assets) if symbol.lower() == mention
            ]
            yield {
                "mention": mention,
                "articles": len(articles),
                "last_seen": max(get_non_null_values(articles, "ingested_at")),
                "ticker_of": min(tickers, default=None),
            }


def keyword_match_audit(data):
    mention_sets = [extract_mentions(article) for article in data.news]
    for keyword, assets in group_by(asset_keywords(data), "keyword").items():
        whole_word_pattern = re.compile(rf"(?<![^\W_]){re.escape(keyword)}(?![^\W_])")
        matches = [
            mentions for mentions in mention_sets if any(keyword in m for m in mentions)
        ]
        if matches:
            yield {
                "keyword": keyword,
                "asset_count": len(assets),
                "articles": len(matches),
                "partial_articles": sum(
                    not any(map(whole_word_pattern.search, matched_mentions))
                    for matched_mentions in matches
                ),
            }


def news_relink(data):
    keywords = list(asset_keywords(data))
    for article in data.news:
        matched_symbols = set(match_symbols(extract_mentions(article), keywords))
        for symbol in (
            matched_symbols ^ get_stored_symbols(article)
            if article["metadata"] is not None
            else ()
        ):
            change = "added" if symbol in matched_symbols else "removed"
            yield select_fields(article, "link", symbol=symbol, change=change)


def news_enrichment(data):
    keywords = list(asset_keywords(data))
    replies = group_replies_by_link(data)
    for article in pending(data):
        reply = (replies[article["link"]] or [{"usable": False}])[0]
        is_usable = reply["usable"]
        yield {
            "link": article["link"],
            "enriched": is_usable,
            "attempts": (article["attempts"] or 0) + (not is_usable),
            **select_fields(reply, *LABEL_FIELDS, "localisation", "resume"),
            "symboles_associes": (
                match_symbols(reply["mentions"], keywords) if is_usable else None
            ),
        }


def concurrent_news_enrichment(data):
    news = news_stream_upsert(data)
    outcomes = get_last_by_key(news_enrichment(replace_tables(data, news=news)), "link")
    for article in news:
        labels = outcomes.get(article["link"]) or {
            "enriched": True,
            **article["metadata"],
        }
        article_columns = (
            "link",
            "source",
            "title",
            "summary",
            "published",
            "categorie",
            "ingested_at",
        )
        enrichment_columns = (
            "enriched",
            *LABEL_FIELDS,
            "localisation",
            "resume",
            "symboles_associes",
        )
        yield select_fields(article | labels, *article_columns, *enrichment_columns)


def news_store_rebuild(data):
    news = upsert_articles([], get_published_articles(data))
    for article, outcome in zip(news, news_enrichment(replace_tables(data, news=news))):
        yield select_fields(
            article | outcome,
            *("link", "source", "title", "categorie", "ingested_at", "enriched"),
            **{name: outcome[name] or "" for name in (*LABEL_FIELDS, "localisation")},
            symboles=", ".join(outcome["symboles_associes"] or ()),
        )


def enrichment_retry_rounds(data):
    pending_links, replies = set(
        get_non_null_values(pending(data), "link")
    ), group_replies_by_link(data)
    for round_no in count(1):
        round_replies = [
            replies[link][round_no - 1]
            for link in pending_links
            if len(replies[link]) >= round_no
        ]
        if not round_replies:
            return
        enriched_links = {reply["link"] for reply in round_replies if reply["usable"]}
        pending_links -= enriched_links
        yield {
            "round_no": round_no,
            "tried": len(round_replies),
            "enriched": len(enriched_links),
            "failed": len(round_replies) - len(enriched_links),
            "still_pending": len(pending_links),
        }


def stream_news_enrichment(data):
    keywords = list(asset_keywords(data))
    replies = group_replies_by_link(data)
    for article in pending(replace_tables(data, news=news_stream_upsert(data))):
        usable_replies = [
            (n, r) for n, r in enumerate(replies[article["link"]]) if r["usable"]
        ]
        for failed_attempts, reply in usable_replies[:1]:
            yield select_fields(
                reply, "link", "reply_id", failed_before=failed_attempts
            ) | select_fields(
                reply,
                *LABEL_FIELDS,
                symboles_associes=match_symbols(reply["mentions"], keywords),
                enriched_at=reply["replied_at"],
            )


def stream_news_quote_join(data):
    keywords = list(asset_keywords(data))
    series = plain_market.get_deduplicated_series(data)
    for reply in map(parsed, data.model_replies):
        start, end = reply["replied_at"], reply["replied_at"] + timedelta(hours=1)
        for symbol in match_symbols(reply.get("mentions", []), keywords):
            quotes = [quote for quote in series[symbol] if start < quote["ts"] <= end]
            if closes := [
                close for close in get_non_null_values(quotes, "close") if close > 0
            ]:
                yield select_fields(reply, "reply_id", symbol=symbol) | {
                    **select_fields(reply, "link", "impact_attendu"),
                    "bars": len(closes),
                    "first_close": closes[0],
                    "last_close": closes[-1],
                    "low_close": min(closes),
                    "high_close": max(closes),
                }


def co_mention_rank(data):
    symbol_sets = [get_stored_symbols(article) for article in data.news]
    edges = {node: Counter() for nodes in symbol_sets for node in nodes}
    for nodes in symbol_sets:
        for node, neighbour in permutations(nodes, 2):
            edges[node][neighbour] += 1
    scores = {node: 1 / len(edges) for node in edges}
    for _ in range(20):
        contributions = Counter()
        for node, score in scores.items():
            weights = edges[node] or Counter(edges.keys())
            for neighbour, weight in weights.items():
                contributions[neighbour] += score * weight / weights.total()
        scores = {
            node: 0.15 / len(edges) + 0.85 * contributions[node] for node in edges
        }
    return [
        {"symbol": s, "neighbours": len(edges[s]), "score": scores[s]} for s in edges
    ]


def parse_published_at(text):
    pattern = r"[A-Z][a-z]{2}, \d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d (GMT|[+-]\d{4})"
    if not re.fullmatch(pattern, text or ""):
        return parse_utc_timestamp(text)
    try:
        timestamp = datetime.strptime(
            text[5:].replace("GMT", "+0000"), "%d %b %Y %H:%M:%S %z"
        )
    except ValueError:
        return None
    return timestamp.astimezone(UTC).replace(tzinfo=None)


def news_publication_delay(data):
    rows = (
        a | {"source": a["source"] or "", "at": parse_published_at(a["published"])}
        for a in data.news
    )
    for source, articles in group_by(rows, "source").items():
        delays = [
            (a["ingested_at"] - a["at"]).total_seconds() for a in articles if a["at"]
        ]
        non_negative_delays = [delay for delay in delays if delay >= 0]
        yield {
            "source": source,
            "articles": len(articles),
            "unreadable": len(articles) - len(delays),
            "future_dated": len(delays) - len(non_negative_delays),
            "median_delay": (
                statistics.median(non_negative_delays) if non_negative_delays else None
            ),
            "max_delay": max(non_negative_delays, default=None),
        }
