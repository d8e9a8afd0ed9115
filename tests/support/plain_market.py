"""Plain Python reference implementations of the market jobs. All inputs are lists of dicts."""

import json
import math
import re
import statistics
from collections import defaultdict
from datetime import UTC, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from operator import itemgetter
from types import SimpleNamespace

import pandas as pd

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
MESSAGE_ID_COLUMNS = ("topic", "partition_id", "msg_offset")
PROFILE_FIELDS = {
    "name": ("shortName", 128, ""),
    "type": ("quoteType", 20, ""),
    "sector": ("sector", 64, None),
    "industry": ("industry", 128, None),
    "country": ("country", 64, None),
    "currency": ("currency", 8, ""),
    "exchange": ("exchange", 32, ""),
}


def select_fields(row, *names, **extra_fields):
    return {name: row.get(name) for name in names} | extra_fields


def group_by(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*names)(row)].append(row)
    return groups


def order_by(rows, *names):
    return sorted(rows, key=itemgetter(*names))


def get_last_by_key(rows, *names):
    return {itemgetter(*names)(row): row for row in rows}


def symbols(rows):
    return {row["symbol"] for row in rows}


def replace_tables(data, **tables):
    return SimpleNamespace(**vars(data) | tables)


def deduplicate_and_sort_messages(messages):
    return order_by(
        get_last_by_key(messages, *MESSAGE_ID_COLUMNS).values(),
        "logged_at",
        *MESSAGE_ID_COLUMNS,
    )


def parse_json_object(text, **options):
    try:
        value = json.loads(text or "", **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_json_text(value):
    compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return value if value is None or isinstance(value, str) else compact_json


def parse_utc_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?"
    if (
        not isinstance(text, str)
        or not re.fullmatch(pattern, text, re.ASCII)
        or "T24" in text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def round_half_up(number, places):
    step = Decimal(10) ** -places
    return (
        None if number is None else Decimal(str(number)).quantize(step, ROUND_HALF_UP)
    )


def price(number):
    if (
        type(number) in (int, float)
        and abs(number) < 1e11
        and abs(round_half_up(number, 4)) < 10**10
    ):
        return round_half_up(number, 4)
    return None


def to_int64(number):
    return int(number) if number is not None and -(2**63) <= number < 2**63 else None


def get_reject_reason(**conditions):
    return next((reason for reason, is_met in conditions.items() if is_met), None)


def validate_profiles(data):
    for row in order_by(data.asset_profiles, "fetched_at", "profile_id"):
        symbol, info = row["symbol"].upper(), parse_json_object(row["info"])
        fields = [
            (key, (info or {}).get(key), limit)
            for key, limit, _ in PROFILE_FIELDS.values()
        ]
        invalid_fields = {
            "wrong_type": [
                key for key, value, _ in fields if not isinstance(value, str | None)
            ],
            "too_long": [
                key for key, v, limit in fields if isinstance(v, str) and len(v) > limit
            ],
        }
        reason = get_reject_reason(
            long_symbol=len(symbol) > 16,
            untracked=symbol not in symbols(data.universe),
            malformed=info is None,
            **invalid_fields,
        )
        attributes = {
            name: default if reason or info.get(key) is None else info[key]
            for name, (key, _, default) in PROFILE_FIELDS.items()
        }
        yield row, reason, invalid_fields.get(reason, [None])[0], attributes


def asset_profile_rejects(data):
    return [
        select_fields(row, "profile_id", "symbol", reason=reason, field=field)
        for row, reason, field, _ in validate_profiles(data)
        if reason
    ]


def asset_dimension_load(data):
    assets = get_last_by_key(data.assets, "symbol")
    merged_assets = dict(assets)
    for row, reason, _, attributes in validate_profiles(data):
        symbol = row["symbol"].upper()
        if not reason:
            is_unchanged = (
                symbol in assets
                and select_fields(assets[symbol], *attributes) == attributes
            )
            updated_asset = {
                "symbol": symbol,
                **attributes,
                "updated_at": row["fetched_at"],
            }
            merged_assets[symbol] = assets[symbol] if is_unchanged else updated_asset
    return list(merged_assets.values())


def asset_profile_changes(data):
    state = get_last_by_key(data.assets, "symbol")
    changes = []
    for row, reason, _, attributes in validate_profiles(data):
        if reason:
            continue
        symbol = row["symbol"].upper()
        for name, new in attributes.items():
            old = state.get(symbol, {}).get(name)
            change = {
                "symbol": symbol,
                "attribute": name,
                "old_value": old,
                "new_value": new,
            }
            if old != new:
                changes.append(
                    select_fields(
                        row, "profile_id", **change, changed_at=row["fetched_at"]
                    )
                )
        state[symbol] = attributes
    return changes


def validate_bars(data):
    tracked_symbols = symbols(data.universe)
    known_symbols = symbols(data.assets)
    for raw in order_by(data.vendor_bars, "fetched_at", "bar_id"):
        bar = raw | {name: price(raw[name]) for name in PRICE_COLUMNS}
        bar.update(
            symbol=raw["symbol"].upper(), volume=to_int64(raw["volume"]), raw=raw
        )
        bar["ts"] = parse_utc_timestamp(raw["bar_time"])
        bar["trade_date"] = bar["ts"] and datetime.fromisoformat(raw["bar_time"]).date()
        invalid_columns = {
            name
            for name in OHLCV_COLUMNS
            if raw[name] is not None and bar[name] is None
        }
        bar["reason"] = get_reject_reason(
            untracked=bar["symbol"] not in tracked_symbols,
            unknown_symbol=bar["symbol"] not in known_symbols,
            bad_timestamp=bar["ts"] is None,
            bad_price=invalid_columns - {"volume"},
            bad_volume=invalid_columns,
        )
        yield bar


def get_timestamped_bars(data, interval):
    return [
        bar
        for bar in validate_bars(data)
        if bar["ts"] and bar["bar_interval"] == interval
    ]


def vendor_bar_rejects(data):
    columns = ("bar_id", "symbol", "bar_interval", "bar_time")
    return [
        select_fields(b["raw"], *columns, reason=b["reason"])
        for b in validate_bars(data)
        if b["reason"]
    ]


def get_latest_fetched_daily_bars(data):
    bars = (
        select_fields(bar, "symbol", "trade_date", *OHLCV_COLUMNS)
        for bar in get_timestamped_bars(data, "1d")
        if not bar["reason"]
        and bar["trade_date"] >= (bar["fetched_at"] - pd.DateOffset(months=3)).date()
    )
    return get_last_by_key(bars, "symbol", "trade_date")


def daily_history_backfill(data):
    return list(
        (
            get_last_by_key(data.daily_bars, "symbol", "trade_date")
            | get_latest_fetched_daily_bars(data)
        ).values()
    )


def backfill_load_report(data):
    loaded_keys = set(get_latest_fetched_daily_bars(data))
    stored_keys = set(get_last_by_key(data.daily_bars, "symbol", "trade_date"))
    symbol_groups = [
        (False, s, {key for key in loaded_keys if key[0] == s})
        for s in symbols(data.universe)
    ]
    return [
        {
            "is_total": is_total,
            "symbol": s,
            "days_loaded": len(keys),
            "new_days": len(keys - stored_keys),
        }
        for is_total, s, keys in [*symbol_groups, (True, "", loaded_keys)]
    ]


def latest_session_bars(data):
    latest_bars = get_last_by_key(
        (b for b in get_timestamped_bars(data, "1m") if not b["reason"]), "symbol", "ts"
    )
    return [
        select_fields(bar, "symbol", session_date=bar["trade_date"])
        | select_fields(bar, "ts", *OHLCV_COLUMNS)
        for bars in group_by(latest_bars.values(), "symbol").values()
        for bar in bars
        if bar["trade_date"] == max(other["trade_date"] for other in bars)
    ]


def duplicate_key_report(data):
    bars = [b | {"bar_start": b["ts"]} for b in get_timestamped_bars(data, "1m")]
    for bar in get_timestamped_bars(data, "1d"):
        bars.append(bar | {"bar_start": datetime.combine(bar["trade_date"], time())})
    key_columns = ("bar_interval", "symbol", "bar_start")
    return [
        select_fields(
            duplicates[0],
            *key_columns,
            row_count=len(duplicates),
            fetches=len({bar["fetched_at"] for bar in duplicates}),
            versions=len(
                {str(select_fields(bar["raw"], *OHLCV_COLUMNS)) for bar in duplicates}
            ),
            last_bar_id=duplicates[-1]["bar_id"],
        )
        for duplicates in group_by(bars, *key_columns).values()
        if len(duplicates) > 1
    ]


def history_restatements(data):
    priced_bars = (
        b
        for b in get_timestamped_bars(data, "1d")
        if 0 < (b["raw"]["close"] or 0) < math.inf
    )
    fetched_bars = get_last_by_key(priced_bars, "symbol", "trade_date")
    for symbol, bars in group_by(data.daily_bars, "symbol").items():
        ratios = {
            bar["trade_date"]: fetched_bars[symbol, bar["trade_date"]]["raw"]["close"]
            / float(bar["close"])
            for bar in bars
            if (bar["close"] or 0) > 0 and (symbol, bar["trade_date"]) in fetched_bars
        }
        restated_ratios = {
            d: r
            for d, r in ratios.items()
            if abs(round_half_up(min(r, 9), 8) - 1) * 1000 > 1
        }
        if restated_ratios:
            yield {
                "symbol": symbol,
                "compared_days": len(ratios),
                "restated_days": len(restated_ratios),
                "first_restated": min(restated_ratios),
                "last_restated": max(restated_ratios),
                "median_ratio": statistics.median(restated_ratios.values()),
            }


def get_non_null_values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def daily_returns(daily_bars):
    """Compute log returns by symbol and date, using only bars with a positive close."""
    priced_bars = order_by(
        (bar for bar in daily_bars if (bar["close"] or 0) > 0), "trade_date"
    )
    return {
        symbol: {
            curr["trade_date"]: math.log(curr["close"] / prev["close"])
            for prev, curr in zip(bars, bars[1:])
        }
        for symbol, bars in group_by(priced_bars, "symbol").items()
    }


def compute_sma_and_trend(bars):
    close_windows = [get_non_null_values(bars[-size:], "close") for size in (20, 50)]
    sma_20, sma_50 = (
        sum(window) / len(window) if window else None for window in close_windows
    )
    trend = "haussiere" if sma_20 is not None and sma_20 > sma_50 else "baissiere"
    return {
        "sma_20": round_half_up(sma_20, 4),
        "sma_50": round_half_up(sma_50, 4),
        "trend": trend,
    }


def measures(daily_bars):
    for bars in group_by(order_by(daily_bars, "trade_date"), "symbol").values():
        history = []
        for bar in bars:
            prev_close = history[-1]["close"] if history else None
            ratio = float(bar["close"] or 0) / float(prev_close) if prev_close else 0
            history.append(bar | {"change": math.log(ratio) if ratio > 0 else None})
            log_returns = get_non_null_values(history[-30:], "change")
            volumes = get_non_null_values(history[-20:], "volume")
            indicators = compute_sma_and_trend(history)
            yield select_fields(
                bar,
                "symbol",
                "trade_date",
                log_return=round_half_up(history[-1]["change"], 8),
                volatility_30=(
                    round_half_up(statistics.stdev(log_returns), 8)
                    if log_returns[1:]
                    else None
                ),
                **select_fields(indicators, "sma_20", "sma_50"),
                volume_ma_20=(
                    int(Fraction(sum(volumes), len(volumes))) if volumes else None
                ),
                trend=indicators["trend"],
            )


def measures_incremental_refresh(data):
    old_measures = get_last_by_key(measures(data.daily_bars), "symbol", "trade_date")
    new_measures = get_last_by_key(
        measures(daily_history_backfill(data)), "symbol", "trade_date"
    )
    return [
        select_fields(
            row,
            "symbol",
            "trade_date",
            change="updated" if key in old_measures else "inserted",
        )
        | row
        for key, row in new_measures.items()
        if row != old_measures.get(key)
    ]


def with_payload(row):
    return row | {"payload": select_fields(row, "symbol", "timestamp", *OHLCV_COLUMNS)}


def quote_publish(data):
    bars = (
        bar for bar in get_timestamped_bars(data, "1m") if bar["reason"] != "untracked"
    )
    for bar in get_last_by_key(
        order_by(bars, "ts", "bar_id"), "symbol", "fetched_at"
    ).values():
        raw_prices = select_fields(bar["raw"], *PRICE_COLUMNS)
        prices = {
            name: value if math.isfinite(value or 0) else None
            for name, value in raw_prices.items()
        }
        payload_fields = {
            "timestamp": bar["bar_time"],
            **prices,
            "volume": bar["volume"],
        }
        yield with_payload(select_fields(bar, "symbol", "fetched_at", **payload_fields))


def quote_table_replay(data):
    for quote in data.quotes:
        timestamp = quote["ts"].replace(microsecond=0, tzinfo=UTC).isoformat()
        prices = {
            name: None if quote[name] is None else float(quote[name])
            for name in PRICE_COLUMNS
        }
        payload_fields = {"timestamp": timestamp, **prices, "volume": quote["volume"]}
        yield with_payload(select_fields(quote, "symbol", "ts", **payload_fields))


def parse_payload_volume(sent):
    return to_int64(sent["volume"]) if type(sent.get("volume")) is int else None


def quote_stream_decode(data):
    for message in data.quote_messages:
        payload = parse_json_object(message["payload"]) or {}
        text_fields = {
            key: to_json_text(payload.get(key)) for key in ("symbol", "timestamp")
        }
        prices = {
            k: float(payload[k]) if type(payload.get(k)) in (int, float) else None
            for k in PRICE_COLUMNS
        }
        yield select_fields(
            message,
            *MESSAGE_ID_COLUMNS,
            **text_fields,
            **prices,
            volume=parse_payload_volume(payload),
        )


def validate_quotes(data):
    known_symbols = symbols(data.assets)
    for message in deduplicate_and_sort_messages(data.quote_messages):
        payload = parse_json_object(message["payload"]) or {}
        symbol = (
            payload["symbol"].upper()
            if isinstance(payload.get("symbol"), str)
            else None
        )
        quote = message | {name: price(payload.get(name)) for name in PRICE_COLUMNS}
        quote.update(
            symbol=symbol,
            ts=parse_utc_timestamp(payload.get("timestamp")),
            volume=parse_payload_volume(payload),
        )
        reject_conditions = dict(
            malformed=parse_json_object(message["payload"]) is None,
            unknown_symbol=symbol not in known_symbols,
            bad_timestamp=quote["ts"] is None,
            bad_number=any(
                payload.get(k) is not None and quote[k] is None for k in OHLCV_COLUMNS
            ),
        )
        quote["reason"] = get_reject_reason(**reject_conditions)
        quote["fault"] = get_reject_reason(
            **reject_conditions | {"unknown_symbol": False}
        )
        yield quote


def stream_topic_health(data):
    validated_quotes = get_last_by_key(validate_quotes(data), *MESSAGE_ID_COLUMNS)
    windows = defaultdict(list)
    for message in data.quote_messages:
        logged_at = message["logged_at"]
        start = logged_at.replace(
            minute=logged_at.minute // 15 * 15, second=0, microsecond=0
        )
        windows[message["topic"], start].append(
            validated_quotes[itemgetter(*MESSAGE_ID_COLUMNS)(message)]
        )
    for (topic, start), quotes in windows.items():
        errors = get_non_null_values(quotes, "fault")
        yield {
            "topic": topic,
            "window_start": start,
            "deliveries": len(quotes),
            **{
                name: errors.count(name)
                for name in ("malformed", "bad_timestamp", "bad_number")
            },
            "newest_ts": max(
                (quote["ts"] for quote in quotes if not quote["fault"]), default=None
            ),
        }


def get_accepted_quotes(data):
    return [quote for quote in validate_quotes(data) if not quote["reason"]]


def get_deduplicated_series(data):
    latest_quotes = get_last_by_key(get_accepted_quotes(data), "symbol", "ts").values()
    return group_by(order_by(latest_quotes, "ts"), "symbol")


def quote_rejects(data):
    return [
        select_fields(q, *MESSAGE_ID_COLUMNS, "reason", "payload")
        for q in validate_quotes(data)
        if q["reason"]
    ]


def quote_stream_upsert(data):
    table = get_last_by_key(data.quotes, "symbol", "ts")
    for quote in get_accepted_quotes(data):
        key = quote["symbol"], quote["ts"]
        first_ingested_at = (
            table[key]["ingested_at"] if key in table else quote["logged_at"]
        )
        table[key] = select_fields(
            quote, "symbol", "ts", *OHLCV_COLUMNS, ingested_at=first_ingested_at
        )
    return list(table.values())


def warehouse_rebuild(data):
    data = replace_tables(data, assets=[], daily_bars=[], quotes=[])
    data.assets = asset_dimension_load(data)
    measures_by_symbol = group_by(measures(daily_history_backfill(data)), "symbol")
    quotes_by_symbol = group_by(order_by(quote_stream_upsert(data), "ts"), "symbol")
    for asset in data.assets:
        daily_measures, quotes = (
            measures_by_symbol[asset["symbol"]],
            quotes_by_symbol[asset["symbol"]],
        )
        latest_measures, latest_quote = (
            rows[-1] if rows else {} for rows in (daily_measures, quotes)
        )
        yield select_fields(asset, "symbol", "name", "type") | {
            "daily_rows": len(daily_measures),
            "measure_rows": len(daily_measures),
            "quote_rows": len(quotes),
            "last_trade_date": latest_measures.get("trade_date"),
            "trend": latest_measures.get("trend"),
            "last_ts": latest_quote.get("ts"),
            "last_close": latest_quote.get("close"),
        }


def stream_market_overview(data):
    assets = get_last_by_key(data.assets, "symbol")
    return [
        select_fields(assets[symbol], "symbol", "name", "type")
        | select_fields(quotes[-1], "ts", "close", "logged_at")
        for symbol, quotes in get_deduplicated_series(data).items()
    ]


def stream_five_minute_bars(data):
    quotes = [
        q | {"bar_start": q["ts"].replace(minute=q["ts"].minute // 5 * 5, second=0)}
        for series in get_deduplicated_series(data).values()
        for q in series
    ]
    aggregators = (
        itemgetter(0),
        max,
        min,
        itemgetter(-1),
        lambda volumes: Decimal(sum(volumes)),
    )
    for bucket in group_by(quotes, "symbol", "bar_start").values():
        ohlcv = {
            k: (
                agg(get_non_null_values(bucket, k))
                if get_non_null_values(bucket, k)
                else None
            )
            for k, agg in zip(OHLCV_COLUMNS, aggregators)
        }
        yield select_fields(bucket[0], "symbol", "bar_start", **ohlcv, bars=len(bucket))


def stream_intraday_measures(data):
    return [
        {"symbol": symbol, "bars": len(rows)}
        | select_fields(rows[-1], "ts", "close")
        | compute_sma_and_trend(rows)
        for symbol, rows in get_deduplicated_series(data).items()
    ]


def stream_quote_sessions(data):
    for symbol, quotes in get_deduplicated_series(data).items():
        sessions = []
        for ts in get_non_null_values(quotes, "ts"):
            gap = (
                int((ts - sessions[-1]["last_ts"]).total_seconds())
                if sessions
                else None
            )
            if gap is None or gap > 300:
                sessions.append(
                    dict(
                        symbol=symbol, first_ts=ts, last_ts=ts, bars=0, gap_seconds=gap
                    )
                )
            sessions[-1].update(last_ts=ts, bars=sessions[-1]["bars"] + 1)
        yield from sessions


def stream_price_alerts(data):
    priced_bars = (bar for bar in data.daily_bars if (bar["close"] or 0) > 0)
    history = group_by(order_by(priced_bars, "trade_date"), "symbol")
    alerts = {}
    for quote in get_accepted_quotes(data):
        quote_date, close = quote["ts"].date(), quote["close"] or 0
        prior_closes = [
            bar["close"]
            for bar in history[quote["symbol"]]
            if bar["trade_date"] < quote_date
        ]
        if (
            prior_closes
            and close > 0
            and abs(close - prior_closes[-1]) * 20 >= prior_closes[-1]
        ):
            direction = "hausse" if close > prior_closes[-1] else "baisse"
            key = select_fields(
                quote, "symbol", quote_date=quote_date, direction=direction
            )
            details = select_fields(
                quote,
                "ts",
                "close",
                prev_close=prior_closes[-1],
                logged_at=quote["logged_at"],
            )
            alerts.setdefault(tuple(key.values()), key | details)
    return list(alerts.values())


def stream_quote_corrections(data):
    for symbol, quotes in group_by(get_accepted_quotes(data), "symbol").items():
        bar_versions = group_by(quotes, "ts").values()
        duplicate_flags = [
            select_fields(prev, *OHLCV_COLUMNS) == select_fields(curr, *OHLCV_COLUMNS)
            for versions in bar_versions
            for prev, curr in zip(versions, versions[1:])
        ]
        yield {
            "symbol": symbol,
            "messages": len(quotes),
            "bars": len(bar_versions),
            "repeats": duplicate_flags.count(True),
            "corrections": duplicate_flags.count(False),
            "late_bars": sum(
                versions[0]["logged_at"] - versions[0]["ts"] > timedelta(minutes=5)
                for versions in bar_versions
            ),
        }
