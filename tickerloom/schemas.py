"""Schemas and label values for the input datasets and core warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

PRICE = "decimal(14,4)"
RATE = "decimal(12,8)"
TIME = "timestamp_ntz"

# Topic names, and the article category for each news topic.
QUOTE_TOPIC = "topic_cours_bourse"
NEWS_CATEGORIES = {
    "topic_actualites_finance": "finance",
    "topic_evenements_mondiaux": "evenement",
}

# Label values, as stored and displayed.
EVENT_TYPES = ("politique", "economique", "technologique", "reglementaire")
UP, DOWN, NEUTRAL = IMPACTS = ("hausse", "baisse", "neutre")
BULLISH, BEARISH = "haussiere", "baissiere"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL field list for a Spark schema or struct."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def string_columns(*names: str) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True)
class Dataset:
    """The name, schema and storage layout of an input or a table.

    ``bookkeeping`` columns hold internal job metadata and are hidden from normal reads.
    ``day_of`` partitions the table by the date of that timestamp column. ``sorted_by`` sorts the
    files by that key column, so lookups can skip most of them. The columns of an ``overlay`` are
    stored in a separate table, so they can have their own writer.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    day_of: str | None = None
    sorted_by: str | None = None
    overlay: "Dataset | None" = None


PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = {**dict.fromkeys(PRICE_COLUMNS, PRICE), "volume": "bigint"}
MEASURE_COLUMNS = {
    "log_return": RATE,
    "volatility_30": RATE,
    "sma_20": PRICE,
    "sma_50": PRICE,
    "volume_ma_20": "bigint",
    "trend": "string",
}
ASSET_ATTRIBUTES = (
    "name",
    "type",
    "sector",
    "industry",
    "country",
    "currency",
    "exchange",
)
ARTICLE_TEXT_COLUMNS = ("source", "title", "summary", "published")
METADATA = {
    **string_columns("type_evenement", "impact_attendu"),
    "actifs_concernes": "array<string>",
    **string_columns("localisation", "resume"),
}
MESSAGE_ID = {"topic": "string", "partition_id": "bigint", "msg_offset": "bigint"}
ARRIVAL = f"struct<{to_ddl({'logged_at': TIME, **MESSAGE_ID})}>"

UNIVERSE = Dataset(
    "universe",
    {
        **string_columns("symbol", "asset_group"),
        "aliases": "array<string>",
        "rename_to": "string",
    },
)
FEED_ROUTES = Dataset(
    "feed_routes", string_columns("feed_url", "topic"), key=("feed_url",)
)
ASSET_PROFILES = Dataset(
    "asset_profiles",
    {"profile_id": "bigint", "symbol": "string", "fetched_at": TIME, "info": "string"},
    key=("profile_id",),
)
VENDOR_BARS = Dataset(
    "vendor_bars",
    {
        "bar_id": "bigint",
        **string_columns("symbol", "bar_interval"),
        "fetched_at": TIME,
        "bar_time": "string",
        **dict.fromkeys(OHLCV, "double"),
    },
    key=("bar_id",),
)
FEED_FETCHES = Dataset(
    "feed_fetches",
    {"fetch_id": "bigint", "feed_url": "string", "fetched_at": TIME, "body": "string"},
    key=("fetch_id",),
)
MODEL_REPLIES = Dataset(
    "model_replies",
    {"reply_id": "bigint", "link": "string", "replied_at": TIME, "reply": "string"},
    key=("reply_id",),
)
# Messages may be redelivered, in which case rows with the same key are exact duplicates.
QUOTE_MESSAGES = Dataset(
    "quote_messages",
    {**MESSAGE_ID, "logged_at": TIME, **string_columns("msg_key", "payload")},
    key=tuple(MESSAGE_ID),
)
NEWS_MESSAGES = Dataset("news_messages", QUOTE_MESSAGES.columns, QUOTE_MESSAGES.key)

ASSETS = Dataset(
    "assets",
    {**string_columns("symbol", *ASSET_ATTRIBUTES), "updated_at": TIME},
    key=("symbol",),
)
QUOTES = Dataset(
    "quotes",
    {"symbol": "string", "ts": TIME, **OHLCV, "ingested_at": TIME},
    key=("symbol", "ts"),
    bookkeeping={"arrival": ARRIVAL, "streamed": "boolean"},
    day_of="ts",
)
DAILY_BARS = Dataset(
    "daily_bars",
    {"symbol": "string", "trade_date": "date", **OHLCV},
    key=("symbol", "trade_date"),
)
MEASURES = Dataset(
    "measures",
    {"symbol": "string", "trade_date": "date", **MEASURE_COLUMNS},
    key=DAILY_BARS.key,
)
NEWS_ENRICHMENT = Dataset(
    "news_enrichment",
    {
        "link": "string",
        "metadata": f"struct<{to_ddl(METADATA)}>",
        "symboles_associes": "array<string>",
        "enriched_at": TIME,
        "attempts": "int",
    },
    key=("link",),
    bookkeeping={"metadata_json": "string"},
    sorted_by="link",
)
NEWS = Dataset(
    "news",
    {**string_columns("link", *ARTICLE_TEXT_COLUMNS, "categorie"), "ingested_at": TIME}
    | NEWS_ENRICHMENT.columns,
    key=("link",),
    bookkeeping={
        **NEWS_ENRICHMENT.bookkeeping,
        "arrival": ARRIVAL,
        **{f"{name}_arrival": ARRIVAL for name in ARTICLE_TEXT_COLUMNS},
    },
    sorted_by="link",
    overlay=NEWS_ENRICHMENT,
)
