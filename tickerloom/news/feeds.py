"""Parse fetched RSS and Atom documents, build entry messages and compute feed statistics."""

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tickerloom.functions.json import to_json_object
from tickerloom.operators.batches import small_batches
from tickerloom.schemas import to_ddl, string_columns

ENTRIES_PER_FETCH = 10
PAYLOAD_KEYS = ("source", "title", "summary", "link", "published")

_ENTRY_FIELDS = PAYLOAD_KEYS[1:]
_PARSED_COLUMNS = {
    **string_columns("fault", "feed_title"),
    "entries": f"array<struct<{to_ddl(string_columns(*_ENTRY_FIELDS))}>>",
}


class _NamespaceStrippingBuilder(ElementTree.TreeBuilder):
    """Tree builder that strips the in-scope default namespace from each tag."""

    def __init__(self):
        super().__init__()
        self._defaults = [""]

    def start_ns(self, prefix: str, uri: str) -> None:
        if not prefix:
            self._defaults.append(f"{{{uri}}}")

    def end_ns(self, prefix: str) -> None:
        if not prefix:
            self._defaults.pop()

    def start(self, tag: str, attributes: dict[str, str]) -> ElementTree.Element:
        return super().start(tag.removeprefix(self._defaults[-1]), attributes)


def _element_text(element: ElementTree.Element | None) -> str:
    return "" if element is None else "".join(element.itertext()).strip()


def _parse_rss_entry(item: ElementTree.Element, prefix: str) -> tuple[str, ...]:
    tags = ("title", "description", "link", "pubDate")
    return tuple(_element_text(item.find(prefix + tag)) for tag in tags)


def _parse_atom_entry(entry: ElementTree.Element, prefix: str) -> tuple[str, ...]:
    title, summary, published = (
        _element_text(entry.find(prefix + tag))
        for tag in ("title", "summary", "published")
    )
    links = entry.findall(prefix + "link")
    article_urls = (
        link.get("href", "") for link in links if link.get("rel") in (None, "alternate")
    )
    return title, summary, next(article_urls, "").strip(), published


def _parse_feed(
    body: str | None,
) -> tuple[str | None, str | None, list[tuple[str, ...]]]:
    """Parse a feed into (error, title, entries), ignoring prefixed elements of other namespaces."""
    try:
        root = ElementTree.fromstring(
            body or "", ElementTree.XMLParser(target=_NamespaceStrippingBuilder())
        )
    except ElementTree.ParseError:
        return "malformed", None, []
    namespace, brace, local_name = root.tag.rpartition("}")
    prefix = namespace + brace
    if local_name == "rss":
        title = root.find(f"{prefix}channel/{prefix}title")
        items = root.findall(f"{prefix}channel/{prefix}item")
        entries = [_parse_rss_entry(item, prefix) for item in items]
    elif local_name == "feed":
        title = root.find(prefix + "title")
        entries = [
            _parse_atom_entry(entry, prefix) for entry in root.findall(prefix + "entry")
        ]
    else:
        return "not_a_feed", None, []
    return None, None if title is None else _element_text(title), entries


def _parse_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry_type = pa.struct([(name, pa.string()) for name in _ENTRY_FIELDS])
    feed_type = pa.struct(
        zip(_PARSED_COLUMNS, (pa.string(), pa.string(), pa.list_(entry_type)))
    )
    for batch in small_batches(batches, "body"):
        parsed = pa.array(
            [_parse_feed(body) for body in batch["body"].to_pylist()], feed_type
        )
        passthrough = batch.drop_columns("body")
        names = [*passthrough.column_names, *_PARSED_COLUMNS]
        yield pa.record_batch([*passthrough.columns, *parsed.flatten()], names=names)


def validate_fetches(fetches: DataFrame, routes: DataFrame) -> DataFrame:
    """Parse and route fetches, adding ``topic``, ``source``, ``entries`` and any reject ``reason``.

    ``fault`` holds only document errors, not routing errors. Spark's XML functions either tolerate
    malformed documents or fail on them, so a strict parser runs on the executors instead.
    """
    schema = f"fetch_id bigint, feed_url string, fetched_at timestamp_ntz, {to_ddl(_PARSED_COLUMNS)}"
    return (
        fetches.select("fetch_id", "feed_url", "fetched_at", "body")
        .mapInArrow(_parse_bodies, schema)
        .join(routes, "feed_url", "left")
        .withColumns(
            {
                "source": coalesce("feed_title", "feed_url"),
                "reason": coalesce("fault", when(isnull("topic"), "unrouted")),
            }
        )
        .drop("feed_title")
    )


def build_entry_messages(
    valid_fetches: DataFrame, max_entries: int = ENTRIES_PER_FETCH
) -> DataFrame:
    """Build a ``payload`` for each of a fetch's first ``max_entries`` entries, in document order."""
    first_entries = posexplode(F.slice("entries", 1, max_entries)).alias(
        "index", "entry"
    )
    fetch_cols = ["fetch_id", "fetched_at"]
    return (
        valid_fetches.select(*fetch_cols, "topic", "source", first_entries)
        .select(
            *fetch_cols,
            (col("index") + 1).alias("entry_no"),
            "topic",
            "source",
            "entry.*",
        )
        .withColumn("payload", to_json_object(*PAYLOAD_KEYS))
    )


def counts_per_feed(
    parsed_fetches: DataFrame, routes: DataFrame, max_entries: int = ENTRIES_PER_FETCH
) -> DataFrame:
    """Count fetches, failures, entries found and entries sent per routed feed, even if unfetched."""
    counts = {
        "fetches": count("*"),
        "failed_fetches": count("fault"),
        "entries": F.sum(size("entries")),
        "sent": F.sum(least(size("entries"), lit(max_entries))),
    }
    totals = parsed_fetches.groupBy("feed_url").agg(
        *(value.alias(name) for name, value in counts.items()),
        F.max(when(isnull("fault"), col("fetched_at"))).alias("last_good_at"),
    )
    return routes.join(totals, "feed_url", "left").fillna(0, list(counts))


def build_link_archive(
    parsed_fetches: DataFrame, max_entries: int = ENTRIES_PER_FETCH
) -> DataFrame:
    """Return one row per fetched link, with its latest title and whether it was ever sent."""
    entry = posexplode("entries").alias("index", "entry")
    latest_entry = F.max(struct("fetched_at", "fetch_id", "index", "entry.title"))
    return (
        parsed_fetches.select("fetch_id", "feed_url", "fetched_at", "topic", entry)
        .filter(col("entry.link") != "")
        .groupBy(col("entry.link").alias("link"))
        .agg(
            latest_entry["title"].alias("title"),
            count("*").alias("sightings"),
            count_distinct("feed_url").alias("feeds"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            bool_or(isnotnull("topic") & (col("index") < max_entries)).alias(
                "ever_sent"
            ),
        )
    )
