"""Parse free-text language model replies into article metadata."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    from_json,
    isnull,
    lag,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    struct,
    when,
)

from tickerloom.functions.json import as_string, has_value, is_list, with_json_object
from tickerloom.schemas import DOWN, METADATA, NEUTRAL, UP

# Maps the English impact labels that models sometimes return to their canonical values.
IMPACT_SYNONYMS = {"up": UP, "down": DOWN, "neutral": NEUTRAL}

# Matches from the first opening brace to the last closing one, unless they enclose only whitespace.
_OBJECT_SPAN = r"(?s)\A[^{]*+(\{(?!\s*\}).*\})"

# Long retry ranges are split into chunks of this size so several tasks generate the report rows.
_TRIES_PER_ROW = 4096


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the parsed ``metadata`` and raw ``metadata_json``; both are null for unusable replies.

    A reply is usable if the span between its outermost braces is one strict, non-empty JSON
    object. Labels are normalised but not validated against the allowed values.
    """
    df = replies.withColumn("span", regexp_extract("reply", _OBJECT_SPAN, 1))
    df = with_json_object(df, "object", col("span"), METADATA, allow_nan=False)
    payload = col("object")
    # Non-string values use their JSON text; only parsing them as strings preserves key order.
    raw_fields = from_json("span", "impact_attendu string, actifs_concernes string")

    label = lower(
        coalesce(as_string(payload.impact_attendu), raw_fields.impact_attendu)
    )
    impact = when(has_value(payload.impact_attendu), label).when(
        payload.impact_attendu.isNotNull(), "none"
    )
    synonym_cases = (
        when(col("impact") == synonym, canonical)
        for synonym, canonical in IMPACT_SYNONYMS.items()
    )

    single_asset = as_string(payload.actifs_concernes)
    asset_list = from_json(raw_fields.actifs_concernes, METADATA["actifs_concernes"])
    assets = when(is_list(payload.actifs_concernes), asset_list).otherwise(
        array(nullif(single_asset, lit("")))
    )
    fields = {
        **{name: as_string(payload[name]) for name in METADATA},
        "impact_attendu": coalesce(*synonym_cases, "impact", lit("")),
        "actifs_concernes": array_compact(assets),
    }
    metadata = struct(*(value.alias(name) for name, value in fields.items()))
    return df.withColumn("impact", impact).select(
        *replies.columns,
        payload.isNotNull().alias("usable"),
        when(payload.isNotNull(), metadata).alias("metadata"),
        when(payload.isNotNull(), col("span")).alias("metadata_json"),
    )


def count_attempts_until_success(parsed: DataFrame) -> DataFrame:
    """Count each link's ``tries`` in ``reply_id`` order until one succeeds or none remain.

    Counting replies up to the first usable one avoids sorting each link's replies.
    """
    first_successes = (
        parsed.filter("usable")
        .groupBy("link")
        .agg(F.min("reply_id").alias("success_id"))
    )
    return (
        parsed.join(first_successes, "link", "left")
        .filter(isnull("success_id") | (col("reply_id") <= col("success_id")))
        .groupBy("link")
        .agg(
            bool_or("usable").alias("enriched"),
            count("*").alias("tries"),
            F.max("reply_id").alias("last_reply_id"),
        )
    )


def build_retry_report(outcomes: DataFrame, initial_backlog: int) -> DataFrame:
    """Count the articles tried, enriched, failed and still pending in each retry round.

    Articles are first aggregated by attempt count. There are at most sqrt(2 * replies) distinct
    counts, so the running totals fit in a single partition.
    """
    asc_window = Window.orderBy("tries")
    desc_window = Window.orderBy(desc("tries"))
    round_ranges = (
        outcomes.groupBy("tries")
        .agg(count("*").alias("articles"), count_if("enriched").alias("successes"))
        .withColumns(
            {
                "since": lag("tries", 1, 0).over(asc_window) + 1,
                "tried": F.sum("articles").over(desc_window),
                "done_before": F.sum("successes").over(asc_window) - col("successes"),
            }
        )
    )
    chunk_starts = sequence("since", "tries", lit(_TRIES_PER_ROW))
    chunk_end = least("tries", col("since") + _TRIES_PER_ROW - 1)
    enriched = when(col("round_no") == col("tries"), col("successes")).otherwise(0)
    return (
        round_ranges.withColumn("since", explode(chunk_starts))
        .repartition("since")
        .withColumn("round_no", explode(sequence("since", chunk_end)))
        .select(
            col("round_no").cast("int"),
            "tried",
            enriched.alias("enriched"),
            (col("tried") - enriched).alias("failed"),
            (initial_backlog - col("done_before") - enriched).alias("still_pending"),
        )
    )
