"""Provider profile validation and change detection for the asset dimension."""

from typing import NamedTuple

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    struct,
    upper,
    when,
)

from tickerloom.functions.json import as_string, has_value, with_json_object
from tickerloom.operators.keyed import latest_per_key, with_membership_flag
from tickerloom.operators.screening import with_reject_reason
from tickerloom.operators.series import apply_rolling_window
from tickerloom.schemas import ASSET_ATTRIBUTES


class ProfileField(NamedTuple):
    """The source key, maximum length and default value of an asset attribute."""

    key: str
    max_length: int
    default: str | None


# Maps each asset attribute to its provider key, maximum length in characters and default value.
PROFILE_FIELDS = {
    "name": ProfileField("shortName", 128, ""),
    "type": ProfileField("quoteType", 20, ""),
    "sector": ProfileField("sector", 64, None),
    "industry": ProfileField("industry", 128, None),
    "country": ProfileField("country", 64, None),
    "currency": ProfileField("currency", 8, ""),
    "exchange": ProfileField("exchange", 32, ""),
}
MAX_SYMBOL_LENGTH = 16

_FETCH_ORDER = ["fetched_at", "profile_id"]


def tracked_symbols(universe: DataFrame) -> DataFrame:
    """Return the distinct symbols across all groups in the universe."""
    return universe.select("symbol").distinct()


def validate_profiles(profiles: DataFrame, universe: DataFrame) -> DataFrame:
    """Parse profiles into asset attributes, adding the reject ``reason`` and ``field``, if any.

    ``symbol`` is upper-cased; ``raw_symbol`` preserves the requested value.
    """
    keys = [field.key for field in PROFILE_FIELDS.values()]
    df = with_json_object(profiles, "object", col("info"), keys)
    attributes = {}
    type_errors = []
    length_errors = []
    for name, field in PROFILE_FIELDS.items():
        value = col("object")[field.key]
        attributes[name] = when(has_value(value), as_string(value)).otherwise(
            field.default
        )
        type_errors.append(when(has_value(value) & isnull(name), field.key))
        length_errors.append(when(length(name) > field.max_length, field.key))
    df = df.withColumns(
        {"raw_symbol": col("symbol"), "symbol": upper("symbol"), **attributes}
    ).withColumns(
        {"mistyped": coalesce(*type_errors), "overlong": coalesce(*length_errors)}
    )
    df = with_reject_reason(
        with_membership_flag(df, "tracked", tracked_symbols(universe)),
        long_symbol=length("symbol") > MAX_SYMBOL_LENGTH,
        untracked=~col("tracked"),
        malformed=isnull("object"),
        wrong_type=isnotnull("mistyped"),
        too_long=isnotnull("overlong"),
    )
    is_field_error = col("reason").isin("wrong_type", "too_long")
    invalid_field = when(is_field_error, coalesce("mistyped", "overlong")).alias(
        "field"
    )
    return df.select(
        *_FETCH_ORDER,
        "symbol",
        "raw_symbol",
        *ASSET_ATTRIBUTES,
        "reason",
        invalid_field
    )


def get_changed_assets(valid_profiles: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the new or changed asset rows to upsert, based on each symbol's latest profile."""
    latest_profiles = latest_per_key(valid_profiles, ["symbol"], _FETCH_ORDER)
    return (
        latest_profiles.join(_stored_attributes(assets), "symbol", "left")
        .filter(~struct(*ASSET_ATTRIBUTES).eqNullSafe(col("stored")))
        .select("symbol", *ASSET_ATTRIBUTES, col("fetched_at").alias("updated_at"))
    )


def get_attribute_changes(valid_profiles: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per attribute changed since the previous profile, or else the stored asset."""

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", lag(struct(*ASSET_ATTRIBUTES)).over(window))

    old_attributes = coalesce("previous", "stored")
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            old_attributes[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in ASSET_ATTRIBUTES
    ]
    return (
        apply_rolling_window(valid_profiles, ["symbol"], _FETCH_ORDER, 1, with_previous)
        .join(_stored_attributes(assets), "symbol", "left")
        .select(
            "profile_id",
            "symbol",
            inline(array(*comparisons)),
            col("fetched_at").alias("changed_at"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def _stored_attributes(assets: DataFrame) -> DataFrame:
    return assets.select("symbol", struct(*ASSET_ATTRIBUTES).alias("stored"))
