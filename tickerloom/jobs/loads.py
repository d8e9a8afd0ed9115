"""Load the asset dimension and daily price history, and keep the measures in sync."""

from collections import Counter

from pyspark.sql import DataFrame

from tickerloom.market.assets import get_changed_assets, validate_profiles
from tickerloom.market.bars import (
    DAILY,
    LOOKBACK_MONTHS,
    build_adjusted_history,
    earliest_fetched_dates,
    get_latest_daily_bars,
    filter_by_interval,
    screen_bars,
)
from tickerloom.market.measures import (
    DEFAULT_WINDOW_LENGTHS,
    WindowLengths,
    daily_measures,
    get_measure_changes,
)
from tickerloom.schemas import (
    ASSETS,
    DAILY_BARS,
    MEASURES,
    OHLCV,
    TIME,
    Dataset,
    string_columns,
)
from tickerloom.session import materialize
from tickerloom.sources.quarantine import (
    BAR_REJECTS,
    PROFILE_REJECTS,
    quarantine_and_load,
)
from tickerloom.sources.warehouse import Warehouse

VALID_BARS = Dataset(
    "valid_bars",
    {
        "bar_id": "bigint",
        **string_columns("symbol", "bar_interval"),
        "fetched_at": TIME,
        "ts": TIME,
        "trade_date": "date",
        **OHLCV,
    },
    key=("bar_id",),
)


def load_assets(
    warehouse: Warehouse, profiles: DataFrame, universe: DataFrame
) -> Counter:
    """Upsert the latest valid profile for each tracked symbol into the asset table.

    Returns counts of accepted and rejected profiles, and of ``assets`` with a valid profile.
    """
    assets_table = warehouse.table(ASSETS)
    counts = Counter(assets=0)

    def upsert_assets(valid_profiles: DataFrame) -> None:
        assets_table.upsert(get_changed_assets(valid_profiles, assets_table.read()))
        counts["assets"] = valid_profiles.select("symbol").distinct().count()

    counts.update(
        quarantine_and_load(
            validate_profiles(profiles, universe),
            warehouse.table(PROFILE_REJECTS),
            upsert_assets,
        )
    )
    assets_table.create()
    return counts


def backfill_history(
    warehouse: Warehouse,
    vendor_bars: DataFrame,
    universe: DataFrame,
    lookback_months: int = LOOKBACK_MONTHS,
    rescale: bool = False,
) -> Counter:
    """Upsert the fetched daily bars within the lookback period; stored bars are never deleted.

    With ``rescale``, the same write adjusts older bars to the price scale of the latest fetch.
    This cannot be done later, because the backfill overwrites the bars that show the old scale.
    """
    history_table = warehouse.table(DAILY_BARS)

    def upsert_bars(valid_bars: DataFrame) -> None:
        if rescale:
            history_table.upsert(
                build_adjusted_history(
                    valid_bars, history_table.read(), lookback_months
                )
            )
        else:
            history_table.upsert(get_latest_daily_bars(valid_bars, lookback_months))

    validated = screen_bars(
        filter_by_interval(vendor_bars, DAILY), universe, warehouse.read(ASSETS)
    )
    counts = quarantine_and_load(validated, warehouse.table(BAR_REJECTS), upsert_bars)
    history_table.create()
    return counts


def validate_bars(
    warehouse: Warehouse, vendor_bars: DataFrame, universe: DataFrame
) -> Counter:
    """Validate landed bars of any interval and age, storing valid ones and quarantining the rest."""
    validated = screen_bars(vendor_bars, universe, warehouse.read(ASSETS))
    return quarantine_and_load(
        validated, warehouse.table(BAR_REJECTS), warehouse.table(VALID_BARS).upsert
    )


def rebuild_measures(
    warehouse: Warehouse, window_lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> None:
    """Recompute all measures from the stored daily bars and overwrite the table."""
    warehouse.table(MEASURES).replace(
        daily_measures(warehouse.read(DAILY_BARS), window_lengths)
    )


def refresh_measures(
    warehouse: Warehouse,
    vendor_bars: DataFrame,
    window_lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
) -> DataFrame:
    """Upsert and return the measures changed by a backfill from ``vendor_bars``."""
    measures_table = warehouse.table(MEASURES)
    history = warehouse.read(DAILY_BARS)
    start_dates = earliest_fetched_dates(vendor_bars)
    changes = materialize(
        get_measure_changes(history, measures_table.read(), start_dates, window_lengths)
    )
    if not changes.isEmpty():
        measures_table.upsert(changes)
    return changes
