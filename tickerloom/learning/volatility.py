"""Forecast volatility from multiple lookback windows, based on the HAR model (Corsi, 2009)."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    row_number,
    stddev_samp,
    transform,
    when,
)

from tickerloom.market.measures import daily_returns
from tickerloom.session import materialize

HORIZON_DAYS = 28
BASELINE_RETURNS = 30
MIN_HORIZON_RETURNS = 10

# Each offset holds out that many of a symbol's latest returns up to the cutoff. The target is the
# volatility of the first four weeks of the holdout; the features require some earlier history.
_SPLIT_OFFSETS = (10, 20, 30, 40, 50, 60)
_TARGET_RETURNS = 20
_MIN_TRAINING_RETURNS = 15
# Flat series are uninformative, but a tiny weight lets the model fit when every series is flat.
_FLAT_WEIGHT = 1e-6
# Avoids log(0) for flat series.
_EPSILON = 1e-4


def build_features_as_of(returns: DataFrame, as_of: date) -> DataFrame:
    """Compute ``features`` up to ``as_of`` and ``actual`` after it, per symbol with enough data."""
    is_observed = col("trade_date") <= as_of
    ranked = returns.withColumn(
        "age", count_if(is_observed).over(_latest_first_window())
    )
    features_df = _aggregate_features(ranked, "symbol").filter(
        col("earlier_returns") >= BASELINE_RETURNS
    )
    return features_df.withColumn("as_of", lit(as_of))


def build_training_examples(returns: DataFrame, cutoff: date) -> DataFrame:
    """Build examples by splitting each symbol's returns up to ``cutoff`` at several offsets.

    Offsets count returns rather than days, so every symbol that gets a forecast yields an example.
    """
    holdout_size = col("hidden")
    ranked = (
        returns.filter(col("trade_date") <= cutoff)
        .withColumn("place", row_number().over(_latest_first_window()))
        .withColumn("hidden", explode(lit(list(_SPLIT_OFFSETS))))
        .withColumn("age", col("place") - holdout_size)
        .filter(col("age") > -_TARGET_RETURNS)
    )
    features_df = _aggregate_features(ranked, "symbol", "hidden")
    return features_df.filter(col("earlier_returns") >= _MIN_TRAINING_RETURNS)


def fit_forecaster(train_df: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression across all symbols using the single-pass normal equation solver."""
    has_volatility = (col("baseline") > 0) & (col("actual") > 0)
    weight = when(has_volatility, col("later_returns")).otherwise(_FLAT_WEIGHT)
    labelled = train_df.withColumns(
        {"label": _log_ratio_to_baseline(col("actual")), "weight": weight}
    )
    return LinearRegression(regParam=0.01, solver="normal", weightCol="weight").fit(
        labelled
    )


def with_forecast(features_df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``forecast``: the baseline, scaled by the factor that the model predicts."""
    forecast = (col("baseline") + _EPSILON) * exp("prediction") - _EPSILON
    return model.transform(features_df).withColumn(
        "forecast", greatest(forecast, lit(0.0))
    )


def backtest(
    daily_bars: DataFrame, path: str
) -> tuple[DataFrame, dict[str, float | None]]:
    """Forecast the last four weeks from earlier data and save the model to ``path``.

    Returns the forecasts and the mean absolute errors of the forecast and the baseline. Training
    is skipped only if no symbol has enough returns for a forecast.
    """
    cutoff = _get_latest_trade_date(daily_bars) - timedelta(days=HORIZON_DAYS)
    returns = _get_valid_returns(daily_bars)
    test_df = materialize(
        build_features_as_of(returns, cutoff).filter(
            col("later_returns") >= MIN_HORIZON_RETURNS
        )
    )
    if test_df.isEmpty():
        forecasts = test_df.withColumn("forecast", lit(None).cast("double"))
    else:
        model = fit_forecaster(materialize(build_training_examples(returns, cutoff)))
        model.save(path)
        forecasts = with_forecast(test_df, model)
    prediction_cols = ("forecast", "baseline")
    mae_cols = (
        avg(F.abs(col(name) - col("actual"))).alias(name) for name in prediction_cols
    )
    forecasts = forecasts.select("symbol", "baseline", "actual", "forecast")
    return forecasts, forecasts.agg(*mae_cols).first().asDict()


def forecast_with_saved(daily_bars: DataFrame, path: str) -> DataFrame:
    """Forecast the four weeks after the latest bar using the model saved at ``path``."""
    features_df = build_features_as_of(
        _get_valid_returns(daily_bars), _get_latest_trade_date(daily_bars)
    )
    forecasts = with_forecast(features_df, LinearRegressionModel.load(path))
    return forecasts.select("symbol", "as_of", "baseline", "forecast")


def _get_valid_returns(daily_bars: DataFrame) -> DataFrame:
    return daily_returns(daily_bars).filter(isnotnull("log_return"))


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy(desc("trade_date"))


def _aggregate_features(returns: DataFrame, *keys: str) -> DataFrame:
    """Aggregate returns by ``keys``; a positive ``age`` marks an observed return, 1 the latest.

    Features are log ratios of volatility and mean absolute return (less sensitive to jumps) over
    several lookback windows to ``baseline``, the volatility of the last 30 returns. Ratios let
    one model handle both low- and high-volatility symbols.
    """
    log_return = col("log_return")
    is_observed = col("age") > 0

    def trailing_returns(lookback: int) -> Column:
        return when(col("age").between(1, lookback), log_return)

    lookback_stats = [
        *(stddev_samp(trailing_returns(lookback)) for lookback in (10, 60, 250)),
        *(
            avg(F.abs(trailing_returns(lookback)))
            for lookback in (5, BASELINE_RETURNS, 250)
        ),
    ]
    stats_df = returns.groupBy(*keys).agg(
        count_if(is_observed).alias("earlier_returns"),
        count_if(~is_observed).alias("later_returns"),
        stddev_samp(trailing_returns(BASELINE_RETURNS)).alias("baseline"),
        stddev_samp(when(~is_observed, log_return)).alias("actual"),
        array(*lookback_stats).alias("spans"),
    )
    features = array_to_vector(transform("spans", _log_ratio_to_baseline))
    return stats_df.withColumn("features", features)


def _get_latest_trade_date(daily_bars: DataFrame) -> date:
    return daily_bars.agg(F.max("trade_date")).first()[0] or date.today()


def _log_ratio_to_baseline(volatility: Column) -> Column:
    return log((volatility + _EPSILON) / (col("baseline") + _EPSILON))
