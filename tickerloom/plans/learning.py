"""Plans that train models on the stored tables.

Each model is saved to ``model_dir``, a new directory. If omitted, the model is saved under the
shared directory and its path is logged. Nothing is saved if there is no training data.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickerloom.learning import labels
from tickerloom.learning.risk_groups import cluster_by_risk
from tickerloom.learning.themes import discover_themes
from tickerloom.learning.volatility import backtest
from tickerloom.schemas import DAILY_BARS, NEWS
from tickerloom.session import new_scratch_dir
from tickerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def event_type_classifier(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Predict each article's event type with a text classifier trained on older enriched articles.

    This is a low-cost alternative to the language model. The newest 20% of labelled articles are
    held out as a test set, and the test accuracy is logged.
    """
    return _classify(spark, data_dir, labels.EVENT_TYPE, model_dir)


def impact_classifier(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Predict each article's price impact with a classifier trained on older enriched articles.

    Training and evaluation are the same as for ``event_type_classifier``.
    """
    return _classify(spark, data_dir, labels.IMPACT, model_dir)


def asset_risk_clusters(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Compute each symbol's volatility and liquidity and assign it to one of four clusters.

    A symbol needs at least 20 returns. Clusters are numbered by ascending volatility.
    """
    daily_bars = Warehouse(spark, data_dir).read(DAILY_BARS)
    return cluster_by_risk(
        daily_bars, model_dir or _new_model_dir(spark, "risk-groups")
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Return each symbol's forecast and realized volatility for the last four weeks.

    Those weeks are held out from training. ``baseline`` is the rolling volatility used as a
    benchmark, and both model and baseline errors are logged.
    """
    daily_bars = Warehouse(spark, data_dir).read(DAILY_BARS)
    forecasts, errors = backtest(
        daily_bars, model_dir or _new_model_dir(spark, "volatility")
    )
    logger.info("Mean absolute errors: %s", errors)
    return forecasts


def news_theme_discovery(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Discover recurring news themes and return each article's theme with its top terms.

    Training is unsupervised, so themes can be more granular than the four event types.
    """
    news = Warehouse(spark, data_dir).read_spread(NEWS)
    return discover_themes(news, model_dir or _new_model_dir(spark, "themes"))


def _classify(
    spark: SparkSession, data_dir: str, target: labels.Target, model_dir: str
) -> DataFrame:
    news = Warehouse(spark, data_dir).read_spread(NEWS)
    path = model_dir or _new_model_dir(spark, target.field)
    predictions, accuracy = labels.train_and_label(news, target, path)
    logger.info("Test accuracy for %s: %s", target.field, accuracy)
    return predictions


def _new_model_dir(spark: SparkSession, name: str) -> str:
    path = new_scratch_dir(spark, f"model-{name}")
    logger.info("Model folder: %s", path)
    return path
