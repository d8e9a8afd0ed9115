"""Subcommands for article enrichment and for ML model training and scoring."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.cli.base import Run, command, option
from tickerloom.jobs import enrichment
from tickerloom.jobs.rebuild import rebuild_news_store
from tickerloom.learning.labels import EVENT_TYPE, IMPACT, label_with_saved
from tickerloom.learning.risk_groups import group_with_saved
from tickerloom.learning.themes import assign_saved_themes
from tickerloom.learning.volatility import forecast_with_saved
from tickerloom.news import models
from tickerloom.news.linking import build_asset_keywords
from tickerloom.plans import learning


class ModelSpec(NamedTuple):
    """A model's training plan, input dataset and scoring function."""

    train: Callable[[SparkSession, str, str], DataFrame]
    dataset: schemas.Dataset
    score: Callable[[DataFrame, str], DataFrame]


MODEL_SPECS = {
    "event-type": ModelSpec(
        learning.event_type_classifier,
        schemas.NEWS,
        partial(label_with_saved, target=EVENT_TYPE),
    ),
    "impact": ModelSpec(
        learning.impact_classifier,
        schemas.NEWS,
        partial(label_with_saved, target=IMPACT),
    ),
    "themes": ModelSpec(
        learning.news_theme_discovery, schemas.NEWS, assign_saved_themes
    ),
    "risk-groups": ModelSpec(
        learning.asset_risk_clusters, schemas.DAILY_BARS, group_with_saved
    ),
    "volatility": ModelSpec(
        learning.volatility_forecast, schemas.DAILY_BARS, forecast_with_saved
    ),
}
TRAINED_MODEL_OPTIONS = [
    option("kind", choices=MODEL_SPECS),
    option("model_dir", help="the model's folder"),
]
MODEL_OPTION = option(
    "--model", required=True, help="'recorded', or a chat model's location"
)
LIMIT_OPTION = option("--limit", type=int, help="most articles in this run")
BATCH_SIZE_OPTION = option(
    "--per-slice",
    type=int,
    default=enrichment.ARTICLES_PER_BATCH,
    help="articles between saves",
)


@command(MODEL_OPTION, LIMIT_OPTION, BATCH_SIZE_OPTION)
def ask_model(run: Run) -> object:
    """Fetch and store a raw model reply for each pending article, for later enrichment."""
    options = run.options
    return enrichment.fetch_model_replies(
        run.warehouse, _load_model(run), options.limit, options.per_slice
    )


@command(
    MODEL_OPTION,
    LIMIT_OPTION,
    BATCH_SIZE_OPTION,
    option("--max-attempts", type=int, help="give up after so many"),
)
def enrich(run: Run) -> object:
    """Enrich pending articles with a model and store the results."""
    limits = run.options.limit, run.options.max_attempts, run.options.per_slice
    outcomes = enrichment.enrich_news(
        run.warehouse, _load_model(run), _load_keywords(run), *limits
    )
    return outcomes.groupBy("enriched").count()


@command()
def retry_enrichment(run: Run) -> object:
    """Retry enrichment of pending articles with newly landed replies, and report each round."""
    replies = run.landing.read(schemas.MODEL_REPLIES)
    return enrichment.retry_enrichment(run.warehouse, replies, _load_keywords(run))


@command(MODEL_OPTION)
def rebuild_news(run: Run) -> object:
    """Rebuild and enrich the article store from the landed feed fetches."""
    return rebuild_news_store(
        run.landing, run.warehouse, _load_model(run), _load_keywords(run)
    )


@command()
def relink(run: Run) -> object:
    """Relink enriched articles to symbols using the current keywords."""
    return enrichment.relink_news(run.warehouse, _load_keywords(run))


@command(*TRAINED_MODEL_OPTIONS)
def train(run: Run) -> object:
    """Train a model on the stored tables and save it in a new folder."""
    spec = MODEL_SPECS[run.options.kind]
    return spec.train(run.warehouse.spark, run.warehouse.root, run.options.model_dir)


@command(*TRAINED_MODEL_OPTIONS)
def score(run: Run) -> object:
    """Score the current warehouse data with a saved model."""
    spec = MODEL_SPECS[run.options.kind]
    return spec.score(run.warehouse.read(spec.dataset), run.options.model_dir)


def _load_model(run: Run) -> models.Model:
    if run.options.model == "recorded":
        return models.recorded_model(*run.inputs(schemas.MODEL_REPLIES))
    return models.generative_model(partial(models.load_chat_model, run.options.model))


def _load_keywords(run: Run) -> DataFrame:
    return build_asset_keywords(
        run.warehouse.read(schemas.ASSETS), *run.inputs(schemas.UNIVERSE)
    )
