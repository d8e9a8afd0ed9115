"""Language identification by sparse multinomial logistic regression.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. The model is
trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most weights at
exactly zero. In each epoch, tasks train on shards of the sample from the same initial state, and
Spark averages their updates. Temperature scaling, fitted on held-out texts, then converts the
logits into calibrated probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from tickerloom.llm.columns import with_struct_fields, hash_to_uniform, valid_utf8_text
from tickerloom.llm.grams import to_code_points, count_hash_buckets, hash_ngrams
from tickerloom.llm.staging import working_tables
from tickerloom.llm.tasks import map_rows, run_bounds

UNDETERMINED = "und"

# More labels than there are written languages means the column does not contain language labels.
MAX_LANGUAGES = 4096

_TEMPERATURES = np.geomspace(0.02, 50, 400)


@dataclass(frozen=True)
class TrainingConfig:
    """Feature extraction, sampling and optimiser settings.

    Document frequencies cover all labelled texts. The sample is capped at roughly
    ``rows_per_language`` per language, with ``calibration_share`` held out to fit the temperature.
    """

    order: int = 3
    bits: int = 18
    rows_per_language: int = 2500
    calibration_share: float = 0.1
    shards: int = 8
    epochs: int = 3
    learning_rate: float = 0.5
    smoothing: float = 0.02
    l1: float = 0.005
    l2: float = 0.001

    def term_counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-gram feature indices of a text and their counts."""
        buckets = hash_ngrams(
            to_code_points(f" {text.lower()} "), self.order, self.bits
        )
        buckets = np.sort(buckets.astype(np.int32))
        bounds = run_bounds(buckets)
        return buckets[bounds[:-1]], bounds[1:] - bounds[:-1]

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL-Proximal weights from the optimiser's accumulators."""
        soft_thresholded = linear - np.clip(linear, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.learning_rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with one weight per feature and language, plus its inference settings."""

    training: TrainingConfig
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of a text and their L2-normalised TF-IDF weights."""
        features, counts = self.training.term_counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / np.sqrt(values @ values)

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = self.vector(text)
        return values @ self.weights.take(features, axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text).astype(float) / self.temperature)
        return self.languages[probabilities.argmax()], probabilities.max()


def train_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    Sampling hashes only the text, and the sample is deduplicated. If no rows qualify, the returned
    model has no languages.
    """
    valid_docs = labelled.select("lang", valid_utf8_text().alias("text")).dropna()
    valid_docs = valid_docs.filter(col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different labels."
        )
    doc_frequencies = count_hash_buckets(
        valid_docs, lambda text: config.term_counts(text)[0], config.bits
    )
    idf = np.log((1 + sum(lang_counts.values())) / (1 + doc_frequencies)) + 1
    model = LanguageModel(config, tuple(lang_counts), idf.astype(np.float32))
    if not lang_counts:
        return model

    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    sampling_rates = lit(
        [config.rows_per_language / count for count in lang_counts.values()]
    )
    sample = valid_docs.select(label.alias("label"), "text").filter(
        hash_to_uniform("text") < sampling_rates[col("label")]
    )
    is_calibration = (
        hash_to_uniform("text", lit("calibration")) < config.calibration_share
    )
    with working_tables(labelled.sparkSession) as stage:
        sample = stage(sample.distinct())
        model = replace(model, weights=_fit(sample.filter(~is_calibration), model))
        return replace(
            model,
            temperature=_calibrate_temperature(sample.filter(is_calibration), model),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only the text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties resolve to the first language in code-point order. Duplicate rows get the
    same result.
    """
    prediction = map_rows(
        lambda: model.predict, "lang_pred string, score double", valid_utf8_text()
    )
    return with_struct_fields(docs, prediction)


def find_best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    The targets are Laplace-smoothed so that a small, perfectly classified sample does not make the
    model overconfident.
    """
    num_rows, num_languages = logits.shape
    targets = np.full(logits.shape, 1 / (num_rows + num_languages))
    targets[np.arange(num_rows), labels] *= num_rows + 1
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def _fit(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    config = model.training
    state = np.zeros((2, 2**config.bits, len(model.languages)), np.float32)
    for epoch in range(config.epochs):
        shuffle_key = xxhash64("text", "label", lit(epoch))
        shards = sample.withColumn(
            "shard", pmod(shuffle_key, lit(config.shards)).cast("int")
        )
        shards = shards.repartitionById(config.shards, "shard")
        deltas = shards.sortWithinPartitions("shard", shuffle_key).mapInArrow(
            partial(_train_ftrl_shards, model, state), "cell long, change float"
        )
        delta_sums = (
            deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
        )
        state.ravel()[delta_sums["cell"].to_numpy()] += (
            delta_sums["change"].to_numpy() / config.shards
        )
    return config.weights(*state)


def _train_ftrl_shards(
    model: LanguageModel, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run online FTRL updates on each shard and yield its sparse accumulator deltas."""
    config = model.training
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard in groupby(rows, itemgetter("shard")):
        state = start.copy()
        for row in shard:
            features, values = model.vector(row["text"])
            linear, grad_sq_sum = state.take(features, axis=1)
            weights = config.weights(linear, grad_sq_sum)
            errors = _softmax(values @ weights)
            errors[row["label"]] -= 1
            gradient = np.outer(values, errors)
            new_grad_sq_sum = grad_sq_sum + gradient**2
            sigma = (
                np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)
            ) / config.learning_rate
            state[0, features], state[1, features] = (
                linear + gradient - sigma * weights,
                new_grad_sq_sum,
            )
        delta = (state - start).ravel()
        indices = np.flatnonzero(delta)
        yield pa.record_batch({"cell": indices, "change": delta[indices]})


def _calibrate_temperature(sample: DataFrame, model: LanguageModel) -> float:
    logits = map_rows(lambda: model.logits, "array<float>", col("text"))
    rows = sample.select(logits, "label").collect()
    return find_best_temperature(*map(np.array, zip(*rows))) if rows else 1.0
