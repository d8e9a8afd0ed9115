"""Toxicity scoring for deobfuscated text.

A few words can make a text toxic regardless of how many benign words surround them, so scoring uses
a noisy-OR model. Each distinct word adds the weights of its terms (the word itself and its stems),
and ``1 - exp(-sum)`` is the probability that at least one of them is toxic.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sqrt,
    substring,
    try_divide,
    when,
)

from tickerloom.llm.columns import with_struct_fields, hash_to_uniform, valid_utf8_text
from tickerloom.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    extract_words,
    train_character_model,
)
from tickerloom.llm.staging import Materializer, working_tables
from tickerloom.llm.tasks import map_rows

MAX_LABELLED_ROWS = 50_000

_STEM_LENGTHS = range(4, 9)
_WORD_END = "$"

# Critical value of the log-likelihood ratio test (G-test) at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.14
# Gamma prior: add one occurrence to every term and a toxic pseudo-count to clearly significant words.
# Without it, toxic words that always co-occur would have all their weight assigned to one of them.
_PRIOR_USES, _PRIOR_BLAME = 1.0, 0.8
_EM_ITERATIONS = 500
_NEGLIGIBLE_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, term weights, and a base weight added to every text."""

    characters: CharacterModel
    weights: dict[str, float]
    base_weight: float

    def scorer(self) -> Callable[[str], tuple[str, float]]:
        """Return a function that maps a text to its deobfuscated form and toxicity score."""
        deobfuscator = Deobfuscator(self.characters)
        prefix_length = _STEM_LENGTHS[0]
        prefixes = {
            term.removesuffix(_WORD_END)[:prefix_length] for term in self.weights
        }

        def score(text: str) -> tuple[str, float]:
            restored = deobfuscator.restore(text)
            candidates = sorted(
                {
                    word
                    for word in extract_words(restored)
                    if word[:prefix_length] in prefixes
                }
            )
            weight = sum(
                self.weights.get(term, 0.0)
                for word in candidates
                for term in _extract_terms(word)
            )
            return restored, -np.expm1(-self.base_weight - weight)

        return score


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Train the character model on all ``docs`` and term weights on up to ``max_labelled_rows``.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored, a
    document with conflicting labels is treated as toxic, and duplicate texts count once. If there
    are no toxic examples, every score is 0.
    """
    char_model = train_character_model(docs)

    def make_word_extractor() -> Callable[[str], list[str]]:
        deobfuscator = Deobfuscator(char_model)
        return lambda text: list(
            dict.fromkeys(extract_words(deobfuscator.restore(text)))
        )

    sampled_labels_df = broadcast(_sample_labels(labels, max_labelled_rows))
    words = map_rows(make_word_extractor, "array<string>", valid_utf8_text()).alias(
        "words"
    )
    examples_df = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("toxic", words)
    )
    with working_tables(docs.sparkSession) as stage:
        training_df = stage(
            examples_df.distinct().withColumn("example", monotonically_increasing_id())
        )
        weights, base_weight = _fit(training_df, stage)
    return ToxicityModel(char_model, weights, base_weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the lowercased, deobfuscated text as ``restored`` and its toxicity ``score`` from 0 to 1.

    The score depends only on the text, so duplicate rows get the same result. Null and empty texts
    get the base score, as do texts with no weighted terms. Benign words never lower a score.
    """
    return with_struct_fields(
        docs, map_rows(model.scorer, "restored string, score double", valid_utf8_text())
    )


def _extract_terms(word: str) -> list[str]:
    return [
        word + _WORD_END,
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _explode_terms() -> Column:
    """Explode the ``word`` column into one row per term, mirroring ``_extract_terms``."""
    word = col("word")
    stems = (when(F.length(word) >= n, substring(word, 1, n)) for n in _STEM_LENGTHS)
    return explode(array(concat(word, lit(_WORD_END)), *stems)).alias("term")


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_df = valid_df.filter(
        hash_to_uniform("doc_id") * valid_df.count() < 2 * limit
    )
    return sampled_df.orderBy(hash_to_uniform("doc_id"), "doc_id").limit(limit)


def _fit(examples_df: DataFrame, stage: Materializer) -> tuple[dict[str, float], float]:
    """Fit the term weights and the base weight.

    Terms are counted in Spark. Individual occurrences are collected to the driver only for
    significant terms in toxic examples.
    """
    is_toxic = col("toxic")
    totals = examples_df.agg(
        count("*").alias("examples"),
        count_if(is_toxic).alias("toxic"),
        try_divide(F.sum(when(is_toxic, size("words"))), F.sum(size("words"))).alias(
            "share"
        ),
    ).first()
    words_df = examples_df.select("example", "toxic", explode("words").alias("word"))
    terms_df = stage(_significant_terms(words_df, totals.share or 0.0))
    vocabulary = terms_df.orderBy("number").toArrow()
    toxic_terms_df = (
        words_df.filter(is_toxic)
        .select("example", _explode_terms())
        .join(terms_df, "term")
    )
    pairs = toxic_terms_df.select("example", "number").toArrow()
    weights, base_weight = fit_noisy_or(
        np.unique(pairs["example"].to_numpy(), return_inverse=True)[1],
        vocabulary["number"].to_numpy().searchsorted(pairs["number"].to_numpy()),
        vocabulary["all"].to_numpy() + _PRIOR_USES,
        vocabulary["prior"].to_numpy(),
        totals.toxic,
        totals.examples,
    )
    term_weights = zip(vocabulary["term"].to_pylist(), weights.round(6).tolist())
    return {
        term: weight for term, weight in term_weights if weight > _NEGLIGIBLE_WEIGHT
    }, round(base_weight, 6)


def _significant_terms(words_df: DataFrame, toxic_fraction: float) -> DataFrame:
    """Select terms overrepresented in toxic examples, given those examples' fraction of all words.

    A stem is kept only if it has multiple continuations in toxic examples. Otherwise "pathetic"
    would raise the score of "path".
    """
    word_counts_df = words_df.groupBy("word").agg(
        count("*").alias("all"), count_if("toxic").alias("bad")
    )
    by_term = word_counts_df.select("*", _explode_terms()).dropna().groupBy("term")
    is_word = col("term").endswith(_WORD_END)
    next_char = when(
        col("bad") > 0, F.ascii(substring("word", F.length("term") + 1, 1))
    )
    term_counts_df = by_term.agg(
        F.sum("all").alias("all"),
        F.sum("bad").alias("bad"),
        (F.min(next_char) < F.max(next_char)).alias("branches"),
    ).filter(col("branches") | is_word)

    def g_test_component(observed: Column, expected_fraction: float) -> Column:
        return coalesce(
            observed * log(try_divide(observed, col("all") * expected_fraction)),
            lit(0.0),
        )

    toxic_count = col("bad")
    benign_count = col("all") - col("bad")
    g_statistic = 2 * (
        g_test_component(toxic_count, toxic_fraction)
        + g_test_component(benign_count, 1 - toxic_fraction)
    )
    significant_df = term_counts_df.filter(
        (toxic_count > col("all") * toxic_fraction)
        & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    prior = when(
        is_word, _PRIOR_BLAME * sqrt(1 - _SIGNIFICANCE_THRESHOLD / g_statistic)
    ).otherwise(0.0)
    term_id = monotonically_increasing_id().alias("number")
    return significant_df.select("term", "all", prior.alias("prior"), term_id)


def fit_noisy_or(
    example_idx: np.ndarray,
    term_idx: np.ndarray,
    term_counts: np.ndarray,
    pseudo_counts: np.ndarray,
    n_toxic: int,
    n_examples: int,
) -> tuple[np.ndarray, float]:
    """Estimate the maximum a posteriori noisy-OR weights by expectation-maximisation.

    Toxic example ``example_idx[i]`` contains term ``term_idx[i]``. Each iteration distributes the
    responsibility for every toxic example among its terms, then divides each term's total by its
    count across all examples. Words that merely co-occur with toxic words lose their weight to them.
    """
    weights = np.full(len(term_counts), 0.1)
    base_weight = 0.1
    for _ in range(_EM_ITERATIONS):
        inverse_probs = -1 / np.expm1(
            -base_weight - np.bincount(example_idx, weights[term_idx], n_toxic)
        )
        weights = (
            weights
            * np.bincount(term_idx, inverse_probs[example_idx], len(term_counts))
            + pseudo_counts
        ) / term_counts
        base_weight *= inverse_probs.sum() / (n_examples + 1)
    return weights, float(base_weight)
