"""Tests for language identification."""

import numpy as np
import pytest

from tests.llm.support import create_corpus_df, generate_words, text_of
from tickerloom.llm.language import (
    TrainingConfig,
    find_best_temperature,
    identify_languages,
    train_language_model,
)
from tickerloom.llm.queries import languages

INPUT_SCHEMA = "text string, lang string"
TO_GREEK = str.maketrans("abcdefghijklmnop", "αβγδεζηθικλμνξοπ")


def test_held_out_predictions_are_accurate_and_calibrated(
    spark, sample_dir, sample_documents
):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert len(rows) == len(true_labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert accuracy > 0.95
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.08)


def test_sparse_model_is_partition_invariant_and_handles_edge_cases(spark):
    texts = [text_of(generate_words(seed, 40)) for seed in range(30)]
    rows = [(text, "xx") for text in texts] + [
        (text.translate(TO_GREEK), "el") for text in texts
    ]
    rows += [(None, "zz"), ("123", "zz"), ("unlabelled", None), rows[0]]
    train_df = create_corpus_df(spark, rows, INPUT_SCHEMA)
    config = TrainingConfig(bits=14, shards=2, epochs=2, l1=0.05)
    model, repartitioned_model = (
        train_language_model(train_df.repartition(n), config) for n in (1, 5)
    )
    assert model.languages == ("el", "xx") and np.array_equal(
        model.weights, repartitioned_model.weights
    )
    features_seen = np.count_nonzero(model.idf < model.idf.max())
    assert 0 < np.count_nonzero(model.weights[:, 0]) < features_seen / 2

    long_text = texts[0] + text_of(generate_words("long", 50_000)).translate(TO_GREEK)
    expected = {
        None: "und",
        "": "und",
        "12 ½ 😀": "und",
        "ΑΒΓ": "el",
        "abc": "xx",
        long_text: "el",
    }
    predictions_df = identify_languages(
        create_corpus_df(spark, [(text, "xx") for text in expected], INPUT_SCHEMA),
        model,
    )
    rows = predictions_df.collect()
    assert {row.text: row.lang_pred for row in rows} == expected
    assert all(0.5 < row.score <= 1 or row[-2:] == ("und", 0) for row in rows)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(1)
    assert find_best_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_corpus_df(spark, [], INPUT_SCHEMA)
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        create_corpus_df(spark, [("abc", None)], INPUT_SCHEMA), model
    )
    assert predictions_df.first()[-2:] == ("und", 0)
