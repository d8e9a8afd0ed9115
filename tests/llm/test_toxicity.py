"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import create_corpus_df, generate_words, text_of
from tickerloom.llm.deobfuscation import Deobfuscator
from tickerloom.llm.queries import toxicity_scores
from tickerloom.llm.toxicity import score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("idiot", "loser", "stupid", "fool")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        text_of(generate_words(doc_id, 30), ["you are a"], INSULTS[doc_id % 16 :][:1])
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 16 < 4)) for doc_id in range(400)] + [
        (None, 1),
        (5, None),
        (0, 0),
    ]
    docs_df = create_corpus_df(
        spark, [*enumerate(texts), (0, texts[0]), (6, None), (None, "")]
    )
    return train_toxicity_model(docs_df, create_corpus_df(spark, labels, LABEL_SCHEMA))


def test_held_out_scores_have_high_auc_and_few_false_positives(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    rows_by_id = {
        row.doc_id: row
        for row in toxicity_scores(spark, data_dir).collect()
        if row.held_out
    }
    scores = [
        (row["toxic"], rows_by_id[row["doc_id"]].score)
        for row in labels
        if row["doc_id"] in rows_by_id
    ]
    clean_scores, toxic_scores = (
        np.array([score for label, score in scores if label == k]) for k in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.8 and (clean_scores >= 0.7).mean() < 0.01


@pytest.mark.parametrize(
    "written, meant",
    [
        ("1d10t, 1o$3r!", "idiot, loser!"),
        ("you are a s t u p i d f.o.o.l", "you are a stupid fool"),
        ("STUUUUPIIID foooooool", "stupid fool"),
        ("5-t-u-p-!-d ｉｄｉｏｔ", "stupid idiot"),
        ("you are 1 2 3 or 2024!!!", "you are 1 2 3 or 2024!!!"),
        ("iddiot, ssttuuppiidd", "idiot, stupid"),
        ("i. d. i. o. t, l - o - s - e - r", "idiot, loser"),
        ("stu.pid lo--ser", "stupid loser"),
        (
            "you are a fool...you are a stupid-fool",
            "you are a fool...you are a stupid-fool",
        ),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    assert Deobfuscator(model.characters).restore(written) == meant


def test_obfuscated_insults_score_the_same_as_plain_text(model):
    scorer = model.scorer()
    for obfuscated in ("iddiot", "i. d. i. o. t", "idi.ot"):
        assert scorer(obfuscated)[1] == scorer("idiot")[1] >= 0.7


def test_handles_edge_case_rows(spark, model):
    # Replace "f" because this many random words would contain an elongated "fool" by chance.
    long_text = text_of(generate_words("long", 50_000)).replace("f", "z")
    texts = [
        None,
        "",
        "😀",
        "you are a",
        long_text,
        long_text + " l 0 s e r",
        "f00l",
        "f00l",
        "a1" * 5000,
    ]
    scored_rows = score_toxicity(
        create_corpus_df(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.score >= 0.7 for row in scored_rows] == [False] * 5 + [True] * 3 + [
        False
    ]
    assert 0 <= scored_rows[0].score == scored_rows[1].score < 0.05


def test_model_without_training_data_scores_zero(spark):
    model = train_toxicity_model(
        create_corpus_df(spark, []), create_corpus_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(create_corpus_df(spark, []), model).collect() == []
    assert (
        score_toxicity(create_corpus_df(spark, [(1, "id1ot")]), model).first().score
        == 0
    )
