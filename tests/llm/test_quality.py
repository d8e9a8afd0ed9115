"""Tests for quality metrics and rule evaluation order."""

from pyspark.sql.functions import raise_error

from tests.llm.support import (
    create_corpus_df,
    generate_words,
    uses_python_udf,
    run_equivalent_sql,
    text_of,
)
from tests.support.data import assert_same_rows, get_physical_plan, collect_rows
from tickerloom.llm.quality import (
    METRICS,
    REPEATED_WORDS,
    RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    order_rules,
)
from tickerloom.llm.queries import quality_verdicts

VALID_WORDS = generate_words("good", 80)
# Synthetic low-quality texts, keyed by the rule expected to reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": text_of(VALID_WORDS[:49]),
    "repeated_words": text_of(VALID_WORDS, VALID_WORDS[:30]),
    "repeated_lines": text_of(VALID_WORDS, generate_words("more", 80)) + "\nmenu" * 6,
    "symbols": " ".join(f"{word}#" for word in VALID_WORDS),
    "capitals": text_of(VALID_WORDS).upper(),
    "digits": " ".join(f"{word}2024" for word in VALID_WORDS),
    "word_length": " ".join(word * 4 for word in VALID_WORDS),
}


def test_query_matches_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert not uses_python_udf(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_same_rows(
        collect_rows(result_df), run_equivalent_sql("quality_verdicts", sample_dir)
    )


def test_rules_reject_low_quality_text_and_keep_valid_text(spark):
    docs = create_corpus_df(
        spark,
        [
            *enumerate(LOW_QUALITY_TEXTS.values()),
            (None, text_of(VALID_WORDS)),
            (None, text_of(VALID_WORDS)),
        ],
    )
    actual = [(row.rejected_by, row.kept) for row in evaluate_quality(docs).collect()]
    assert (
        actual
        == [(rule_name, False) for rule_name in LOW_QUALITY_TEXTS] + [(None, True)] * 2
    )
    assert drop_low_quality(docs).collect() == docs.collect()[-2:]


def test_metrics_handle_edge_cases(spark):
    expected = {
        None: (0, 0, 0, 0, 0, 0, 0, 0),
        " \n\n \n": (0, 0, 0, 0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0, 1, 0, 0),
        "a a a a": (4, 4, 0, 0, 0, 1, 0, 4),
        "É\u00a0😀 <7>\x0b|": (3, 7, 3, 1, 1, 1, 0, 0),
        "a b c\na b c\na b c \nx a b": (12, 12, 0, 0, 0, 4, 1, 9),
        "ab c d a bc d": (6, 8, 0, 0, 0, 1, 0, 0),
        "x y\n" * 50_000: (100_000, 100_000, 0, 0, 0, 50_000, 49_999, 100_000),
    }
    result_df = evaluate_quality(
        create_corpus_df(spark, enumerate(expected)), report=list(METRICS)
    )
    assert [tuple(row) for row in result_df.select(*METRICS).collect()] == list(
        expected.values()
    )


def test_cheap_and_selective_rules_come_first(spark):
    texts = (
        ["spam " * 3000] * 30
        + ["ad " + text_of(VALID_WORDS)] * 5
        + [text_of(VALID_WORDS)] * 5
    )
    no_match_rule = Rule("never", lambda metrics: metrics["text"] == "")
    rare_match_rule = Rule("rarely", lambda metrics: metrics["text"].startswith("ad "))
    cheap_rule = Rule("cheaply", lambda metrics: metrics["n_words"] > 1000)
    ordered_rules = order_rules(
        create_corpus_df(spark, enumerate(texts)),
        [no_match_rule, REPEATED_WORDS, rare_match_rule, cheap_rule],
    )
    assert set(ordered_rules[:2]) == {cheap_rule, rare_match_rule} and ordered_rules[
        2:
    ] == [no_match_rule, REPEATED_WORDS]


def test_evaluation_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("fails", lambda metrics: raise_error(metrics["text"]).isNull())
    result_df = evaluate_quality(
        create_corpus_df(spark, [(1, "short")]), [RULES[0], raising_rule], sample_rows=0
    )
    assert result_df.first().rejected_by == "too_short"


def test_empty_table(spark):
    assert evaluate_quality(create_corpus_df(spark, [])).collect() == []
