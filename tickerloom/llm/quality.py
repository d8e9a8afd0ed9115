"""Text quality filters, run as a cascade that short-circuits on the first rejection.

Each rule's cost and selectivity are profiled on a sample. Rules then run in descending order of
rejections per unit cost, so expensive rules only see texts that pass the cheap ones. The order
affects the runtime and which rule is reported, but never whether a text is kept. Every metric is a
built-in row-level expression, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    java_method,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.columns import (
    with_struct_fields,
    let,
    text_or_empty,
    remove_whitespace,
    word_count,
    split_on_whitespace,
)

SAMPLE_ROWS = 1000
WINDOW_WORDS = 3


def _char_counter(character_class: str) -> Callable[[Column], Column]:
    return lambda text: F.length(regexp_replace(text, f"[^{character_class}]+", ""))


def _non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(items: Column) -> Column:
    """Count duplicate items, excluding the first occurrence of each."""
    return size(items) - size(array_distinct(items))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(get(sorted_items, index - 1)))
            | (key(item) == key(get(sorted_items, index + 1))),
        )

    return let(sort_array(items), keep_duplicates)


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Integers sort much faster than strings, so each n-gram's hash and start position are packed into
    one long, and only n-grams that share a hash are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_hashes = transform(
        F.slice(tokens, 1, greatest(size(tokens) - WINDOW_WORDS + 1, lit(0))),
        lambda _, start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_duplicate_keys(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = transform(
        duplicates["start"], lambda start: sequence(start, start + WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(positions)))


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": lambda text: F.length(remove_whitespace(text)),
    "n_symbols": _char_counter("#*$%&|<>"),
    "n_capitals": _char_counter(r"\p{Lu}"),
    "n_digits": _char_counter("0-9"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": lambda text: let(
        split_on_whitespace(text), _count_words_in_repeated_windows
    ),
}

Metrics = dict[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named predicate over ``METRICS`` and ``text``. True rejects a row; false or null passes it."""

    name: str
    rejects: Callable[[Metrics], Column]


def max_ratio_rule(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    """Build a rule that rejects texts whose ``numerator`` metric exceeds ``percent`` of ``denominator``."""
    return Rule(
        name,
        lambda measures: 100 * measures[numerator] > percent * measures[denominator],
    )


def _has_abnormal_word_length(measures: Metrics) -> Column:
    mean_length = try_divide(measures["word_chars"], measures["n_words"])
    return let(mean_length, lambda length: ~length.between(3, 12))


TOO_SHORT = Rule("too_short", lambda measures: measures["n_words"] < 50)
REPEATED_WORDS = max_ratio_rule("repeated_words", "n_repeat_words", "n_words", 50)
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    max_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    max_ratio_rule("symbols", "n_symbols", "n_words", 10),
    max_ratio_rule("capitals", "n_capitals", "word_chars", 40),
    max_ratio_rule("digits", "n_digits", "word_chars", 30),
    Rule("word_length", _has_abnormal_word_length),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Sort ``rules`` by rejections per nanosecond on a sample of about ``sample_rows`` texts.

    A rule's rejections count only texts that pass all preceding rules. Metrics in ``report`` are
    computed for every text anyway, so they do not count towards a rule's cost.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = _with_metrics(
        report, lambda measures: array(*(_time_rule(rule, measures) for rule in rules))
    )
    durations = [
        col("trials")[i]["end"] - col("trials")[i]["start"] for i in range(len(rules))
    ]
    outcomes = (
        sample.select(trials.alias("trials"))
        .groupBy(col("trials.rejects").alias("rejects"))
        .agg(
            count("*").alias("texts"),
            array(*map(F.sum, durations)).alias("nanoseconds"),
        )
        .collect()
    )
    costs = {
        i: max(1, sum(row.nanoseconds[i] for row in outcomes))
        for i in range(len(rules))
    }
    ordered_rules = []
    while costs:
        rejections = {
            i: sum(row.texts for row in outcomes if row.rejects[i]) for i in costs
        }
        best_index = max(costs, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        ordered_rules.append(rules[best_index])
        outcomes = [row for row in outcomes if not row.rejects[best_index]]
        del costs[best_index]
    return ordered_rules


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``n_words``, the metrics named in ``report``, ``rejected_by`` and ``kept``.

    Each row is evaluated on its text alone, so duplicate rows get the same result and nulls in
    other columns have no effect. A null or empty text has all-zero metrics and is rejected as too
    short. The cost per text is ``O(n log n)`` in its length.
    """
    result = _apply_rules(order_rules(docs, rules, report, sample_rows), report)
    return with_struct_fields(docs, result).withColumn(
        "kept", col("rejected_by").isNull()
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, preserving the input schema."""
    result = _apply_rules(order_rules(docs, rules, sample_rows=sample_rows), ())
    return docs.filter(result["rejected_by"].isNull())


def _shared_metric_names(report: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(["n_words", *report]))


def _with_metrics(report: Sequence[str], func: Callable[[Metrics], Column]) -> Column:
    """Apply ``func`` to the metrics, computing shared ones once and the rest only where used."""
    expressions = {
        name: metric(text_or_empty()).cast("long") for name, metric in METRICS.items()
    }
    expressions["text"] = text_or_empty()
    names = _shared_metric_names(report)
    shared_metrics = struct(*(expressions[name].alias(name) for name in names))
    return let(
        shared_metrics,
        lambda computed: func(expressions | {name: computed[name] for name in names}),
    )


def _apply_rules(rules: Sequence[Rule], report: Sequence[str]) -> Column:
    def build_result(measures: Metrics) -> Column:
        rejected_by = coalesce(
            *(when(rule.rejects(measures), rule.name) for rule in rules)
        )
        reported_metrics = (
            measures[name].alias(name) for name in _shared_metric_names(report)
        )
        return struct(*reported_metrics, rejected_by.alias("rejected_by"))

    return _with_metrics(report, build_result)


def _time_rule(rule: Rule, measures: Metrics) -> Column:
    """Return the rule's outcome with start and end times from the executor's clock."""
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    outcome = rule.rejects(measures).alias("rejects")
    return struct(nano_time.alias("start"), outcome, nano_time.alias("end"))
