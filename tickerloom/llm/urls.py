"""URL filtering using explicit rules and path templates learned per host.

Each host's paths form a trie of segments. Numbers and identifiers are first replaced with
wildcards by regex. Then, from the root down, large groups of low-frequency siblings become ``*``,
and siblings with statistically similar labels become ``{alike}``; in both cases their subtrees are
merged. A template is blocked if its smoothed bad-label rate is high, which propagates labels to
unlabelled pages. Learning runs on per-path counts; only the final join reads the pages again.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.columns import with_struct_fields, temp_column_name
from tickerloom.llm.staging import Materializer, materialize, working_tables
from tickerloom.operators.keyed import aggregate_by_key

VARIABLE, ALIKE = "*", "{alike}"

# Words that indicate gambling, pornography, drugs or spam when they appear as a whole URL token.
ABUSE_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_PARENT_KEYS = ["host", "parent"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/news/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalising paths and blocking templates.

    ``min_variants`` or more siblings with at most ``rare_pages`` pages each merge into ``*``. A
    branch with at least ``min_labels`` labels is similar to its siblings if its bad-label rate is
    within ``max_deviations`` standard errors of the pooled rate. Purity is smoothed with a prior of
    ``prior_labels`` pseudo-labels at a bad-label rate of ``prior_share``. A template is blocked
    when its purity is at least ``min_purity``.
    """

    rare_pages: int = 2
    min_variants: int = 8
    min_labels: int = 3
    max_deviations: float = 1.5
    prior_labels: float = 2.0
    prior_share: float = 0.1
    min_purity: float = 0.8


def url_host() -> Column:
    """Extract the ASCII-lowercased ``url`` host, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path() -> Column:
    """Extract the ``url`` path, excluding the query string and fragment."""
    return _extract_url_part(2)


def longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``url``; block wins ties."""
    host = concat(lit("."), url_host())
    path = url_path()
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def seed_labels(
    rules: Sequence[UrlRule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> Column:
    """Derive weak labels for an unreviewed crawl from the rules, falling back to abuse words."""
    tokens = split(lower(concat(url_host(), url_path())), "[^a-z]+")
    has_abuse_word = when(arrays_overlap(tokens, lit(list(abuse_words))), True)
    return coalesce(longest_matching_rule(rules)["verdict"] == "block", has_abuse_word)


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Map each ``host`` and path ``shape`` to a ``template``, with its counts and ``purity``.

    ``is_bad`` is the page label, or null for unlabelled pages.
    """
    shape_counts = pages.groupBy(
        url_host().alias("host"), _path_shape().alias("shape")
    ).agg(
        count("*").alias("pages"),
        count(is_bad).alias("labelled"),
        count_if(is_bad).alias("bad"),
    )
    with working_tables(pages.sparkSession) as stage:
        paths = _generalise_paths(
            shape_counts.withColumn("segments", split("shape", "/")), settings, stage
        )
        paths = paths.withColumn("template", array_join("segments", "/"))
        template_counts = aggregate_by_key(
            paths, ["host", "template"], *_summed_counts()
        )
        smoothed_bad_count = col("bad") + settings.prior_labels * settings.prior_share
        purity = smoothed_bad_count / (col("labelled") + settings.prior_labels)
        templates = paths.select("host", "shape", "template").join(
            template_counts, ["host", "template"]
        )
        return materialize(templates.withColumn("purity", purity))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for ``url``.

    A matching rule sets the verdict; otherwise a page is blocked if its template reaches
    ``min_purity``. The purity of an unlabelled template equals the prior. A null URL or one without
    ``://`` has an empty host and path. Path depth is unlimited. Each input row yields one output
    row, and duplicate rows count as separate pages.
    """
    temp_column = temp_column_name()
    templates = learn_templates(pages, is_bad, settings).select(
        struct("*").alias(temp_column)
    )
    template = col(temp_column)
    rule = longest_matching_rule(rules)
    join_condition = (url_host() == template["host"]) & (
        _path_shape() == template["shape"]
    )
    template_verdict = when(
        template["purity"] >= settings.min_purity, "block"
    ).otherwise("allow")
    result = struct(
        url_host().alias("host"),
        url_path().alias("path"),
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        template["template"].alias("template"),
        template["purity"].alias("purity"),
    )
    return with_struct_fields(
        pages.join(templates, join_condition, "left"), result
    ).drop(temp_column)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce(col("url"), lit("")), _URL_PATTERN, group)


def _path_shape() -> Column:
    """Normalise the path by replacing identifiers with ``{id}`` and numbers with ``{n}``."""
    return regexp_replace(
        regexp_replace(url_path(), _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _generalise_paths(
    paths: DataFrame, settings: TemplateSettings, stage: Materializer
) -> DataFrame:
    """Iteratively replace ``segments`` with wildcards until no more branches can be merged.

    Each iteration rewrites only the topmost mergeable segment of a path, because the counts below
    it must be recomputed. Levels with nothing to merge add no iterations.
    """
    paths = stage(paths.withColumn("path_id", md5(concat("host", "shape"))))
    while True:
        segments = paths.select("*", posexplode("segments").alias("depth", "segment"))
        segments = segments.withColumn(
            "parent", xxhash64("depth", F.slice("segments", 1, segments.depth))
        )
        branches = stage(
            segments.groupBy(*_PARENT_KEYS, "segment").agg(*_summed_counts())
        )
        merges = stage(_find_mergeable_branches(branches, settings))
        if merges.isEmpty():
            return paths
        changes = segments.join(merges, [*_PARENT_KEYS, "segment"]).groupBy("path_id")
        changes = changes.agg(F.min(struct("depth", "wildcard")).alias("change"))
        change = col("change")
        updated_segments = transform(
            "segments",
            lambda segment, depth: when(
                depth == change["depth"], change["wildcard"]
            ).otherwise(segment),
        )
        updated_paths = paths.join(changes, "path_id", "left").withColumn(
            "segments", updated_segments
        )
        paths = stage(updated_paths.drop("change"))


def _find_mergeable_branches(
    branches: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the branches to merge with their siblings, each with its replacement ``wildcard``."""
    label_count = col("labelled")
    segment = col("segment")
    bad_rate = try_divide(F.sum("bad"), F.sum("labelled")).alias("share")
    branch_stats = branches.join(
        aggregate_by_key(branches, _PARENT_KEYS, bad_rate), _PARENT_KEYS
    )
    expected_bad = label_count * col("share")
    tolerance = settings.max_deviations * sqrt(expected_bad * (1 - col("share")))
    is_similar = (label_count >= settings.min_labels) & (
        F.abs(col("bad") - expected_bad) <= tolerance
    )
    wildcard = (
        when(segment.isin(VARIABLE, ALIKE), segment)
        .when(col("pages") <= settings.rare_pages, VARIABLE)
        .when(is_similar, ALIKE)
    )
    candidates = branch_stats.filter(segment != "").select(
        *_PARENT_KEYS, "segment", wildcard.alias("wildcard")
    )
    group_keys = [*_PARENT_KEYS, "wildcard"]
    min_siblings = when(col("wildcard") == VARIABLE, settings.min_variants).otherwise(2)
    merge_groups = aggregate_by_key(
        candidates, group_keys, count("*").alias("n")
    ).filter(col("n") >= min_siblings)
    return candidates.filter(segment != col("wildcard")).join(
        merge_groups, group_keys, "left_semi"
    )
