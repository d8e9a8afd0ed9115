"""Compare JSON/XML parsing and streaming plans with row-by-row Python reference implementations."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import plain_market, plain_news
from tests.support.data import assert_same_rows, read_folder, collect_rows
from tickerloom.plans.catalog import discover_plans
from tickerloom.plans.enrichment import enrichment_prompts, news_enrichment
from tickerloom.schemas import EVENT_TYPES, IMPACTS, METADATA

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_market, plain_news)
    for name in discover_plans()
    if hasattr(module, name) and name != "news_enrichment"
}
PUBLISH_PLANS = ("quote_publish", "quote_table_replay", "news_publish")


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_plan_matches_python_reference(spark, data_dir, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](read_folder(data_dir)))
    actual = collect_rows(discover_plans()[name](spark, data_dir))
    if name in PUBLISH_PLANS:
        assert not any("\\u00e9" in row["payload"] for row in actual)
        actual = [row | {"payload": json.loads(row["payload"])} for row in actual]
    assert expected
    assert_same_rows(actual, expected)


def test_enrichment_matches_python_reference_and_sets_run_timestamp(spark, data_dir):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    actual = collect_rows(news_enrichment(spark, data_dir))
    timestamps = {(row["enriched"], row.pop("enriched_at")) for row in actual}
    assert_same_rows(actual, plain_news.news_enrichment(read_folder(data_dir)))
    assert len(timestamps) == 2 and dict(timestamps)[False] is None
    assert (
        started_at <= dict(timestamps)[True] <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_prompts_contain_shared_preamble_and_full_article(spark, data_dir):
    rows = collect_rows(enrichment_prompts(spark, data_dir))
    assert {row["link"]: row["article_text"] for row in rows} == {
        article[
            "link"
        ]: f'Titre: "{article["title"] or ""}"\nRésumé: {article["summary"] or ""}'
        for article in plain_news.pending(read_folder(data_dir))
    }
    (system_prompt,) = {row["system_prompt"] for row in rows}
    (preamble,) = {row["user_prompt"].removesuffix(row["article_text"]) for row in rows}
    assert "analyste financier" in system_prompt and "JSON" in system_prompt
    assert all(term in preamble for term in (*EVENT_TYPES, *IMPACTS, *METADATA))
    examples = [
        json.loads(line) for line in preamble.splitlines() if line.startswith("{")
    ]
    assert [list(example) for example in examples] == [list(METADATA)] * 3
