"""Tests that every plan handles empty input tables."""

import pytest

from tests.support.data import write_input_tables
from tickerloom.plans.catalog import discover_plans


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_plans())
def test_plan_handles_empty_inputs(spark, empty_dir, name):
    expected = [(True, "", 0, 0)] if name == "backfill_load_report" else []
    assert discover_plans()[name](spark, empty_dir).collect() == expected
