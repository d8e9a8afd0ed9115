"""Compare each plan that has an equivalent SQL query with that query's result in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tests.support.data import assert_same_rows, collect_rows
from tickerloom.plans.catalog import discover_plans, get_equivalent_sql


def run_in_duckdb(query, data_dir):
    with duckdb.connect() as connection:
        for name in (file.stem for file in Path(data_dir).glob("*.parquet")):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("name", sorted(get_equivalent_sql()))
def test_plan_matches_equivalent_sql(spark, data_dir, name):
    expected = run_in_duckdb(get_equivalent_sql()[name], data_dir)
    assert expected
    assert_same_rows(collect_rows(discover_plans()[name](spark, data_dir)), expected)
