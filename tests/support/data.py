"""Helpers to compare rows and convert them between dictionaries, Parquet files and DataFrames."""

import io
import math
import re
from contextlib import redirect_stdout
from decimal import Decimal
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tickerloom import schemas

INPUT_DATASETS = (
    schemas.UNIVERSE,
    schemas.FEED_ROUTES,
    schemas.ASSET_PROFILES,
    schemas.VENDOR_BARS,
    schemas.FEED_FETCHES,
    schemas.MODEL_REPLIES,
    schemas.QUOTE_MESSAGES,
    schemas.NEWS_MESSAGES,
    schemas.ASSETS,
    schemas.QUOTES,
    schemas.DAILY_BARS,
    schemas.NEWS,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    schemas.TIME: pa.timestamp("us"),
    schemas.PRICE: pa.decimal128(14, 4),
}
ARROW_TYPES[schemas.NEWS.columns["metadata"]] = pa.struct(
    [(name, ARROW_TYPES[dtype]) for name, dtype in schemas.METADATA.items()]
)


def write_parquet_file(path, dataset, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in dataset.columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_input_tables(folder, **tables):
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    for dataset in INPUT_DATASETS:
        write_parquet_file(
            f"{folder}/{dataset.name}.parquet", dataset, tables.get(dataset.name, [])
        )
    return str(folder)


def append_landing_file(warehouse, dataset, rows):
    """Write a new part file to the dataset's landing directory."""
    landing_dir = Path(warehouse.path(f"{dataset.name}.parquet"))
    write_parquet_file(
        landing_dir / f"part-{len(list(landing_dir.glob('*'))):03d}.parquet",
        dataset,
        rows,
    )


@cache
def read_folder(folder):
    return SimpleNamespace(
        **{
            d.name: pq.read_table(f"{folder}/{d.name}.parquet").to_pylist()
            for d in INPUT_DATASETS
        }
    )


def create_df(spark, dataset, rows):
    values = [tuple(row.get(name) for name in dataset.columns) for row in rows]
    return spark.createDataFrame(values, schemas.to_ddl(dataset.columns))


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_broadcast_columns(df):
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, with the same column order and a tolerance for doubles only."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    non_float_values = (value for value in row.values() if not isinstance(value, float))
    return [
        str(v.normalize() + 0 if isinstance(v, Decimal) else v)
        for v in non_float_values
    ]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)
