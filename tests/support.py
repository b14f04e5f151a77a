"""Test helpers for writing small input tables and comparing results."""

import importlib
import math
import pkgutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill import plans
from quotemill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing columns are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema({col: _ARROW_TYPES[dtype] for col, dtype in fields})
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_rows(folder, table_name, rows):
    """Append rows as a new part file in the table's Parquet directory."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{part_number:05d}.parquet",
    )


def table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_rule_profiles(data_dir):
    return {
        row["source_id"]: row["rule_profile"]
        for row in table_rows(data_dir, "quote_sources")
    }


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _row_sort_key(row):
    """Return a sort key that tolerates rounding: non-floats, rounded floats, then full floats."""
    values = [row[name] for name in sorted(row)]
    floats = [value for value in values if isinstance(value, float)]
    exact_keys = ["" if isinstance(value, float) else repr(value) for value in values]
    return exact_keys, [f"{value:.6e}" for value in floats], floats


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(result, expected):
    """Assert that a DataFrame or list of dicts matches the expected dicts.

    Row order is ignored, and floats are compared with a tolerance.
    """
    actual = result if isinstance(result, list) else collect_rows(result)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def pick(row, *columns):
    return {column: row[column] for column in columns}


def get_sql_reference_cases():
    """Yield a pytest parameter set for each query that has a reference SQL implementation."""
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = importlib.import_module(f"quotemill.plans.{name}")
        for constant, sql in vars(
            importlib.import_module(f"quotemill.plans.{name}_sql")
        ).items():
            if constant[0].isupper():
                yield pytest.param(
                    getattr(query_module, constant.lower()), sql, id=constant.lower()
                )
