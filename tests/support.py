"""Shared test helpers for data paths, small tables, DuckDB queries and row assertions."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberdesk import session
from emberdesk.schemas import SCHEMAS

# Low thresholds that force small inputs through the code paths for skewed keys and large tables.
LARGE_SCALE_SETTINGS = {
    session.MIN_HOT_KEY_ROWS.setting: 4,
    session.MAX_BROADCAST_ROWS.setting: 0,
    session.MAX_CELL_POINTS.setting: 8,
    session.LEAF_POINTS.setting: 3,
    session.BLOCK_BYTES.setting: 200,
}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(source: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, source: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def as_rows(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def select_columns(rows, columns: Iterable[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in as_rows(rows)]


def values(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def _sort_key(row: dict) -> tuple:
    non_floats = [(v is not None, v) for v in row.values() if not isinstance(v, float)]
    return str(non_floats), [v for v in row.values() if isinstance(v, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that columns match in order and rows in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(as_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            map(_values_equal, row.values(), expected_row.values())
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_values(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows, sorted nulls first, match ``expected``, comparing floats to six digits."""
    approx_rows = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    actual = values(df)
    assert actual == approx_rows, f"{actual} instead of {expected}"
