"""Test helpers for building small inputs and comparing Spark results with DuckDB."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricepanel.sources.schemas import MONEY, SCHEMAS, TIME

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    MONEY: pa.decimal128(18, 4),
    TIME: pa.timestamp("us"),
}
_PARSERS = {MONEY: lambda value: Decimal(str(value)), TIME: datetime.fromisoformat}


def get_sample_tables_path(scale: str) -> str:
    """Return the directory of the generated tables for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables as Parquet; omitted tables are written empty.

    Each row is a dict or a tuple of the leading columns. Amounts may be numbers and timestamps are
    ISO strings. An observation's ``received_at`` defaults to ``observed_at``, or to 2021-01-01 if
    that is also missing.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(schema, r))
            for r in tables.get(name, [])
        ]
        if name == "price_obs":
            rows = [
                {"received_at": row.get("observed_at") or "2021-01-01", **row}
                for row in rows
            ]
        arrays = {}
        for column, data_type in schema.items():
            parse = _PARSERS.get(data_type, lambda value: value)
            values = [
                None if row.get(column) is None else parse(row[column]) for row in rows
            ]
            arrays[column] = pa.array(values, _ARROW_TYPES[data_type])
        pq.write_table(pa.table(arrays), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB statement over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - extra_tables.keys():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first, matching Spark."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_nulls_first(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def approx_value(value):
    """Wrap a float in ``pytest.approx``; return other values unchanged."""
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap the ints and floats of expected rows for approximate comparison."""
    return [
        tuple(approx_value(float(v) if isinstance(v, int) else v) for v in row)
        for row in rows
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after_write(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, then simulate a crash once the next write completes."""
    original_write = DataFrameWriter.parquet
    write_counter = count()

    def write_and_crash(writer: DataFrameWriter, path: str, *options) -> None:
        original_write(writer, path, *options)
        if f"/{table}/" in f"{path}/" and next(write_counter) >= after:
            raise SimulatedCrash(table)

    with patch.object(DataFrameWriter, "parquet", write_and_crash):
        yield


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each result staged within the context, keyed by name."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer: DataFrameWriter, path: str, *options) -> None:
        name = path.rpartition("/")[2].partition("-")[0]
        plans[name] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, *options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def list_files_by_partition(table: str) -> dict[str, set[str]]:
    """Return the names of the data files in each partition of a table."""
    partition_dirs = Path(table).glob("*=*")
    return {
        partition.name: {file.name for file in partition.glob("*.parquet")}
        for partition in partition_dirs
    }


def assert_stored_in_order(stored_df: DataFrame, *keys: str) -> list[int]:
    """Assert rows are sorted by ``keys`` across files in path order; return per-file row counts."""
    paths = sorted(unquote(urlparse(uri).path) for uri in stored_df.inputFiles())
    rows_by_file = [
        pq.ParquetFile(path).read(keys).select(keys).to_pylist() for path in paths
    ]
    rows = [tuple(row.values()) for file_rows in rows_by_file for row in file_rows]
    assert rows == sort_nulls_first(rows)
    return [len(file_rows) for file_rows in rows_by_file]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order; compare floats with rtol=1e-9."""
    actual, expected = (_sort_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(matches.argmin())
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows, first in\n"
            f"{actual.slice(first_mismatch, 1).to_pylist()}\n{expected.slice(first_mismatch, 1).to_pylist()}"
        )


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    keys |= {name: table[name].cast(pa.float32()) for name in float_columns}
    sorted_indices = pc.sort_indices(
        pa.table(keys), [(name, "ascending") for name in keys]
    )
    return table.take(sorted_indices)
