"""Helpers for building small source tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tillwatch.sources import layouts

ALL_LAYOUTS = (*layouts.WAREHOUSE_SOURCES, layouts.REVIEWS, layouts.DELIVERIES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _table_from_tuples(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_arrow_table(layout: layouts.Layout, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.type]) for field in layout.fields
    )
    return _table_from_tuples(schema, rows)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all source tables, empty unless provided, and return the path to use as ``data_dir``."""
    assert set(tables) <= {layout.name for layout in ALL_LAYOUTS}
    output_dir.mkdir(parents=True, exist_ok=True)
    for layout in ALL_LAYOUTS:
        table = create_arrow_table(layout, tables.get(layout.name, []))
        pq.write_table(table, output_dir / f"{layout.name}.parquet")
    return str(output_dir)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _table_from_tuples(to_arrow_schema(schema), rows), schema
    )


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sales(data_dir: str) -> list[SimpleNamespace]:
    """Return one record per transaction, merging the columns of all six fragment tables."""
    null_record = dict.fromkeys(
        field.name for layout in layouts.FRAGMENTS for field in layout.fields
    )
    sales = defaultdict(null_record.copy)
    for layout in layouts.FRAGMENTS:
        for row in read_table(data_dir, layout.name):
            sales[row["transaction_id"]].update(row)
    return [SimpleNamespace(**sale) for sale in sales.values()]


def load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for layout in ALL_LAYOUTS:
        connection.execute(
            f"CREATE VIEW {layout.name} AS FROM '{data_dir}/{layout.name}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return sort_rows(collect_rows(df))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` and the SQL result have the same columns, types and rows.

    Row order is ignored. Doubles use a small tolerance to allow for summation order.
    """
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    doubles_last = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in doubles_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for i, (actual_value, expected_value) in enumerate(pairs):
            are_doubles = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            matches = (
                math.isclose(actual_value, expected_value, rel_tol=1e-11)
                if are_doubles
                else actual_value == expected_value
            )
            assert matches, (
                name,
                actual.take([i]).to_pylist(),
                expected.take([i]).to_pylist(),
            )


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
