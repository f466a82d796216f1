"""Comparing a query's rows with those that its SQL gives in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    utilities = rows.sparkSession.sparkContext._jvm.PythonSQLUtils
    return utilities.explainString(rows._jdf.queryExecution(), "formatted")


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """The table with instants as microseconds, which have no zone and no last year."""
    types = [
        pa.int64() if pa.types.is_timestamp(kind) else kind
        for kind in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    ordered = table.sort_by([(field.name, "ascending") for field in exact_first])
    return list(zip(*[column.to_pylist() for column in ordered.columns]))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_undefined = math.isnan(found) and math.isnan(expected)
        return both_undefined or math.isclose(
            found, expected, rel_tol=1e-9, abs_tol=1e-9
        )
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Check names, types and rows, in any row order. A processing time only has to be there."""
    if "processed_timestamp" in found.column_names:
        assert found["processed_timestamp"].null_count == 0
        found = found.drop_columns("processed_timestamp")
    found = _normalize_timestamps(found)
    expected = _normalize_timestamps(expected)
    assert (
        found.schema == expected.schema
    ), f"{found.schema}\ninstead of\n{expected.schema}"
    for row, wanted in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert row == wanted or all(
            map(_values_match, row, wanted)
        ), f"{row} instead of {wanted}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} of {expected.num_rows} rows"


def count_scanned_rows(rows: DataFrame) -> int:
    """Run ``rows``, and tell how many rows its scans decoded. Adaptive execution must be off."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(at) for at in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
