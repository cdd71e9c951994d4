"""Helpers for comparing Spark results with reference SQL and brute-force implementations."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from zonetrail.sources.tables import ALL_TABLES
from zonetrail.sql import build_statement


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(build_statement(name)).to_arrow_table()


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = (
        sorted(actual, key=_sort_key)
        if isinstance(actual, list)
        else collect_sorted_rows(actual)
    )
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def haversine_km(a, b) -> float:
    """Return the haversine distance in km between two (latitude, longitude) pairs."""
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(hav)))


def parquet_file_mtimes(directory) -> dict[str, int]:
    """Map the relative path of each Parquet part file under ``directory`` to its modification time."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in Path(directory).rglob("part-*.parquet")
    }


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_metrics(df, metric_name: str) -> list[int]:
    """Return a metric from each operator that reports it. Collect ``df`` first, with adaptive execution disabled."""
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return values


def assert_no_cross_joins(df) -> str:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    return plan


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so floating-point error rarely affects row order."""
    exact_keys = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return [
        *exact_keys,
        *(round(value, 7) for value in row if isinstance(value, float)),
    ]


def _values_match(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b
