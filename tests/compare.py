"""Helpers for comparing rows and inspecting query plans."""

import math
from numbers import Real

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from tilewright.schemas import TABLES


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of shuffle records written by its own plan."""

    def count_records_written(node):
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def run_sql(archive_dir, sql):
    """Run a DuckDB query over an archive's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _order(row):
    values = [value for value in row if not isinstance(value, list)]
    return [(v is not None, round(v, 1) if isinstance(v, float) else v) for v in values]


def _values_match(actual, expected, tolerance):
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, Real):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return False


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order. Floats may differ by ``tolerance``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected
    expected = [
        tuple(v.item() if isinstance(v, np.generic) else v for v in row)
        for row in expected
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        if not _values_match(actual_row, expected_row, tolerance):
            raise AssertionError(
                f"got {str(actual_row)[:600]}\nbut wanted {str(expected_row)[:600]}"
            )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows but wanted {len(expected)}"
