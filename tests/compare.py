"""Compare query results as multisets of rows."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql).arrow())


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(f) for f in expected.schema
    ]
    assert_same_rows(actual, collect_rows(expected))


def assert_same_rows(result: DataFrame | pa.Table | list, expected: list) -> None:
    """Assert that the rows match, ignoring order.

    Vectors must match exactly. Scalar doubles use a tolerance because summation order can vary.
    """
    actual = result if isinstance(result, list) else collect_rows(result)
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"[:2000]


def plan_nodes(df: DataFrame) -> list[str]:
    """Return the operator names in the physical plan, starting from the root."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"^[ :+\-]*(?:\*\(\d+\) )?!?(\w+)", plan, re.MULTILINE)


def _describe_field(field: pa.Field) -> tuple[str, str]:
    return field.name, re.sub(r"\w+: | not null", "", str(field.type))


def _normalize_value(value):
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return "nan" if value != value else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float) and not math.isnan(left):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right or _normalize_value(left) == _normalize_value(right)


def _sort_key(row: tuple) -> tuple:
    exact_scalars = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_scalars), repr(
        [value[:64] for value in row if isinstance(value, list)]
    )
