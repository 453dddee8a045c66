"""Compare tables ignoring row order. Doubles use a tolerance; other values must match exactly."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan after an action on this DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query with each table in `folder` as a view. Return column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    columns, expected = run_sql(sql, folder)
    assert df.columns == columns
    actual = collect_rows(df)
    assert_same_rows(actual, expected)
    assert _get_value_types(columns, actual) == _get_value_types(columns, expected)


def _get_value_types(columns: list[str], rows: list[tuple]) -> dict[str, set[type]]:
    """Return each column's value types, since ints, decimals and doubles can compare equal."""
    return {name: set(map(type, values)) for name, values in zip(columns, zip(*rows))}


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if Counter(actual).items() == Counter(expected).items():
        return
    actual_groups = _group_doubles_by_key(actual)
    expected_groups = _group_doubles_by_key(expected)
    count_diff = Counter({key: len(rows) for key, rows in actual_groups.items()})
    count_diff.subtract({key: len(rows) for key, rows in expected_groups.items()})
    unexpected = list(+count_diff)[:3]
    missing = list(-count_diff)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
    for key, rows in actual_groups.items():
        for actual_doubles, expected_doubles in zip(
            sorted(rows), sorted(expected_groups[key])
        ):
            if actual_doubles != expected_doubles:
                assert actual_doubles == pytest.approx(
                    expected_doubles, rel=1e-9, abs=1e-7
                ), key


def _group_doubles_by_key(rows: Iterable[Sequence]) -> dict[tuple, list[tuple]]:
    grouped = defaultdict(list)
    for row in rows:
        key = tuple(float if isinstance(value, float) else value for value in row)
        grouped[key].append(tuple(value for value in row if isinstance(value, float)))
    return grouped
