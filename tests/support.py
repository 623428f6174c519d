"""Test helpers for building small tables and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.sources import filesystem, schemas

# Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

INPUT_TABLES = (
    schemas.APPLICATIONS,
    schemas.CANDIDATES,
    schemas.STAGE_TRANSITIONS,
    *schemas.DEVELOPER_TABLES,
    *schemas.RESPONSE_TABLES,
    schemas.RESUMES,
    schemas.RESUME_FILES,
    schemas.SKILL_TAXONOMY,
    schemas.SOURCED_DEVELOPERS,
    schemas.TALENT_POOL_RESUMES,
)


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_df(spark, table, rows):
    """Build a DataFrame from dicts using the table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def add_source_file(folder, table, rows):
    """Add a Parquet file to a table in ``folder``, simulating the upstream system."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    pq.write_table(_to_arrow_table(table, rows), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)
    return str(folder)


def write_parquet_file(path, table, rows, **options):
    """Write rows to a Parquet file at an arbitrary path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "wb") as file:
        pq.write_table(_to_arrow_table(table, rows), file, **options)


def reset_run_state():
    """Clear the library's in-memory record of the folders it created, simulating a new process."""
    filesystem._finished.clear()
    filesystem._published.clear()


def read_parquet_rows(folder, table):
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def records(result):
    return result.toArrow().to_pylist()


def collect_tuples(result, *columns):
    return [tuple(row.values()) for row in records(result.select(*columns or "*"))]


def collect_as_map(result, key, *columns):
    """Collect a DataFrame as a dict from a unique key to a column value, or a tuple of several."""
    rows = collect_tuples(result, key, *columns)
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(mapping) == len(rows), f"{key} is not unique"
    return mapping


def sql_records(folder, query):
    """Run a DuckDB query against the tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def _sort_key(row):
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_floats), [
        value for value in row.values() if isinstance(value, float)
    ]


def assert_same_records(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(expected_row)
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_scales(df):
    """Assert the plan has no cross join, per-row Python UDF, or full shuffle to one partition."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node or "LocalLimit" in child_node
