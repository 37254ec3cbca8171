"""Test helpers for writing small input tables and comparing results."""

import importlib.util
import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from staymark.session import build_session, local_settings
from staymark.sources.folders import Folder
from staymark.sources.schemas import SCHEMAS

# Force the query plans used for large data and a time zone with DST. Neither may affect results.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}

# Maps DuckDB column types to Spark SQL type names.
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def build_quiet_session(scratch_dir):
    """Build a local SparkSession that logs only errors."""
    local_conf = local_settings(cores=8, scratch_dir=scratch_dir)
    session = build_session({**local_conf, "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    return session


def add_rows(data_dir, table_name, rows):
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables, leaving unspecified ones empty."""
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read an input table as a list of tuples."""
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return [tuple(record.values()) for record in table.to_pylist()]


def read_pandas(data_dir, table_name):
    """Read an input table as a pandas DataFrame."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pandas()


def run_sql_to_pandas(data_dir, sql):
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def read_stored(spark, path):
    """Read a stored table as plain Parquet, as an external consumer would."""
    return spark.read.parquet(str(path))


def read_outreach_list(spark, output_dir):
    """Read a job's outreach list as plain CSV, as an external consumer would."""
    schema = "member_id long, rank long, churn_probability double"
    return spark.read.csv(
        f"{output_dir}/outreach_list", schema, header=True, enforceSchema=False
    )


def get_job_sql(job):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(data_dir, sql):
    """Query the input tables with DuckDB and return ``(name, Spark type)`` pairs and the rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
    columns = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema_rows
    ]
    return columns, connection.execute(sql).fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    columns, rows = run_sql(data_dir, sql)
    assert result_df.dtypes == columns, f"{result_df.dtypes} != {columns}"
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every churner with every non-churner."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(table_name, skip=0):
    """Inject a failure between a table's data write and its commit, and expect the job to fail."""
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder, name, text):
        if Path(folder.path).name == table_name and next(commit_counter) >= skip:
            raise Stopped("stopped on purpose")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(
            (Stopped, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
