"""General DataFrame helpers, including size checks for collects and broadcasts."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from staymark.sources.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
MAX_CONCURRENT_ACTIONS = 10
HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000_000
MAX_FILTER_VALUES = 1_000_000


class TableSize(NamedTuple):
    """A table's row count and the total bytes in its string and array columns."""

    rows: int
    text_bytes: int


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Backtick-quote a column name so that ``select`` treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def quoted_columns(rows: DataFrame) -> list[str]:
    """Return all column names, backtick-quoted."""
    return list(map(quoted, rows.columns))


def require_distinct_names(*names: str) -> None:
    """Raise ``ValueError`` if the output column names contain duplicates, ignoring case."""
    counts = Counter(name.lower() for name in names)
    if duplicates := [name for name, count in counts.items() if count > 1]:
        raise ValueError(
            f"the result would have the columns {duplicates} twice; rename them first"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(rows: Iterable[Sequence[Column]]) -> Column:
    """Explode each input row into the given ``rows``, which must share the same column names."""
    return F.inline(F.array(*[F.struct(*columns) for columns in rows]))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one row with the name of each true condition."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*names)))


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reads start no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising instead of truncating if ``max_rows`` is exceeded."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return collected


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on ``keys`` to reduce a later shuffle, if they are small enough to broadcast.

    This is only an optimization: with too many keys nothing is dropped, so callers must still join.
    """
    if keys.count() > MAX_BROADCAST_ROWS:
        return rows
    return rows.join(F.broadcast(keys), keys.columns, "left_semi")


def filter_by_values(rows: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Keep rows whose day or delivery ``column`` is in ``values_df``, using a pushdown filter."""
    values = collect_bounded(
        values_df.select(column).distinct(), MAX_FILTER_VALUES, f"of {column}"
    )
    return rows.where(F.col(column).isin([value for (value,) in values]))


def measure_table(df: DataFrame) -> TableSize:
    """Compute the ``TableSize`` of a DataFrame in one pass."""
    var_length_cols = [
        f.name for f in df.schema if isinstance(f.dataType, StringType | ArrayType)
    ]
    row_text = F.concat_ws(
        "", *[F.col(quoted(name)).cast("string") for name in var_length_cols]
    )
    return TableSize(
        *df.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length(row_text)))).first()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    size: TableSize | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``, whose join keys may be skewed.

    The lookup table is broadcast if it is within the row and byte limits. Otherwise hot keys are
    salted: their rows are distributed across tasks by ``spread_by``, and the matching lookup rows
    are replicated. The lookup table is materialized and measured first; if it is already
    materialized, pass its ``size`` to skip this step.
    """
    on = list(on)
    if size is None:
        lookup_df = materialize(lookup_df)
        size = measure_table(lookup_df)
    if size.rows <= max_broadcast_rows and size.text_bytes <= MAX_BROADCAST_TEXT_BYTES:
        return rows.join(F.broadcast(lookup_df), on, how)

    key_hash = F.xxhash64(*[F.col(name).cast("string") for name in on])
    required_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    salts_per_key = rows.groupBy(key_hash.alias("_key_hash")).agg(required_salts)
    hot_keys = materialize(salts_per_key.orderBy(F.desc("_salts")).limit(HOT_KEYS))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        keyed = df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return keyed.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
