"""Helpers for reading corpus tables, staging intermediate results and building row keys."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.sources.workspace import resolve_output_folder

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Rows can be megabytes long, so check sizes from the first row and keep row groups small.
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless it is already configured.

    By default a batch of texts can reach 64 MB, and each task holds several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text`` for Python tasks, and limit the Arrow batch size."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def doc_key() -> Column:
    """Build a non-null row key from the document id and a hash of the text."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    )


def stage_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, by default in the shared directory, and read it back.

    Unlike a checkpoint, this allows column pruning in downstream steps.
    """
    path = resolve_output_folder(df.sparkSession, path)
    df.write.options(**_STAGING_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed_table(df: DataFrame, key: str) -> DataFrame:
    """Like ``stage_table``, but bucketed to avoid a shuffle when joining or grouping on ``key``."""
    spark = df.sparkSession
    table_name = f"staymark_{uuid4().hex}"
    writer = df.write.options(
        path=resolve_output_folder(spark, None), **_STAGING_OPTIONS
    )
    writer.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        table_name, "parquet"
    )
    table = spark.table(table_name)
    # The plan retains the bucketing, and dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE {table_name}")
    return table


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_work(work_items: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition small rows that are expensive to process, such as file ranges, across tasks."""
    row_count = work_items.count()
    parallelism = work_items.sparkSession.sparkContext.defaultParallelism
    return work_items.repartition(
        max(row_count // rows_per_task, min(row_count, parallelism), 1)
    )


def hash_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Sample at most ``size`` rows with the lowest values of the 64-bit ``row_hash``.

    Prefilters to about twice that many rows; otherwise every partition would send ``size`` rows.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def packed(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_columns`` without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` per id. Only 0 and 1 are valid, and conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
