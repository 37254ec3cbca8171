"""Read clean CSV exports as typed tables, and malformed ones as numbered raw lines."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from staymark.functions.csv_fields import cast_or_fail, null_if_missing
from staymark.operators.frames import quoted, union_all
from staymark.operators.running import with_position
from staymark.sources.csv_pieces import split_large_files
from staymark.sources.schemas import BUNDLE_SCHEMAS, SCHEMAS, csv_name

# Formats inferred as numeric. Stricter than Spark's casts, which also accept 12D or 0x1p3.
_NUMERIC_PATTERNS = {
    LongType(): r"[+-]?[0-9]+",
    DoubleType(): r"[+-]?(?![0-9]{19,}\z)(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_cols: Collection[str] = (),
    keep_extra: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files by header name, accepting ``timestamp`` as an alias for ``event_ts``.

    A record with the wrong field count or an unparseable value fails the job, regardless of later
    projections or filters. Missing ``optional_cols`` are filled with nulls. With ``keep_extra``,
    columns outside ``schema`` are appended, as numbers if all their values are numeric and as
    strings otherwise. The job also fails if the files in a folder have different headers.

    Quoted fields may contain line breaks, so large files are first copied into chunks for parallel
    reads. If no field contains one, disable ``multi_line`` so Spark splits files without a copy.
    """
    reader = spark.read.options(
        columnPruning=False, multiLine=multi_line, mode="FAILFAST"
    )
    paths = split_large_files(spark, path) if multi_line else path
    raw_df = reader.csv(paths, header=True, escape='"', enforceSchema=False)
    if "event_ts" in schema.names:
        raw_df = raw_df.withColumnRenamed("timestamp", "event_ts")
    missing_cols = [name for name in schema.names if name not in raw_df.columns]
    if missing_required := [name for name in missing_cols if name not in optional_cols]:
        raise ValueError(f"{path} lacks the columns {missing_required}")
    for name in missing_cols:
        raw_df = raw_df.withColumn(name, F.lit(None).cast("string"))
    extra_cols = [
        name for name in raw_df.columns if keep_extra and name not in schema.names
    ]
    return cast_columns(
        raw_df, StructType([*schema, *_infer_schema(raw_df, extra_cols)])
    )


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``, failing on unparseable values."""
    casts = {
        name: cast_or_fail(
            null_if_missing(df[quoted(name)]), schema[name].dataType, name
        )
        for name in schema.names
    }
    parsed_cols = [
        col for name, col in casts.items() if schema[name].dataType != StringType()
    ]
    # Always true, but forces every cast to be evaluated. The partition id makes the predicate
    # nondeterministic, so Spark cannot optimize it away or push a later filter below it.
    force_casts = F.hash(F.spark_partition_id(), *parsed_cols).bitwiseOR(F.lit(1)) != 0
    return df.filter(force_casts).select(
        *[col.alias(name) for name, col in casts.items()]
    )


def _infer_schema(df: DataFrame, columns: Sequence[str]) -> StructType:
    """Infer each column's type as the first of long, double and string that fits all its values."""
    types = [*_NUMERIC_PATTERNS, StringType()]

    def infer_type_index(name: str) -> Column:
        value = null_if_missing(df[quoted(name)])
        candidates = [
            F.when(
                value.rlike(rf"\A{pattern}\z") & value.try_cast(data_type).isNotNull(),
                i,
            )
            for i, (data_type, pattern) in enumerate(_NUMERIC_PATTERNS.items())
        ]
        return F.max(
            F.coalesce(*candidates, F.when(value.isNotNull(), len(candidates)))
        )

    type_indices = df.agg(*map(infer_type_index, columns)).first() if columns else []
    return StructType(
        list(map(StructField, columns, [types[i or 0] for i in type_indices]))
    )


def read_export_lines(
    spark: SparkSession, export_dir: str, split: str, drop_id: int = 1
) -> DataFrame:
    """Read one bundle's CSV files as ``(drop_id, file_name, line_no, line_text)`` rows.

    Large files are read in parallel blocks. Line numbers are derived from the block offset and
    the line's position within the block.
    """
    file_dfs = [
        spark.read.text(f"{export_dir}/{csv_name(split, table)}").select(
            F.lit(drop_id).cast("long").alias("drop_id"),
            F.lit(csv_name(split, table)).alias("file_name"),
            F.col("value").alias("line_text"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
        )
        for table in BUNDLE_SCHEMAS
    ]
    lines = with_position(
        union_all(file_dfs), ["block", "place"], "line_no", by=["file_name"]
    )
    return lines.select(*SCHEMAS["csv_lines"].names)
