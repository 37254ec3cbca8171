"""Split large multiline CSV files at record boundaries so they can be read in parallel.

Spark reads a multiline CSV file in a single task, but can split plain text. A line with an odd
number of quotes opens or closes a field, so counting those lines finds blocks starting mid-record.
Each chunk is a regular CSV file with the original header and byte-identical records.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymark.sources.folders import Folder
from staymark.sources.workspace import materialize, resolve_output_folder

MAX_FILE_BYTES = 256 << 20
_MAX_HEADER_BYTES = 1 << 20

_HEADER = re.compile(rb'(?=[^\r\n]*\w)(?:[^"\r\n]|"[^"\r\n]*")+\r?(?=\n)')
# Match a record's first line with RFC 4180 quoting. Its last field may continue on the next line.
_OPENED = r'"(?:[^"]++|"")*+'
_LINE = rf'\A(?:(?:{_OPENED}"|[^",]*+),)*+(?:{_OPENED}(?:"\r?)?|[^",]*+)\z'

log = logging.getLogger(__name__)


def split_large_files(spark: SparkSession, path: str) -> list[str]:
    """Split large CSV files at ``path`` into chunks and return paths covering all records.

    A file is not split if it is compressed, is in a partition folder or has malformed quoting.
    """
    files = (
        spark.read.format("binaryFile")
        .load(str(path))
        .drop("content", "modificationTime")
    )
    is_large = (F.col("length") > MAX_FILE_BYTES) & F.col("path").rlike(r"(?i)\.csv\z")
    if files.columns != ["path", "length"] or not files.filter(is_large).count():
        return [str(path)]
    file_rows = files.select("path", is_large).collect()
    return [
        (needs_split and _split_file(spark, file)) or file
        for file, needs_split in file_rows
    ]


def _split_file(spark: SparkSession, file: str) -> str | None:
    """Write a file's chunks and return their folder, or None if record boundaries are ambiguous."""
    parent, _, name = file.rpartition("/")
    if header := _HEADER.match(
        Folder(spark, parent).first_bytes(name, _MAX_HEADER_BYTES)
    ):
        lines = spark.read.text(file, lineSep="\n").select(
            "value",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("is_odd"),
        )
        chunk_window = Window.partitionBy("piece").orderBy("block", "place")
        preceding_lines = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        open_quote = F.when(
            F.count_if("is_odd").over(preceding_lines) % 2 == 1, '"'
        ).otherwise("")
        is_malformed = ~F.concat(open_quote, "value").rlike(_LINE)
        chunked = _partition_by_piece(materialize(lines)).withColumn(
            "is_stray", is_malformed
        )
        chunked = chunked.withColumn("line_no", F.row_number().over(chunk_window))
        needs_header = (F.col("line_no") == 1) & (F.col("piece") > 0)
        prefix = F.when(
            needs_header, F.lit(header[0] + b"\n").cast("string")
        ).otherwise("")
        # An Observation would save a pass, but leaves the session unable to apply Spark ML models.
        if not chunked.filter("is_stray").count():
            folder = resolve_output_folder(spark, None)
            text_df = chunked.select(F.concat(prefix, "value"))
            text_df.write.option("maxRecordsPerFile", 0).text(folder, lineSep="\n")
            return folder
    log.warning("%s is not laid out as in RFC 4180, so one task reads it", file)
    return None


def _partition_by_piece(lines: DataFrame) -> DataFrame:
    """Repartition lines by ``piece``, the chunk of records that start in the same block."""
    blocks = lines.groupBy("block").agg(
        F.count_if("is_odd").alias("odd_lines"),
        F.coalesce(
            F.min(F.when(F.col("is_odd"), F.col("place"))), F.max("place")
        ).alias("closing"),
    )
    file_window = Window.orderBy("block")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered = blocks.withColumn("number", F.row_number().over(file_window) - 1)
    opening_block = F.max(F.when(F.col("odd_lines") > 0, F.col("number"))).over(
        preceding_blocks
    )
    starts_mid_record = F.sum("odd_lines").over(preceding_blocks) % 2 == 1
    blocks = materialize(
        numbered.withColumn("opener", F.when(starts_mid_record, opening_block))
    )
    chunk_id = F.coalesce(
        F.when(F.col("place") <= F.col("closing"), F.col("opener")), "number"
    )
    chunked = lines.join(F.broadcast(blocks), "block").withColumn("piece", chunk_id)
    return chunked.select(*lines.columns, "piece").repartitionById(
        blocks.count(), "piece"
    )
