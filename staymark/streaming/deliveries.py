"""Streaming job that loads CSV deliveries into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.operators import deliveries
from staymark.operators.deliveries import LINE_KEY
from staymark.operators.frames import concurrently, filter_by_values, union_all
from staymark.sources.schemas import CSV_NAMES
from staymark.sources.stored import AppendOnlyTable, StoredTable
from staymark.sources.workspace import materialize, resolve_output_folder
from staymark.streaming.runner import (
    batch_commit_metadata,
    is_batch_pending,
    read_stream,
    run_stream,
)

_FILE_KEY = ["drop_id", "file_name"]


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Load incoming CSV lines exactly once into eight typed tables; return the per-file ledger."""
    folder = f"{resolve_output_folder(spark, output_dir)}/csv_ingest"
    lines = deliveries.lines_of(
        read_stream(spark, data_dir, "csv_lines"), list(CSV_NAMES)
    )
    loader = DeliveryLoader(spark, folder)
    run_stream(lines, loader, folder, poll_interval)
    return loader.ledger.read()


class DeliveryLoader:
    """Micro-batch handler that deduplicates, parses and loads delivered lines.

    Each line is logged in a receipts table, so duplicates are detected however late they arrive.
    Receipts are committed after the typed tables, so a replayed batch treats the same lines as new.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = {
            name: AppendOnlyTable(spark, f"{folder}/{name}") for name in CSV_NAMES
        }
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self.ledger = StoredTable(spark, f"{folder}/ledger")
        self._receipts = AppendOnlyTable(
            spark, f"{folder}/receipts", partition_by="drop_id"
        )

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._receipts, batch_id):
            self._load(lines, batch_id)
        if is_batch_pending(self.ledger, batch_id):
            receipts = filter_by_values(self._receipts.read(), "drop_id", lines)
            self.ledger.upsert(
                _summarize_receipts(receipts),
                _FILE_KEY,
                batch_commit_metadata(batch_id),
            )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        unique_lines = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
        unique_lines = materialize(self._mark_repeats(unique_lines, lines))
        is_new_record = ~F.col("is_repeat") & ~deliveries.is_skipped()
        parsed = materialize(
            deliveries.parse_lines(unique_lines.filter(is_new_record), list(CSV_NAMES))
        )

        outputs = {
            self.tables[name]: deliveries.accepted(parsed, name) for name in self.tables
        }
        outputs[self.quarantine] = deliveries.rejected(parsed)
        append_tasks = [
            partial(table.append, df, batch_commit_metadata(batch_id))
            for table, df in outputs.items()
            if is_batch_pending(table, batch_id)
        ]
        concurrently(lines.sparkSession, append_tasks)

        skip_outcome = F.when(F.col("is_repeat"), "repeated").otherwise("skipped")
        parse_outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
        receipts = union_all(
            [
                unique_lines.filter(~is_new_record).withColumn("outcome", skip_outcome),
                parsed.withColumn("outcome", parse_outcome),
            ]
        ).select(*LINE_KEY, "copies", "outcome", "member_id")
        self._receipts.append(receipts, batch_commit_metadata(batch_id))

    def _mark_repeats(self, unique_lines: DataFrame, lines: DataFrame) -> DataFrame:
        if not self._receipts.exists:
            return unique_lines.withColumn("is_repeat", F.lit(False))
        existing_receipts = filter_by_values(self._receipts.read(), "drop_id", lines)
        first_receipts = existing_receipts.filter(F.col("outcome") != "repeated")
        seen_keys = first_receipts.select(*LINE_KEY, F.lit(True).alias("is_repeat"))
        return unique_lines.join(seen_keys, list(LINE_KEY), "left").fillna(
            False, "is_repeat"
        )


def _summarize_receipts(receipts: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    return receipts.groupBy(*_FILE_KEY).agg(
        F.sum("copies").alias("received_rows"),
        (F.sum("copies") - F.count_if(outcome != "repeated")).alias("repeated_rows"),
        *[
            F.count_if(outcome == name).alias(f"{name}_lines")
            for name in ("skipped", "rejected", "loaded")
        ],
        F.count_distinct(F.when(outcome == "loaded", F.col("member_id"))).alias(
            "members"
        ),
    )
