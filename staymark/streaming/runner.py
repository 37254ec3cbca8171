"""Read tables as streams and apply each micro-batch to stored tables exactly once.

Each stored table records its last committed batch ID. When Spark replays a batch after a restart,
it is applied only to the tables that have not yet committed it.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staymark.operators.frames import small_table
from staymark.sources.folders import Folder
from staymark.sources.schemas import SCHEMAS
from staymark.sources.stored import AppendOnlyTable, CommitMetadata, StoredTable
from staymark.sources.workspace import materialize

MAX_BYTES_PER_BATCH = 64 * 2**30

BatchHandler = Callable[[DataFrame, int], None]

# Batch ID used to initialise tables. It precedes Spark's first micro-batch, which has ID 0.
SETUP_BATCH = -1


def read_stream(
    spark: SparkSession, data_dir: str, name: str, whole: bool = False
) -> DataFrame:
    """Stream ``<name>.parquet``, either a single file or a folder that receives new files.

    Micro-batch size is capped unless ``whole`` is set, which keeps files that arrived together
    in the same batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if not whole:
        reader = reader.options(maxBytesPerTrigger=MAX_BYTES_PER_BATCH)
    # The file source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    poll_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run ``handler`` on all new data since the last checkpoint in ``folder``, then return.

    With a ``poll_interval`` such as ``"5 minutes"``, keep running until stopped instead.
    """
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    # Create empty tables if no data has ever arrived; otherwise this is treated as a replay.
    handler(small_table(stream.sparkSession, [], stream.schema.toDDL()), SETUP_BATCH)


def run_until_caught_up(
    stream: DataFrame, handler: BatchHandler, folder: str, output_mode: str
) -> None:
    """Run a watermarked stream with ``run_stream`` until all output that is due has been emitted.

    A watermark takes effect in the micro-batch after the one that advanced it. Spark runs a no-data
    batch for this, but skips it if the job stops just before. Each call therefore adds its own
    empty file to the stream to guarantee at least one batch.
    """
    spark = stream.sparkSession
    trigger_folder = Folder(stream.sparkSession, f"{folder}/starts")
    no_data_batches_enabled = (
        spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "true"
    )
    for _ in range(1 if no_data_batches_enabled else 2):
        trigger_folder.publish_text(uuid4().hex, "")
        empty_stream = spark.readStream.schema(stream.schema).json(trigger_folder.path)
        run_stream(stream.union(empty_stream), handler, folder, output_mode=output_mode)


def upsert_running_totals(
    totals: DataFrame, key: Sequence[str], folder: str, poll_interval: str | None = None
) -> DataFrame:
    """Run a stateful aggregation and upsert the changed rows into the ``current`` table."""
    table = StoredTable(totals.sparkSession, f"{folder}/current")
    run_stream(
        totals,
        make_upsert_handler(table, key),
        folder,
        poll_interval,
        output_mode="update",
    )
    return table.read()


def make_upsert_handler(table: StoredTable, key: Sequence[str]) -> BatchHandler:
    """Return a batch handler that upserts the output of a stateful stream into ``table``."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        # The state store advances only if every batch, including replays, is fully evaluated.
        updates = materialize(updates)
        if is_batch_pending(table, batch_id) and not (
            table.exists and updates.isEmpty()
        ):
            table.upsert(updates, key, batch_commit_metadata(batch_id))

    return upsert_batch


def is_batch_pending(table: StoredTable | AppendOnlyTable, batch_id: int) -> bool:
    """Return whether this micro-batch has yet to be committed to ``table``."""
    return not table.exists or table.notes["batch_id"] < batch_id


def batch_commit_metadata(batch_id: int) -> CommitMetadata:
    """Return the metadata that marks a micro-batch as committed."""
    return {"batch_id": batch_id}
