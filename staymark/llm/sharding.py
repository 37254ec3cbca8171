"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Adding
shards moves only the rows needed to rebalance, and only into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.llm.tables import packed
from staymark.operators.running import with_position

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, in about ``ln(num_shards)`` iterations per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the zero-based shard for column ``key``, hashed as a string. Null is a valid key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(F.xxhash64(F.col(key).cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in key order.

    Rows with equal keys, including nulls, share a shard and are ordered by content hash. Duplicate
    rows each get their own slot. The input partition id breaks ties, so neither a whole shard nor
    all duplicates of a row need to be sorted in one task. Empty input returns no rows.
    """
    sharded = _pack_with_shard(df, num_shards, key).withColumn(
        "content", F.xxhash64(F.to_json("row"))
    )
    numbered = with_position(
        sharded, ["key", "content", "origin"], "position", by=["shard"]
    )
    slot = (F.col("position") - 1).alias("slot")
    return numbered.select(*_row_columns_except(df, "shard", "slot"), "shard", slot)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and new ``grown_shard``."""
    shard_columns = {
        "shard": shard_for_key(key, num_shards),
        "grown_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_columns).filter(F.col("shard") != F.col("grown_shard"))


def write_shards(
    df: DataFrame, num_shards: int, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by key.

    Each shard is written by multiple tasks, and the rows of a hot key are also split across tasks.
    """
    repartitioned = _pack_with_shard(df, num_shards, key).repartitionByRange(
        "shard", "key", "origin"
    )
    ordered = repartitioned.sortWithinPartitions("shard", "key")
    ordered.select(*_row_columns_except(df, "shard"), "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _pack_with_shard(df: DataFrame, num_shards: int, key: str) -> DataFrame:
    return packed(
        df,
        shard=shard_for_key(key, num_shards),
        key=F.col(key),
        origin=F.spark_partition_id(),
    )


def _row_columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    return [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in excluded
    ]
