"""Match documents against a table of keys without shuffling every text.

A size-bounded Bloom filter rules out most rows before the shuffle, so only candidate matches go
through the exact join. If the keys exceed the filter's capacity, false positives increase and the
cost approaches that of a regular join, but the result is unchanged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.llm.tables import packed, stage_table

# The Bloom filter is a table of 64-bit words. Each key sets a few bits in a single word.
MAX_FILTER_WORDS = 4_000_000
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and definite non-matches for single-column ``keys``.

    ``keys`` is read twice, so it should be materialized.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(
        key_hash, F.lit(min(keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS))
    )
    bit_positions = [
        F.pmod(F.hash(key_hash, F.lit(seed)), F.lit(64))
        for seed in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    bloom_filter = stage_table(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    candidates = probed.filter(may_match)
    non_matches = probed.filter(~may_match)
    return candidates.select(df.columns), non_matches.select(df.columns)


def without(docs: DataFrame, excluded_keys: DataFrame, key: Column) -> DataFrame:
    """Anti-join ``docs`` with single-column ``excluded_keys`` on ``key``, leaving rows unchanged."""
    keys = stage_table(excluded_keys.toDF("key").distinct())
    candidates, non_matches = split_by_candidate_keys(packed(docs, key=key), keys)
    false_positives = candidates.join(keys.hint("merge"), "key", "left_anti")
    return non_matches.unionByName(false_positives).select("row.*")
