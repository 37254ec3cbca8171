"""Test that the Bloom filter lets most rows skip the join and preserves results when saturated."""

import pytest
from pyspark.sql import functions as F

from staymark.llm import sifting
from staymark.llm.tables import hash_sample


def test_bloom_filter_has_few_false_positives(spark):
    candidates_df, unmatched_df = sifting.split_by_candidate_keys(
        spark.range(20_000), spark.range(2_000)
    )
    assert unmatched_df.agg(F.min("id")).first()[0] >= 2_000
    assert 20_000 - unmatched_df.count() == candidates_df.count() < 2_200


@pytest.mark.parametrize("filter_words", [1, sifting.MAX_FILTER_WORDS])
def test_anti_join_removes_exactly_the_matching_rows(spark, monkeypatch, filter_words):
    monkeypatch.setattr(sifting, "MAX_FILTER_WORDS", filter_words)
    remaining_df = sifting.without(
        spark.range(3_000), spark.range(0, 3_000, 2), F.col("id")
    )
    assert sorted(row.id for row in remaining_df.collect()) == list(range(1, 3_000, 2))


def test_hash_sample_returns_rows_with_lowest_hashes(spark):
    df = spark.range(50_000)
    hash_col = F.xxhash64("id")
    assert (
        hash_sample(df, hash_col, 40).collect()
        == df.orderBy(hash_col).limit(40).collect()
    )
