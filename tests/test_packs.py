"""Test that packed and row-based digests produce identical member features."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from staymark.models.training import TrainingSet
from staymark.operators import digests
from staymark.operators.digests import Digest
from staymark.operators.features import learn_features, member_features
from staymark.operators.vocabulary import Vocabulary
from staymark.sources.tables import Bundle

HOT_MEMBER = -7


@pytest.fixture
def bundle(spark, monkeypatch):
    monkeypatch.setattr(digests, "BUSY_ROWS", 500)
    # Synthetic event logs.
    log_df = (
        spark.range(3_000, numPartitions=2)
        .selectExpr(
            f"CASE WHEN id % 3 = 0 THEN {HOT_MEMBER} WHEN id % 50 > 0 THEN id % 997 END AS member_id",
            "timestamp_ntz '1969-12-30' + make_dt_interval(0, nullif(id % 4, 0) * 19) AS event_ts",
            "'https://a.test/é' || id % 2 || '/' || nullif(id % 5, 0) AS url",
            "repeat('t', nullif(id % 7, 1)) AS title",
            "repeat(char(65 + id % 2), nullif(id % 5, 1)) AS icd_code",
        )
        .withColumn("diagnosis_date", F.to_date("event_ts"))
    )
    labels_df = spark.range(-9, 900).selectExpr(
        "id AS member_id",
        "date '1969-01-01' AS signup_date",
        "0 AS churn",
        "0 AS outreach",
    )
    return Bundle(
        *[log_df.filter(f"NOT member_id % {n} <=> 1") for n in (2, 3, 5)], labels_df
    )


def collect_sorted_by_member(df):
    return sorted(df.collect(), key=lambda row: row.member_id)


def test_packing_preserves_features_and_skips_only_hot_and_null_keys(bundle):
    unpacked = Digest.of(bundle)
    packed = Digest.packed(bundle)
    assert {row.member_id for row in packed.rows.collect()} == {HOT_MEMBER, None}
    expected_df, expected_vocab = learn_features(bundle, digest=unpacked)
    actual_df, actual_vocab = learn_features(bundle, digest=packed)
    assert actual_vocab.summary == expected_vocab.summary
    assert collect_sorted_by_member(actual_df) == collect_sorted_by_member(expected_df)

    subset = Vocabulary.learn(expected_vocab.terms.filter("term_no % 2 = 0"))
    actual_df, expected_df = (
        member_features(bundle, subset, digest=d) for d in (packed, unpacked)
    )
    assert collect_sorted_by_member(actual_df) == collect_sorted_by_member(expected_df)


def test_falls_back_to_row_digest_when_hot_key_limit_is_exceeded(bundle, monkeypatch):
    monkeypatch.setattr(digests, "MAX_BUSY_ACCOUNTS", 1)
    assert Digest.packed(bundle).packs is None


def test_training_set_uses_packed_digest(bundle, monkeypatch):
    monkeypatch.setattr(Digest, "packed", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        TrainingSet.of(bundle)
