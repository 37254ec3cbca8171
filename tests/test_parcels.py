"""Test that parcels (serialized Arrow batches) preserve data and reduce the shuffled row count."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staymark.operators import digests, parcels
from staymark.operators.digests import Digest
from staymark.operators.features import learn_features
from staymark.operators.frames import small_table
from staymark.operators.packs import LOG_ROWS_SCHEMA, VISITS, deal_members, pack_members
from staymark.sources.tables import Bundle

ROWS = pa.record_batch(
    {
        "number": [0, None, -(2**63), 3, 2**63 - 1, 5],
        "text": ["skipped", "é", None, "", "a\x00b", "z"],
        "time": [None, datetime(1969, 1, 1), None, datetime(2025, 3, 4), None, None],
        "nothing": pa.nulls(6, pa.string()),
    }
)


def make_bundle(texts_df):
    """Build a bundle with one session, visit and claim per ``(member_id, text)`` row."""
    log_df = texts_df.selectExpr(
        "member_id",
        "timestamp_ntz '2025-01-02' AS event_ts",
        "date '2025-01-01' AS diagnosis_date",
        *[f"string(text) AS {name}" for name in ("url", "title", "icd_code")],
    )
    labels_df = (
        texts_df.select("member_id")
        .distinct()
        .selectExpr(
            "member_id",
            "date '2024-01-01' AS signup_date",
            "0 AS churn",
            "0 AS outreach",
        )
    )
    return Bundle(log_df, log_df, log_df, labels_df)


def test_parcels_round_trip_rows_by_destination_partition():
    batch = ROWS[1:]
    partition_ids = np.array([300, 0, 300, 7, 0])
    serialized = parcels.to_parcels(batch, partition_ids)
    assert serialized["destination"].to_pylist() == [0, 7, 300]
    assert serialized["rows"].to_pylist() == [2, 1, 2]
    for i, partition_id in enumerate([0, 7, 300]):
        [actual] = parcels.from_parcels([serialized.slice(i, 1)], batch.schema)
        assert actual.equals(batch.filter(partition_ids == partition_id))


def test_rebatching_limits_batch_size_without_dropping_rows(monkeypatch):
    monkeypatch.setattr(parcels, "PORTION_BYTES", 2 * ROWS.nbytes)
    assert list(map(len, parcels.rebatch_by_bytes([ROWS[:0], *[ROWS] * 5]))) == [
        12,
        12,
        6,
    ]


@pytest.mark.parametrize("stride", [1, 16, -1_000, 2**32])
def test_members_are_partitioned_evenly_for_any_id_stride(stride):
    members = [{"member_id": i * stride} for i in range(16_000)]
    [partitioned] = deal_members(
        [pa.RecordBatch.from_pylist(members, LOG_ROWS_SCHEMA)], tasks=16
    )
    assert partitioned["rows"].to_pylist() == pytest.approx([1_000] * 16, rel=0.15)


def test_log_rows_are_shuffled_in_batches(spark, monkeypatch):
    texts_df = spark.range(9_000, numPartitions=2).selectExpr(
        "id % 900 AS member_id", "id AS text"
    )

    def count_shuffled_rows(batches):
        yield pa.record_batch({"arrived": [sum(map(len, batches))]})

    monkeypatch.setattr(digests, "pack_members", count_shuffled_rows)
    monkeypatch.setattr(digests, "PACK_SCHEMA", "arrived long")
    task_counts = digests._build_packs(
        digests.log_rows(**make_bundle(texts_df).logs), 4
    ).collect()
    assert [row.arrived for row in task_counts] == [3 * 2] * 4


def test_packed_topic_and_chapter_extraction_matches_spark(spark):
    # Synthetic URLs and codes, including one with invalid UTF-8.
    texts = [
        None,
        "",
        ".",
        "/",
        "./",
        "a/b.c",
        "a.b/",
        "a.b//c",
        "a.b.c/d",
        "a.b/c.d/e",
    ]
    texts += [
        "\n.\n/\n",
        "https://a.test/Sleep?x=1/y",
        "é.x/ü/",
        "😀.a/😀b",
        "a.b/unknown",
    ]
    texts += [b"a.b/c\xffd/e"]
    bundle = make_bundle(
        small_table(spark, enumerate(texts), "member_id long, text binary")
    )
    expected_df, expected_vocab = learn_features(bundle, digest=Digest.of(bundle))
    actual_df, actual_vocab = learn_features(bundle, digest=Digest.packed(bundle))
    assert actual_vocab.summary == expected_vocab.summary
    assert (
        actual_df.orderBy("member_id").collect()
        == expected_df.orderBy("member_id").collect()
    )


def test_pack_contains_only_observed_terms():
    # Synthetic visit.
    visit = {"member_id": 1, "log": VISITS, "text": "https://a.test/sleep"}
    [pack] = pack_members(
        deal_members([pa.RecordBatch.from_pylist([visit], LOG_ROWS_SCHEMA)], tasks=1)
    )
    assert pack["terms"].to_pylist() == [[{"kind": "topic", "term": "sleep"}]]


def test_materialize_narrow_restores_batch_size_setting(spark):
    assert parcels.materialize_narrow(spark.range(3)).count() == 3
    assert spark.sparkContext.getLocalProperty(parcels.BATCH_BYTES_SETTING) is None
