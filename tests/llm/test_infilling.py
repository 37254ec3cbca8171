"""Test fill-in-the-middle against a string-slicing reference and verify lossless round trips."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staymark.llm.infilling import InfillingConfig, restore_text, rotate, with_examples
from tests.llm.support import documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows


def reference_infilling_example(doc_id, text, rate_pct=50):
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= rate_pct:
        return text, "plain", len(units), None, None
    low, high = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if hashes[3] % 100 < 80:
        return (
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            "spm",
            len(units),
            len(prefix),
            len(middle),
        )
    return (
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        "psm",
        len(units),
        len(prefix),
        len(middle),
    )


@pytest.mark.parametrize("rate_pct", [50, 100])
def test_edge_cases_match_reference_and_round_trip(spark, rate_pct):
    rows = [
        *make_edge_case_docs(),
        *[(i, generate_text(i, i % 7)) for i in range(10, 70)],
        (70, "a <M> b"),
    ]
    docs = documents(spark, rows).withColumn("example", F.lit("extra"))
    examples = with_examples(docs, InfillingConfig(rate_pct=rate_pct))
    assert examples.columns == docs.columns

    actual_df = examples.select(
        "doc_id", "example.*", restore_text("example.text", "example.form")
    )
    expected = [
        (doc_id, *reference_infilling_example(doc_id, text or "", rate_pct), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(actual_df.collect(), expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@settings(max_examples=500, deadline=None, database=None)
@given(st.integers(-(2**63), 2**63 - 1), st.text("<>PSM \n\x1cé😀", max_size=30))
def test_text_with_partial_sentinels_round_trips(doc_id, text):
    config = InfillingConfig(rate_pct=100)
    example = config.rearrange(doc_id, text.encode())
    assert example == reference_infilling_example(doc_id, text, 100)
    assert config.restore(example.text.encode(), example.form) == text


@pytest.mark.parametrize(
    "start, pivot", [(0, 0), (0, 1), (7, 150_000), (9, 9), (3, 307_200)]
)
def test_rotate_swaps_two_blocks_in_place(start, pivot):
    data = bytes(range(256)) * 1_200
    buffer = bytearray(data)
    with memoryview(buffer) as view:
        rotate(buffer, start, pivot)
        assert view == data[:start] + data[pivot:] + data[start:pivot]


def test_custom_sentinels_are_accepted_unless_they_can_overlap():
    config = InfillingConfig(
        rate_pct=100, spm_pct=0, sentinels=("<|前|>", "<|middle|>", "<|s|>")
    )
    example = config.rearrange(1, generate_text(1).encode())
    assert re.findall(r"<\|(.+?)\|>", example.text) == ["前", "s", "middle"]
    assert config.restore(example.text.encode(), "psm") == generate_text(1)
    for sentinels in [("<a>", "<a>", "<b>"), ("##", "<m>", "<s>"), ("", "<m>", "<s>")]:
        with pytest.raises(ValueError, match="can overlap"):
            InfillingConfig(sentinels=sentinels)
