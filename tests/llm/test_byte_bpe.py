"""Test byte-level BPE against tiktoken and verify the encode/decode round trip."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from staymark.llm import arrays, byte_bpe, jobs
from staymark.llm.tokenising import resolve_tokenizer_path
from staymark.operators.frames import small_table
from tests.llm.support import documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, read_rows

RANKS = byte_bpe.read_ranks(resolve_tokenizer_path(jobs.RANK_FILE))
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@pytest.mark.parametrize("block_bytes", [600, arrays.BLOCK_BYTES])
def test_edge_cases_match_tiktoken_and_round_trip(spark, block_bytes):
    unicode_text = "".join(
        f"{chr(code_point)}a {chr(code_point)}" for code_point in range(1, 0x3100)
    )
    rows = [
        *make_edge_case_docs(),
        (9, unicode_text),
        *[(doc_id, generate_text(doc_id)) for doc_id in range(10, 30)],
    ]
    encoded = byte_bpe.encode(documents(spark, rows), RANKS, block_bytes=block_bytes)
    expected = [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    with_name_collision = encoded.withColumn("decoded", encoded.doc_id)
    assert_same_rows(byte_bpe.decode(with_name_collision, RANKS).collect(), expected)


def test_splitting_matches_tiktoken_for_all_code_points(spark):
    code_points = [
        code_point
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = (
        code_points[start : start + 256] for start in range(0, len(code_points), 256)
    )
    rows = [
        (chunk[0], "".join(f"a{chr(code_point)}'s " for code_point in chunk))
        for chunk in chunks
    ]
    encoded = byte_bpe.encode(documents(spark, rows, partitions=8), RANKS).toArrow()
    actual = dict(
        zip(encoded["doc_id"].to_pylist(), encoded["ids"].to_numpy(), strict=True)
    )
    assert [
        doc_id
        for doc_id, text in rows
        if actual[doc_id].tolist() != REFERENCE_ENCODING.encode_ordinary(text)
    ] == []


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aeinrstüé", min_size=1, max_size=60))
def test_merge_matches_tiktoken(word):
    assert byte_bpe.merge(word.encode(), RANKS) == REFERENCE_ENCODING.encode_ordinary(
        word
    )


def test_encode_shuffles_only_words(spark, capsys):
    byte_bpe.encode(documents(spark, [(1, "a text")]), RANKS).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert not spark.catalog.listTables()


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    assert (
        byte_bpe.decode(small_table(spark, [(None,)], "ids array<int>"), RANKS).first()[
            1
        ]
        == b""
    )
    with pytest.raises(PythonException, match="not in the rank file"):
        byte_bpe.decode(
            small_table(spark, [([10**6],)], "ids array<int>"), RANKS
        ).collect()


def test_round_trip_job_returns_expected_digests_on_sample_data(spark, tiny_dir):
    expected = []
    for doc_id, text, *_ in read_rows(tiny_dir, "documents"):
        token_ids = np.array(REFERENCE_ENCODING.encode_ordinary(text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids.tobytes(), text.encode())
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(jobs.byte_bpe_round_trip(spark, tiny_dir).collect(), expected)
