"""Test binary token files: encoding, document ordering and lossless round trips."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from staymark.llm import arrays, jobs, stream_vbyte
from staymark.llm.token_files import read_token_files, write_token_files
from staymark.llm.tokenising import TextEncoder, resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, read_rows

TOKENIZER_FILE = resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = TextEncoder(REFERENCE_TOKENIZER.to_str(), end_id=1)


def reference_token_ids(text, tokenizer=REFERENCE_TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_stream_vbyte_produces_expected_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 256, 65_536, 2**24, 255]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips_uint32_values(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ast'.,<|>İΣ̸́é 1\n\x1c"), min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, counts = ENCODER.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == [
        reference_token_ids(text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(arrays, "MAX_REMEMBERED_WORDS", 150)
    for seed in range(5):
        assert ENCODER.encode(pa.array([generate_text(seed)]))[
            0
        ].tolist() == reference_token_ids(generate_text(seed))


def test_whitespace_preserving_tokenizer_encodes_full_text():
    bpe_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    ids, _ = TextEncoder(bpe_tokenizer.to_str(), end_id=1).encode(
        pa.array(["two  spaces\n"])
    )
    assert ids.tolist() == reference_token_ids("two  spaces\n", bpe_tokenizer)


@pytest.mark.usefixtures("cluster_like")
def test_edge_cases_round_trip_in_id_order_and_corruption_is_detected(spark, tmp_path):
    rows = [*make_edge_case_docs(), *[(i, generate_text(i)) for i in range(10, 40)]]
    output_dir = tmp_path / "a b"
    write_token_files(
        documents(spark, rows), output_dir, TOKENIZER_FILE, end_id=1, frame_bytes=2_000
    )
    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert_same_rows(
        [(r.doc_id, r.ids) for r in stored],
        [(doc_id, reference_token_ids(t)) for doc_id, t in rows],
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    *offsets, _ = np.cumsum([0, *[len(row.ids) for row in stored]])
    assert [row.start for row in stored] == offsets

    token_counts = Counter(token_id for row in stored for token_id in row.ids)
    ranks = (
        spark.read.parquet(str(output_dir / "ranks"))
        .filter("uses > 0")
        .orderBy("rank")
        .collect()
    )
    assert [row[1:] for row in ranks] == sorted(
        token_counts.items(), key=lambda kv: (-kv[1], kv[0])
    )

    first_file, *other_files = sorted(Path(output_dir, "tokens").iterdir())
    assert other_files
    first_file.write_bytes(first_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged frame"):
        read_token_files(spark, output_dir).collect()


def test_job_reports_expected_checksums_for_sample(spark, tiny_dir):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_rows(tiny_dir, "documents")):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(jobs.token_file_export(spark, tiny_dir).collect(), expected)
