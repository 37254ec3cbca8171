"""Compare the block-based separator scan with a sequential scan of each file."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from staymark.llm.token_counts import count_tokens
from tests.support import assert_same_rows

END = 257
FILES = {
    "plain.bin": [5, 6, END, 7, END],
    "empty documents.bin": [END, END, END],
    "unterminated.bin": [5, END, *[6] * 30],
    "no_separator.bin": [1, 256] * 20,
    "ends_on_block_edges.bin": [*[5] * 7, END, END, *[5] * 6, END],
    "empty.bin": [],
    "nested/long.bin": [
        *[9] * 500,
        END,
        *np.random.default_rng(0).choice([1, 2, END], 300),
    ],
}


def reference_document_spans():
    for name, ids in FILES.items():
        start = doc_index = 0
        for pos, token_id in enumerate(ids):
            if token_id == END:
                yield Path(name).name, doc_index, start, pos - start, True
                start, doc_index = pos + 1, doc_index + 1
        if start < len(ids):
            yield Path(name).name, doc_index, start, len(ids) - start, False


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 8), ("<u4", 10**6)])
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_type, block_tokens):
    (tmp_path / "nested").mkdir()
    for name, ids in FILES.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    counts = count_tokens(spark, str(tmp_path), END, id_type, block_tokens).collect()
    assert_same_rows(
        [(Path(row.path).name, *row[1:]) for row in counts], reference_document_spans()
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END).isEmpty()


def test_truncated_token_id_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(3))
    with pytest.raises(PythonException, match="middle of an id"):
        count_tokens(spark, str(tmp_path), END)
