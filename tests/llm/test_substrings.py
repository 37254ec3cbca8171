"""Compare substring deduplication with brute force, and the count-min sketch with exact counts."""

import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from staymark.llm import count_min, substrings
from staymark.llm.substrings import remove_repeated_passages
from tests.llm.support import documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows


def reference_substring_dedup(rows, size):
    """Yield the expected output rows by tracking the smallest document ID for each word window."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        leading_space, *parts = re.split(r"([^ \t-\r]+)", text or "")
        words, spaces, removed = parts[::2], parts[1::2], set()
        for start in range(len(words) - size + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + size]), doc_id)
                != doc_id
            ):
                removed.update(range(start, start + size))
        remaining_text = "".join(
            word + spaces[i] for i, word in enumerate(words) if i not in removed
        )
        runs = [
            list(run)
            for _, run in groupby(enumerate(sorted(removed)), lambda p: p[1] - p[0])
        ]
        removed_spans = [(run[0][1], run[-1][1] + 1) for run in runs]
        yield doc_id, leading_space + remaining_text, len(words), len(
            removed
        ), removed_spans


def make_docs_with_duplicate_passages():
    passage = generate_text(50, 60)
    short_passage = generate_text(51, 12)
    return [
        *make_edge_case_docs(),
        *[
            (
                100 + i,
                f"{generate_text(100 + i, i)} {passage} {generate_text(200 + i, 9)}",
            )
            for i in range(20)
        ],
        (30, "  " + "\t\r\n".join(passage.split()) + "\x0b\x0c"),
        (31, "\xa0".join(passage.split())),
        (32, passage.upper()),
        *[(doc_id, short_passage) for doc_id in (33, 34)],
        (35, " ".join([generate_text(52, 20)] * 3)),
        *[(doc_id, generate_text(53, 13)) for doc_id in (37, 36, 36, None, None)],
        (38, "again " * 5_000),
        (39, "again " * 13 + "and"),
        (40, generate_text(8, 40_000)[1_000:]),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 2_000, "fan_in": 3, "depth": 3},
        {"block_bytes": 2_000, "counters_per_byte": 0},
    ],
)
def test_edge_cases_and_injected_duplicates_match_reference(spark, options):
    rows = make_docs_with_duplicate_passages()
    result = remove_repeated_passages(documents(spark, rows), **options).collect()
    actual = [(*row[:-1], list(map(tuple, row.removed))) for row in result]
    assert_same_rows(actual, reference_substring_dedup(rows, 13))
    removed_counts = {row.doc_id: row.n_removed for row in result}
    assert [removed_counts[doc_id] for doc_id in (30, 31, 34, 35, 36, 37, 100)] == [
        0,
        0,
        0,
        0,
        0,
        13,
        60,
    ]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("size", [1, 5])
def test_removes_adjacent_and_overlapping_spans(spark, size):
    rng = random.Random(size)
    rows = [
        (i, "".join(rng.choices(["a ", "b\n", "é  ", " "], k=i % 23)))
        for i in range(120)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), size, block_bytes=5_000
    ).collect()
    actual = [(*row[:-1], list(map(tuple, row.removed))) for row in result]
    assert_same_rows(actual, reference_substring_dedup(rows, size))


@pytest.mark.parametrize("fan_in", [2, count_min.FAN_IN])
def test_merged_sketches_match_dense_sketch_without_false_negatives(spark, fan_in):
    items = np.random.default_rng(0).integers(20_000, size=(6, 500)).astype(np.uint64)
    shape = count_min.SketchShape.of(depth=3, width=8_000, sources=6, fan_in=fan_in)
    sketches = [
        count_min.sketch(source, source_items, shape)
        for source, source_items in enumerate(items)
    ]
    sketches_df = spark.createDataFrame(pa.Table.from_batches(sketches))
    saturated = count_min.find_saturated_counters(sketches_df, shape).toArrow()

    counters = np.stack([shape.counters(items, row) for row in range(3)])
    estimates = np.bincount(counters.ravel())[counters].min(axis=0)
    counts = Counter(items.flat)
    for source, source_items in enumerate(items):
        source_counters = saturated.filter(saturated["source"].to_numpy() == source)
        candidates = count_min.find_candidate_duplicates(
            source_items, source_counters, shape
        ).tolist()
        assert candidates == np.flatnonzero(estimates[source] > 1).tolist()
        assert {i for i, item in enumerate(source_items) if counts[item] > 1} < set(
            candidates
        )


def test_hot_window_key_is_split_into_bounded_groups(spark):
    candidates_df = spark.range(1, 2_001).selectExpr(
        "-1L AS high",
        "-2L AS low",
        "id AS source",
        "5000 - id AS first_id",
        "array(7) AS places",
    )
    rows = substrings.resolve_candidates_in_groups(
        candidates_df, sources=2_000, team_size=20
    ).collect()
    assert sorted((row.source, row.places) for row in rows) == [
        (i, [7]) for i in range(1, 2_001)
    ]
    assert max(Counter((row.high, row.low) for row in rows).values()) <= 20
    assert min(row.first_id for row in rows if row.first_id is not None) == 3_000


def test_passage_in_every_block_is_retained_only_for_smallest_doc_id(spark):
    rows = [
        (i * 37 % 101, f"{generate_text(i, 30)} {generate_text(500, 20)}")
        for i in range(1, 41)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), block_bytes=100, fan_in=2
    ).collect()
    actual = [(*row[:-1], list(map(tuple, row.removed))) for row in result]
    assert_same_rows(actual, reference_substring_dedup(rows, 13))
    assert [row.doc_id for row in result if not row.n_removed] == [min(rows)[0]]


def test_unique_windows_are_pruned_and_text_is_never_shuffled(spark, capsys):
    rows = [(i, generate_text(i, 512)) for i in range(40)]
    blocks = substrings.store_blocks(documents(spark, rows), block_bytes=20_000)
    shape = count_min.SketchShape.of(
        2, 2 * sum(len(text) for _, text in rows), blocks.count()
    )
    assert (
        0
        < substrings.find_candidate_windows(blocks, 13, shape).dropna().count()
        < 0.01 * 40 * 500
    )

    remove_repeated_passages(documents(spark, rows)).explain("formatted")
    exchanges = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert len(exchanges) == 4
    assert not re.search("content|text", "".join(exchanges))
