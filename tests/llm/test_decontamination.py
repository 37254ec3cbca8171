"""Compare index-based decontamination with a brute-force sliding-window search."""

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymark.llm import jobs, postings
from staymark.llm.decontamination import (
    build_index,
    compute_contamination,
    drop_contaminated,
    find_matches,
)
from tests.llm.support import documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, read_rows


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def word_ngrams(text, size):
    words = split_words(text)
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def reference_contamination(rows, items):
    """Yield the expected ``(doc_id, n_words, n_hit, item_ids, contaminated)`` per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(text, 10):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def test_edge_cases_match_reference_with_small_segments_and_blocks(spark):
    quoted = generate_text(70, 30).split()
    items = [
        *[(70, " ".join(quoted))] * 2,
        (9, " ".join(quoted[5:20])),
        (2, "I'LL pay"),
        (3, " ".join(generate_text(8, 40_000).split()[-12:])),
        (None, " ".join(generate_text(3).split()[:10])),
        *[(4, None), (5, ""), (6, "?!")],
    ]
    rows = [
        *make_edge_case_docs(),
        (
            20,
            f"{generate_text(20)} {' - '.join(quoted[3:25])}\n{generate_text(21)} {' '.join(quoted[:10])}",
        ),
        (21, " ".join(quoted[:9])),
        (22, " ".join(quoted[9:18])),
        (1, " ".join(quoted)),
    ]
    docs = documents(spark, rows)
    benchmark = documents(spark, items, "item_id long, text string")
    index = build_index(docs, segment_bytes=3_000)
    matches = find_matches(index, benchmark, query_block_bytes=1_000)

    expected = list(reference_contamination(rows, items))
    assert_same_rows(
        [row[:5] for row in compute_contamination(index, matches).collect()], expected
    )
    clean_df = drop_contaminated(docs, matches)
    assert clean_df.dtypes == docs.dtypes
    expected_clean = [
        row for row, summary in zip(rows, expected, strict=True) if not summary[-1]
    ]
    assert_same_rows(clean_df.select("doc_id", "text").collect(), expected_clean)


def test_multi_block_benchmark_scans_index_once(spark):
    items = [(i, generate_text(i, 12)) for i in range(60)]
    index = build_index(documents(spark, items[::2]), segment_bytes=2_000)
    segments_read = spark.sparkContext.accumulator(0)

    def count_segments(batches):
        for batch in batches:
            segments_read.add(len(batch))
            yield batch

    benchmark = documents(spark, items, "item_id long, text string")
    instrumented_index = index.mapInArrow(count_segments, index.schema)
    matches = find_matches(instrumented_index, benchmark, query_block_bytes=1_000)
    actual = matches.select("doc_id", "item_id").collect()
    assert_same_rows(actual, [(i, i) for i in range(0, 60, 2)])
    assert segments_read.value == index.count() > 1


def test_inserted_word_produces_proximity_match(spark):
    docs = documents(
        spark, enumerate(["x a b c d y", "a b x c d", "a x b x c d", "b a c d"], 1)
    )
    benchmark = documents(spark, [("q1", "A b, c d")], "item_id string, text string")
    matches = find_matches(build_index(docs), benchmark, slop=1)
    spans = matches.select("doc_id", "item_id", "start", "end", "exact").collect()
    assert_same_rows(spans, [(1, "q1", 1, 5, True), (2, "q1", 0, 5, False)])


short_texts_strategy = st.lists(
    st.lists(st.sampled_from("abc"), max_size=12).map(" ".join), max_size=4
)


@pytest.mark.parametrize("slop", [0, 2])
@settings(max_examples=200, deadline=None, database=None)
@given(texts=short_texts_strategy.filter(len), items=short_texts_strategy)
def test_segment_search_matches_brute_force(slop, texts, items):
    expected = set()
    for item, item_text in enumerate(items):
        for ngram in word_ngrams(item_text, 3):
            for doc, text in enumerate(texts):
                for match in re.finditer(
                    f"(?=({'.*?'.join(ngram)}))", text.replace(" ", "")
                ):
                    if (gaps := len(match[1]) - len(ngram)) <= slop:
                        expected |= {
                            (item, doc, pos, gaps == 0) for pos in range(*match.span(1))
                        }

    segment = postings.Segment(
        pa.record_batch(postings.build_inverted_index(pa.array(texts)))
    )
    matches = segment.search(
        postings.extract_windows(pa.array(items, pa.string()), 3), slop
    )
    spans = zip(*matches.values(), strict=True)
    assert {
        (i, d, pos, exact)
        for i, d, start, end, exact in spans
        for pos in range(start, end)
    } == expected


def test_job_reports_expected_digests_for_sample(spark, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [row[:2] for row in read_rows(sample_dir, "documents")]
    expected = [
        (*counts, len(ids), sha256_hex(",".join(sorted(map(str, ids)))), contaminated)
        for *counts, ids, contaminated in reference_contamination(
            rows, read_rows(sample_dir, "benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    report = jobs.benchmark_contamination(spark, sample_dir).drop("n_near")
    assert_same_rows(report.collect(), expected)
