"""Compare the Jaccard similarity join with a brute-force all-pairs reference."""

import random

import numpy as np
import pytest

from staymark.llm import arrays, jobs, shingles
from staymark.llm.jaccard import (
    choose_banding,
    jaccard_join,
    keep_cluster_representatives,
)
from staymark.llm.links import connected_components
from staymark.operators.frames import small_table
from tests.llm.support import (
    documents,
    summarize_links,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_same_rows, read_rows


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def assert_join_matches_brute_force(joined_rows, rows):
    sets = [shingle_set(text) for _, text in rows]
    adjacency = [
        [bool(a) and 9 * len(a & b) >= 4 * (len(a) + len(b)) for b in sets]
        for a in sets
    ]
    summary, representatives = summarize_links(
        [doc_id for doc_id, _ in rows], adjacency
    )
    assert_same_rows([row[:3] for row in joined_rows], summary)
    assert_same_rows([row[:1] for row in joined_rows if row.kept], representatives)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.usefixtures("cluster_like")
def test_clusters_chains_and_edge_cases_match_brute_force_with_small_chunks(spark):
    chain_words = generate_text(50, 400).split()
    unique_words = [f"w{i}" for i in range(14)]
    rows = [
        *make_edge_case_docs(),
        *[
            (100 + i, apply_random_edits(generate_text(40), i, i % 4))
            for i in range(80)
        ],
        *[(300 - i, " ".join(chain_words[8 * i : 8 * i + 100])) for i in range(35)],
        *[
            (400 + i, " ".join(unique_words[:size]))
            for i, size in enumerate([14, 12, 10])
        ],
        *enumerate(["Two words", "two WORDS", "two words more", "two"], start=500),
    ]
    docs = documents(spark, rows)
    joined_df = jaccard_join(docs, chunk_texts=7)
    assert_join_matches_brute_force(joined_df.collect(), rows)

    deduplicated_df = keep_cluster_representatives(docs, joined_df)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = joined_df.filter("kept").select("doc_id").collect()
    assert_same_rows(deduplicated_df.select("doc_id").collect(), representatives)


def test_job_finds_all_near_duplicates_in_sample(spark, sample_dir):
    rows = [row[:2] for row in read_rows(sample_dir, "documents")]
    assert_join_matches_brute_force(
        jobs.near_duplicate_texts(spark, sample_dir).collect(), rows
    )


def test_banding_uses_fewest_bands_that_reach_target_recall():
    banding = choose_banding(0.8, 0.9999)
    assert banding == (40, 7)
    assert banding._replace(bands=39).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.01, 0.9999)


@pytest.mark.parametrize("union", [10, 2_000])
def test_minhash_collision_rate_approximates_jaccard_similarity(union):
    num_pairs, set_size = 200, union * 9 // 10
    elements = arrays.splitmix64(np.arange(num_pairs * union, dtype=np.uint64)).reshape(
        num_pairs, union
    )
    left, right = (
        shingles.compute_minhashes(subset.ravel(), np.full(num_pairs, set_size), 280)
        for subset in (elements[:, :set_size], elements[:, -set_size:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (left == right).reshape(num_pairs, 7, 40).all(axis=1).any(axis=1).all()


def test_long_path_forms_single_connected_component(spark):
    edges = [*[(i, i + 1) for i in range(60)], (100, 101), (7, 7), (200, 200)]
    labels = dict(
        connected_components(small_table(spark, edges, "a long, b long")).collect()
    )
    assert len({labels[i] for i in range(61)}) == 1
    assert labels[0] != labels[100] == labels[101]
