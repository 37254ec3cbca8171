"""Test quality scoring: held-out accuracy and hierarchical host and path priors."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staymark.llm import jobs
from staymark.llm.quality import (
    drop_rejected,
    estimate_prior_strength,
    score_quality,
    parse_site_from_url,
)
from staymark.operators.frames import small_table
from tests.llm.support import documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, pairwise_auc, read_pandas

PAGES_SCHEMA = "doc_id long, text string, url string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_auc_and_accuracy(spark, sample_dir):
    scores = jobs.quality_scores(spark, sample_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(read_pandas(sample_dir, "documents").doc_id)
    held_out = scores[scores.held_out].merge(read_pandas(sample_dir, "labels"))
    assert pairwise_auc(held_out.quality, held_out.score) > 0.99
    assert (held_out.predicted == held_out.quality).mean() > 0.97


def test_identical_text_is_scored_by_host_and_path_priors(spark):
    # Counts of (good, bad) labelled pages for each URL prefix.
    label_counts = {
        "good.test/news": (57, 3),
        "good.test/wiki": (58, 2),
        "good.test/ads": (3, 17),
        "spam.test/a": (3, 57),
        "spam.test/b": (2, 38),
        "sparse.test/a": (1, 0),
    }
    examples = [
        (prefix, q)
        for prefix, (good, bad) in label_counts.items()
        for q in [1] * good + [0] * bad
    ]
    test_prefixes = [*label_counts, "good.test/new", "spam.test/new", "new.test/a"]
    prefixes = [*test_prefixes, *[prefix for prefix, _ in examples]]
    pages = [
        (i, generate_text(0), f"https://{prefix}/{i}")
        for i, prefix in enumerate(prefixes)
    ]
    labels = small_table(
        spark,
        enumerate([q for _, q in examples], start=len(test_prefixes)),
        LABELS_SCHEMA,
    )
    rows = score_quality(
        documents(spark, pages, PAGES_SCHEMA), labels, parse_site_from_url()
    ).collect()
    scores = {
        test_prefixes[row.doc_id]: row.score
        for row in rows
        if row.doc_id < len(test_prefixes)
    }

    corpus_rate = np.mean([q for _, q in examples])
    assert scores["new.test/a"] == pytest.approx(corpus_rate, abs=0.01)
    assert scores["good.test/news"] == pytest.approx(0.95, abs=0.02)
    assert scores["good.test/ads"] < 0.3 < corpus_rate < scores["good.test/new"] < 0.9
    assert scores["spam.test/new"] < 0.1
    assert corpus_rate < scores["sparse.test/a"] < 0.9


def test_rates_and_posteriors_match_pandas_reference(spark):
    rng = np.random.default_rng(1)
    pages = pd.DataFrame(
        {"host": rng.integers(6, size=240), "path": rng.integers(3, size=240)}
    )
    pages["good"] = (rng.random(240) < pages.host / 10 + pages.path / 5).astype(int)
    rows = [
        (
            i,
            generate_text(i, 30 + i % 50 + 20 * label),
            f"https://{host}.test/{path}/page",
        )
        for i, host, path, label in pages.itertuples()
    ]
    labels = small_table(spark, pages.good.items(), LABELS_SCHEMA)
    scores = score_quality(
        documents(spark, rows, PAGES_SCHEMA), labels, parse_site_from_url()
    ).toPandas()
    scores = scores.sort_values("doc_id", ignore_index=True)

    levels = [pages.groupby(keys).good for keys in (["host"], ["host", "path"])]
    within_variance = ((pages.good - levels[1].transform("mean")) ** 2).sum() / (
        240 - levels[1].ngroups
    )
    rate = pages.good.mean()
    parent_mean = pages.good.mean()
    parent_size = 240
    for level, actual_rate in zip(
        levels, (scores.host_rate, scores.path_rate), strict=True
    ):
        mean = level.transform("mean")
        size = level.transform("size")
        between_sum_sq = (
            (mean - parent_mean) ** 2 - within_variance * (1 / size - 1 / parent_size)
        ).sum()
        strength = within_variance * (1 - size / parent_size).sum() / between_sum_sq
        rate = (mean * size - pages.good + strength * rate) / (size - 1 + strength)
        np.testing.assert_allclose(actual_rate, rate)
        parent_mean, parent_size = mean, size
    odds = rate / (1 - rate) * np.exp(scores.evidence)
    np.testing.assert_allclose(scores.score, odds / (1 + odds))


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4_000)
    rates = rng.beta(14, 6, 4_000)
    successes = rng.binomial(sizes, rates)
    groups = small_table(
        spark, np.column_stack([sizes, successes]).tolist(), "n long, good long"
    )
    parent_stats = F.lit(successes.sum() / sizes.sum()), F.lit(sizes.sum())
    strength = estimate_prior_strength(
        groups, *parent_stats, within=np.mean(rates * (1 - rates))
    )
    assert strength == pytest.approx(14 + 6, rel=0.1)


@pytest.mark.parametrize("has_labels", [True, False])
def test_edge_cases_are_scored_and_filtered(spark, has_labels):
    bad_rows = [
        (100 + i, " | ".join(generate_text(i).upper().split())) for i in range(20)
    ]
    good_rows = [(200 + i, generate_text(i, 40 + 20 * i)) for i in range(20)]
    urls = [None, "no url", "https://a.test/x/1"]
    pages = [
        (*row, random.Random(row[0] or 0).choice(urls))
        for row in [*make_edge_case_docs(), *bad_rows, *good_rows]
    ]
    labels = [
        *[(doc_id, int(doc_id >= 200)) for doc_id, _ in bad_rows + good_rows] * 2,
        (None, 1),
        (1, None),
        (5, 7),
    ]
    docs = documents(spark, pages, PAGES_SCHEMA)
    site = parse_site_from_url()
    scored_df = score_quality(
        docs, small_table(spark, labels * has_labels, LABELS_SCHEMA), site
    )
    scores = scored_df.collect()

    assert_same_rows([row[:1] for row in scores], [row[:1] for row in pages])
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.score for row in scores if row.doc_id in (4, 5, 6)} == {0}
    accepted_df = drop_rejected(docs, scored_df, site)
    assert accepted_df.dtypes == docs.dtypes
    accepted_ids = [row.doc_id for row in accepted_df.collect()]
    assert_same_rows(zip(accepted_ids), [row[:1] for row in scores if row.kept])
    assert accepted_ids.count(1) == 3
    assert (100 in accepted_ids) != has_labels
