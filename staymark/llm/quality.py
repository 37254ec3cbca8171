"""Document quality scoring with hierarchical empirical Bayes.

A classifier computes each text's evidence, a log likelihood ratio. The prior depends on the
document's host and path. Each host's rate of good documents is shrunk toward the corpus rate, and
each path's rate toward its host's rate:

    host_rate = (good on the host + host_strength * corpus_rate) / (documents + host_strength)
    path_rate = (good under the path + path_strength * host_rate) / (documents + path_strength)

Each document contributes its label, or its predicted probability if unlabelled, but is excluded
from its own prior (leave-one-out). Prior strengths are estimated from the variance between hosts
and between paths, so sparse sites have little effect, and none has any if all sites are alike.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.llm import arrays
from staymark.llm.sifting import without
from staymark.llm.tables import (
    doc_key,
    hash_sample,
    deduplicate_labels,
    limit_arrow_batches,
    stage_table,
)
from staymark.llm.text_signals import SIGNALS, SignalClassifier, compute_signals
from staymark.operators.frames import lookup_join, alias_columns

MAX_TRAINING_ROWS = 30_000
# Limit the prior to a pseudo-count of one to a million documents, and keep both classes possible.
_STRENGTH_RANGE = (1.0, 1e6)
_MIN_RATE = 1e-3


class Site(NamedTuple):
    """Column expressions for a document's host and its path on that host."""

    host: Column
    path: Column


def parse_site_from_url(url_col: str = "url") -> Site:
    """Extract the lowercase host and first directory from ``url_col``; null for invalid URLs."""
    host, path = (
        F.try_parse_url(F.col(url_col), F.lit(part)) for part in ("HOST", "PATH")
    )
    return Site(F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: Site,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``(doc_id, evidence, host_rate, path_rate, score, kept, row_key)`` for every row.

    ``labels (doc_id, quality)`` marks some documents as good (1) or bad (0). The classifier is
    fitted on a hash sample of at most ``max_training_rows`` of them; all other statistics use every
    document. ``score`` is the posterior probability of being good, and ``kept`` is true when it is
    at least ``threshold``.

    Null, empty and blank texts score 0, and long texts are not truncated. Null hosts are grouped as
    one host, and null paths as one path per host. Duplicate rows and rows with null ids are each
    counted and returned. Unless both classes have labels, scores depend only on the priors. Other
    columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("array<float>")
    def extract_signals(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                compute_signals(chunk)
                for chunk in arrays.iter_text_slices(texts, 2 << 20)
            ]
        )
        offsets = np.arange(len(texts) + 1) * len(SIGNALS)
        return arrays.to_list_array(values.astype(np.float32).ravel(), offsets)

    limit_arrow_batches(docs.sparkSession)
    host_hash = F.xxhash64(site.host)
    key_columns = alias_columns(
        row_key=_row_key(site), host=host_hash, path=F.xxhash64(host_hash, site.path)
    )
    features = stage_table(
        docs.select("doc_id", *key_columns, extract_signals("text").alias("signals"))
    )
    has_id = F.isnotnull("doc_id")
    unique_labels = stage_table(deduplicate_labels(labels, "quality"))
    labelled = features.filter(has_id).join(
        unique_labels.hint("merge"), "doc_id", "left"
    )
    labelled = labelled.unionByName(features.filter(~has_id), allowMissingColumns=True)
    predictions = stage_table(
        _with_evidence(labelled, _fit_classifier(labelled, max_training_rows))
    )

    site_stats, host_rate, path_rate = _compute_site_priors(predictions)
    with_priors = lookup_join(
        predictions, site_stats, ["host", "path"], spread_by="row_key"
    )
    with_priors = with_priors.withColumn("host_rate", host_rate).withColumn(
        "path_rate", path_rate
    )
    prior = F.least(F.greatest("path_rate", F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    posterior = prior / (prior + (1 - prior) * F.exp(-F.col("evidence")))
    score = F.when(F.col("has_words"), posterior).otherwise(0.0)
    score_columns = alias_columns(score=score, kept=score >= threshold)
    return with_priors.select(
        "doc_id", "evidence", "host_rate", "path_rate", *score_columns, "row_key"
    )


def drop_rejected(docs: DataFrame, scores: DataFrame, site: Site) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_quality`` rejected. Pass the same ``site`` to both."""
    return without(
        docs, scores.filter(~F.col("kept")).select("row_key"), _row_key(site)
    )


def estimate_prior_strength(
    groups: DataFrame, parent_rate: Column, parent_size: Column, within: float
) -> float:
    """Estimate the parent rate's prior strength for ``groups (n, good)``, as a pseudo-count.

    One-way ANOVA estimates the variance of the groups' true rates around their parents' rates,
    given the within-group variance ``within``. The strength is the ratio of the within-group
    variance to the between-group variance.
    """
    n = F.col("n")
    sum_squares, degrees_of_freedom, weight = groups.agg(
        F.sum(n * (F.col("good") / n - parent_rate) ** 2),
        F.sum(1 - n / parent_size),
        F.sum(n * (1 - n / parent_size)),
    ).first()
    between = (sum_squares - degrees_of_freedom * within) / weight if weight else 0.0
    return (
        float(np.clip(within / between, *_STRENGTH_RANGE))
        if between > 0
        else _STRENGTH_RANGE[1]
    )


def _row_key(site: Site) -> Column:
    return F.concat_ws(
        ":", doc_key(), F.xxhash64(F.xxhash64(site.host), site.path).cast("string")
    )


def _to_signal_matrix(signals: pa.Array) -> np.ndarray:
    return arrays.flatten_lists(signals)[0].reshape(-1, len(SIGNALS)).astype(float)


def _fit_classifier(labelled: DataFrame, max_rows: int) -> SignalClassifier:
    sample_df = hash_sample(
        labelled.dropna(subset="label"), F.xxhash64("row_key"), max_rows
    )
    sample = sample_df.select("signals", "label").toArrow()
    signals = _to_signal_matrix(sample["signals"].combine_chunks())
    return SignalClassifier.fit(signals, sample["label"].to_numpy())


def _with_evidence(labelled: DataFrame, classifier: SignalClassifier) -> DataFrame:
    @F.arrow_udf("double")
    def compute_evidence(signals: pa.Array) -> pa.Array:
        return pa.array(classifier.evidence(_to_signal_matrix(signals)))

    probability = 1 / (1 + F.exp(-F.col("evidence") - classifier.base_log_odds))
    has_words = F.col("signals")[SIGNALS.index("log_words")] > 0
    return (
        labelled.withColumn("evidence", compute_evidence("signals"))
        .withColumns({"good": F.coalesce("label", probability), "has_words": has_words})
        .drop("signals", "label")
    )


def _compute_site_priors(predictions: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return path and host totals, plus expressions for the leave-one-out host and path rates."""
    n, good = F.col("n"), F.col("good")
    aggregates = alias_columns(n=F.count("*"), good=F.sum(good), squares=F.sum(good**2))
    path_stats = stage_table(predictions.groupBy("host", "path").agg(*aggregates))
    host_stats = stage_table(
        path_stats.groupBy("host").agg(*alias_columns(n=F.sum(n), good=F.sum(good)))
    )
    site_stats = path_stats.join(host_stats.toDF("host", "host_n", "host_good"), "host")

    residual_variance = F.try_divide(
        F.sum(F.col("squares") - good**2 / n), F.sum(n - 1)
    )
    corpus_size, corpus_rate, within = path_stats.agg(
        F.sum(n), F.sum(good) / F.sum(n), residual_variance
    ).first()
    corpus_size = corpus_size or 1
    corpus_rate = corpus_rate or 0.0
    within = corpus_rate * (1 - corpus_rate) if within is None else within
    host_n = F.col("host_n")
    host_good = F.col("host_good")
    host_strength = estimate_prior_strength(
        host_stats, F.lit(corpus_rate), F.lit(corpus_size), within
    )
    path_strength = estimate_prior_strength(
        site_stats, host_good / host_n, host_n, within
    )

    def shrink_rate(
        total: Column, count: Column, strength: float, parent_rate: Column
    ) -> Column:
        return (total - good + strength * parent_rate) / (count - 1 + strength)

    return (
        site_stats.select(
            "host", "path", host_n, host_good, *alias_columns(path_n=n, path_good=good)
        ),
        shrink_rate(host_good, host_n, host_strength, F.lit(corpus_rate)),
        shrink_rate(
            F.col("path_good"), F.col("path_n"), path_strength, F.col("host_rate")
        ),
    )
