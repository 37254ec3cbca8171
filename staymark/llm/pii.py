"""Detect and redact PII with gradient-boosted trees, without running Python on executors.

Generators produce overlapping candidate spans, the trees score each from its format and context,
and a per-kind threshold filters them. The trees are fitted with Spark ML and compiled to a single
SQL expression, so detection and redaction are row-wise projections that need no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from statistics import median_high

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymark.llm.pii_candidates import (
    KINDS,
    bound,
    candidates,
    features,
    inclusive_scan,
)
from staymark.llm.tables import stage_table
from staymark.operators.frames import alias_columns

PRECISION = 0.99
_SCORE_BINS = 100


@dataclass(frozen=True)
class SpanModel:
    """SQL computing a candidate's probability from ``c.features``, plus per-kind thresholds."""

    probability_sql: str
    thresholds: Mapping[str, float]


def fit_span_model(
    examples: DataFrame, precision: float = PRECISION, trees: int = 12, depth: int = 6
) -> SpanModel:
    """Fit a model on texts whose PII is annotated in ``spans``, an array of ``(kind, start, end)``.

    The trees are trained on candidates from 75% of the texts. The rest are used to tune each kind's
    threshold, minimising errors subject to the target ``precision`` and breaking ties by the
    median. A kind that never reaches the target, or has no examples, falls back to the base
    rules.
    """
    held_out = (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out")
    exploded = examples.select(
        "spans", held_out, F.explode_outer(candidates(F.col("text")))
    )
    candidate = F.col("col")
    fields = ("kind", "start", "end")
    gold_keys = F.transform(
        "spans", lambda span: F.concat_ws(":", *[span[f] for f in fields])
    )
    is_match = F.array_contains(
        gold_keys, F.concat_ws(":", *[candidate[f] for f in fields])
    )
    label = F.coalesce(is_match, F.lit(False)).cast("int")
    training_cols = alias_columns(label=label, features=features(candidate))
    labelled = exploded.select("held_out", "col.kind", *training_cols)
    labelled = stage_table(labelled).dropna(subset="kind")

    vectors = labelled.withColumn("features", array_to_vector("features"))
    training = vectors.filter(~F.col("held_out"))
    if training.isEmpty():
        return SpanModel("0D", {})
    booster = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=3, seed=0
    )
    probability_sql = _booster_to_sql(booster.fit(training))

    validation = labelled.filter("held_out").select(
        "kind", "label", F.struct("features").alias("c")
    )
    bins = validation.groupBy(
        "kind", F.floor(F.expr(probability_sql) * _SCORE_BINS).alias("bin")
    )
    bin_counts = bins.agg(
        *alias_columns(proposed=F.count("*"), right=F.sum("label"))
    ).collect()
    thresholds = {}
    for kind in KINDS:
        scores = {}
        for min_bin in range(1, _SCORE_BINS):
            selected = [
                row for row in bin_counts if row.kind == kind and row.bin >= min_bin
            ]
            true_positives, n_predicted = (
                sum(row[name] for row in selected) for name in ("right", "proposed")
            )
            if true_positives >= precision * n_predicted > 0:
                scores[min_bin / _SCORE_BINS] = true_positives - (
                    n_predicted - true_positives
                )
        if scores:
            best_score = max(scores.values())
            thresholds[kind] = median_high(
                threshold for threshold, score in scores.items() if score == best_score
            )
    return SpanModel(probability_sql, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pii``, the ``(kind, start, end, base, probability)`` spans in ``text``, in order.

    Offsets are in code points and ``end`` is exclusive. ``base`` flags spans that are kept
    regardless of probability: email addresses with an @, IPv4 addresses, card numbers of 16 to 19
    digits that pass the Luhn check, and phone numbers with a country code. Other spans are kept if
    they meet their kind's threshold and are not nested inside another span.

    Null or empty text has no spans, and long text is searched without truncation. Row order and
    existing columns are preserved, and empty input produces empty output.
    """
    return _with_spans(docs, model, "pii")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the ``find_personal_data`` spans in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Null text and text without
    spans are unchanged, and all rows and other columns are preserved.
    """
    temp_col = "_" + max(docs.columns, key=len)
    text = F.col("text")
    spans = F.col(f"`{temp_col}`")

    def build_redacted_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = inclusive_scan(spans["end"], lambda a, b: F.greatest(a, b))
    redacted = bound(
        F.struct(*alias_columns(characters=F.split(text, ""), reach=max_ends)),
        build_redacted_text,
    )
    output_text = F.when(F.size(spans) > 0, redacted).otherwise(text)
    return (
        _with_spans(docs, model, temp_col)
        .withColumn("text", output_text)
        .drop(temp_col)
    )


def _with_spans(docs: DataFrame, model: SpanModel, column: str) -> DataFrame:
    def attach_features(candidate: Column) -> Column:
        return F.struct(candidate.alias("span"), features(candidate).alias("features"))

    scored = F.expr(f"""transform(`{column}`, c -> named_struct(
            'kind', c.span.kind, 'start', c.span.start, 'end', c.span.end, 'base', c.span.base,
            'probability', {model.probability_sql}))""")
    thresholds = {kind: model.thresholds.get(kind, float("inf")) for kind in KINDS}
    threshold_map = F.create_map(*map(F.lit, chain.from_iterable(thresholds.items())))
    selected = F.filter(
        scored, lambda s: s["base"] | (s["probability"] >= threshold_map[s["kind"]])
    )
    with_candidates = docs.withColumn(
        column, F.transform(candidates(F.col("text")), attach_features)
    )
    return with_candidates.withColumn(column, _drop_nested_spans(selected))


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by position and drop non-base spans contained in an earlier span."""

    def with_sort_key(span: Column) -> Column:
        sort_cols = alias_columns(
            a=span["start"], b=-span["end"], c=~span["base"], d=-span["probability"]
        )
        return F.struct(*sort_cols, span.alias("span"))

    def prune(sorted_spans: Column) -> Column:
        def drop_contained(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda s, i: s["base"]
                | (s["end"] > F.zeroifnull(F.get(max_ends, i - 1))),
            )

        return bound(
            inclusive_scan(sorted_spans["end"], lambda a, b: F.greatest(a, b)),
            drop_contained,
        )

    return bound(F.sort_array(F.transform(spans, with_sort_key))["span"], prune)


def _booster_to_sql(booster: GBTClassificationModel) -> str:
    """Compile the model to SQL. Spark ML exposes a tree's nodes only through its JVM object."""

    def node_to_sql(node) -> str:
        if node.numDescendants() == 0:
            return f"{node.prediction()!r}D"
        condition = f"c.features[{node.split().featureIndex()}] <= {node.split().threshold()!r}D"
        return f"if({condition}, {node_to_sql(node.leftChild())}, {node_to_sql(node.rightChild())})"

    trees = zip(booster.treeWeights, booster.trees, strict=True)
    margin = " + ".join(
        f"{w!r}D * {node_to_sql(tree._java_obj.rootNode())}" for w, tree in trees
    )
    return f"1D / (1D + exp(-2D * ({margin})))"
