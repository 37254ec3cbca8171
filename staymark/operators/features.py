"""Assemble activity features and term counts into model inputs and wide tables.

Features are stored as a sparse ``map<position, value>`` in which a missing entry means 0. A member
has a few dozen entries regardless of vocabulary size, so shuffles stay small; the map is expanded
to one column per term only when a wide table is written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staymark.functions.numbers import zero_if_null, sum_where
from staymark.functions.vectors import dense_values
from staymark.operators.activity import (
    ACTIVITY_FEATURES,
    LABEL_ROW,
    features_from_summaries,
    label_column_names,
    drop_null_members,
)
from staymark.operators.digests import (
    Digest,
    activity_summary,
    digest_logs,
    latest_time,
)
from staymark.operators.frames import lookup_join
from staymark.operators.packs import MEMBERS_SCHEMA, unpack_members
from staymark.operators.terms import CODE, TOPIC
from staymark.operators.vocabulary import Vocabulary
from staymark.sources.tables import Bundle


def learn_features(
    bundle: Bundle, label_inputs: Sequence[str] = (), digest: Digest | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Return a training bundle's ``member_features`` and vocabulary, scanning the logs once.

    Treated and unlabelled members also contribute to the vocabulary. ``label_inputs`` names numeric
    label columns that models may use in addition to the log features. Pass ``digest`` to reuse an
    already materialized digest of the logs.
    """
    fields = bundle.churn_labels.schema
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    if invalid_cols := [name for name in label_inputs if name not in numeric_cols]:
        raise ValueError(f"the labels have no numeric columns {invalid_cols}")
    digest_df, terms, packs = digest or Digest.of(bundle)
    vocabulary = Vocabulary.learn(drop_null_members(terms)).with_label_inputs(
        label_inputs
    )
    members = digest_features(
        bundle.churn_labels, digest_df, vocabulary, latest_time(terms), packs
    )
    return members, vocabulary


def member_features(
    bundle: Bundle,
    vocabulary: Vocabulary,
    end: Column | None = None,
    digest: Digest | None = None,
) -> DataFrame:
    """Return each label row with activity features as columns and term features as a map."""
    if end is None:
        digest = digest or Digest.of(bundle)
        end = latest_time(digest.terms)
    digest_df, packs = (
        (digest.rows, digest.packs) if digest else (digest_logs(bundle), None)
    )
    return digest_features(bundle.churn_labels, digest_df, vocabulary, end, packs)


def digest_features(
    labels: DataFrame,
    digest: DataFrame,
    vocabulary: Vocabulary,
    end: Column,
    packs: DataFrame | None = None,
) -> DataFrame:
    """Compute ``member_features`` from a log digest, shuffling the digest once.

    Members missing from ``labels`` are filtered out before their terms are aggregated, and before
    the shuffle if the labels are small enough for Spark to broadcast. ``packs`` holds the members
    that are not in ``digest``.
    """
    labelled = drop_null_members(digest).join(
        labels.select("member_id"), "member_id", "left_semi"
    )
    summary = term_features(labelled, vocabulary, beside=activity_summary())
    if packs is not None:
        summary = summary.unionByName(_unpack_members(packs, vocabulary))
    return features_from_summaries(labels, [summary], end, keep=["features"])


def term_features(
    counts: DataFrame, vocabulary: Vocabulary, beside: Sequence[Column] = ()
) -> DataFrame:
    """Return ``(member_id, *beside, features)`` with the counts and ratios of vocabulary terms.

    ``counts`` has one row per member and term. Out-of-vocabulary and null terms get no feature, but
    still count towards the ratio denominators. ``beside`` lists additional per-member aggregates.
    """
    positions = vocabulary.term_table().select(
        "kind", "term", "count_position", "ratio_position"
    )
    counts = lookup_join(
        counts, positions, ["kind", "term"], "member_id", "left", size=vocabulary.size
    )
    is_topic = F.col("kind") == TOPIC
    term_struct = F.struct(
        "count_position", "ratio_position", "mentions", is_topic.alias("is_topic")
    )
    # Repartition first: map-side aggregation into lists would not reduce the shuffle size.
    members = (
        counts.repartition("member_id")
        .groupBy("member_id")
        .agg(
            F.collect_list(
                F.when(F.col("count_position").isNotNull(), term_struct)
            ).alias("cells"),
            sum_where(is_topic, "mentions").alias("visits"),
            sum_where(F.col("kind") == CODE, "mentions").alias("claims"),
            *beside,
        )
    )

    def to_count_entry(term: Column) -> Column:
        return F.struct(term.count_position, term.mentions.cast("double"))

    def to_ratio_entry(term: Column) -> Column:
        total = F.when(term.is_topic, F.col("visits")).otherwise(F.col("claims"))
        return F.struct(term.ratio_position, term.mentions / total)

    ratio_terms = F.filter("cells", lambda term: term.ratio_position.isNotNull())
    features = F.map_concat(
        F.map_from_entries(F.transform("cells", to_count_entry)),
        F.map_from_entries(F.transform(ratio_terms, to_ratio_entry)),
    )
    return members.withColumn("features", features).drop("cells", "visits", "claims")


def model_input(vocabulary: Vocabulary, **overrides: Column) -> Column:
    """Build the full feature map of a ``member_features`` row, applying column ``overrides``."""
    label_features = {name: F.col(LABEL_ROW)[name] for name in vocabulary.label_inputs}
    values = (
        {name: F.col(name) for name in ACTIVITY_FEATURES} | label_features | overrides
    )
    column_features = F.map_from_arrays(
        F.lit([vocabulary.spans[name].positions.start for name in values]),
        F.array(*[zero_if_null(value).cast("double") for value in values.values()]),
    )
    return F.map_concat(column_features, _term_map())


def to_vectors(members: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Merge the activity columns of ``member_features`` into the feature map."""
    vectors = members.withColumn("features", model_input(vocabulary))
    return vectors.drop(*ACTIVITY_FEATURES, LABEL_ROW)


def feature_vectors(
    bundle: Bundle,
    vocabulary: Vocabulary,
    end: Column | None = None,
    digest: Digest | None = None,
) -> DataFrame:
    """Return each label row, including the target, with its full model input as ``features``."""
    if end is None:
        digest = digest or Digest.packed(bundle)
    return to_vectors(member_features(bundle, vocabulary, end, digest), vocabulary)


def to_wide(members: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Expand the term map into one zero-filled column per term feature, in feature order.

    Label columns come first, unchanged. A feature whose name collides with one of them is omitted.
    """
    input_cols, exprs = members.columns, {}
    names = dict(vocabulary.feature_table().select("position", "column").collect())
    for name, span in vocabulary.spans.items():
        if name.endswith(":"):
            array_col = "features" if name.endswith("_ratio:") else "_counts"
            exprs |= {names[pos]: f"get({array_col}, {pos})" for pos in span.positions}
        elif name in ACTIVITY_FEATURES and name in input_cols:
            exprs[name] = name
    label_cols = {name.lower() for name in label_column_names(members)}
    dense = members.withColumn("features", dense_values(_term_map(), vocabulary.width))
    return dense.withColumn(
        "_counts", F.col("features").cast("array<long>")
    ).selectExpr(
        f"{LABEL_ROW}.*" if label_cols else "member_id",
        *[
            f"{expr} AS {name}"
            for name, expr in exprs.items()
            if name.lower() not in label_cols
        ],
    )


def to_long(
    vectors: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode non-zero ``features`` entries into ``(member_id, feature, feature_value, *keep)``."""
    entries = vectors.select(
        "member_id",
        *keep,
        F.explode_outer("features").alias("position", "feature_value"),
    )
    non_zero = vocabulary.with_names(entries.filter(F.col("feature_value") != 0))
    return non_zero.select("member_id", "feature", "feature_value", *keep)


def _unpack_members(packs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Expand ``packs`` into one row per member, with the activity summary and term features."""
    exploded = packs.select(
        F.col("pack").alias("owner"), F.posexplode("terms").alias("place", "of")
    )
    terms = exploded.select("owner", "place", "of.*")
    vocab_terms = vocabulary.term_table().select(
        "kind", "term", "count_position", "ratio_position"
    )
    positions = lookup_join(
        terms, vocab_terms, ["kind", "term"], "owner", size=vocabulary.size
    )
    positions_by_pack = positions.drop("kind", "term").groupBy("owner")
    cogrouped = (
        packs.select("pack", "content").groupBy("pack").cogroup(positions_by_pack)
    )
    return cogrouped.applyInArrow(unpack_members, MEMBERS_SCHEMA)


def _term_map() -> Column:
    return F.coalesce("features", F.create_map().cast("map<int, double>"))
