"""Jobs that build member features from the activity logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.terms import claim_chapter, extract_visit_topic
from staymark.functions.text import page_text
from staymark.functions.times import event_date
from staymark.operators import activity, features, snapshots, terms
from staymark.operators.frames import alias_columns, quoted_columns, union_all
from staymark.operators.vocabulary import Vocabulary
from staymark.sources.schemas import SPLITS, TEST, TRAIN, table_name
from staymark.sources.stored import StoredTable, result_path
from staymark.sources.tables import (
    Bundle,
    read_bundle,
    read_scoring_bundle,
    read_table,
    read_training_bundle,
    untreated,
)
from staymark.sources.workspace import materialize, resolve_output_folder


def observation_window_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's reference timestamp for recency and tenure features."""
    return union_all(
        activity.latest_log_times(read_bundle(spark, data_dir, split)).select(
            F.lit(split).alias("bundle"), "*"
        )
        for split in SPLITS
    )


def untreated_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training cohort: members whose outcome was not affected by outreach."""
    return untreated(read_table(spark, data_dir, "churn_labels"))


def tagged_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date and topic to each web visit, to inspect how URLs map to topics."""
    visits = read_table(spark, data_dir, "web_visits").select(
        "member_id", "url", "event_ts"
    )
    return visits.withColumns(
        {"visit_date": event_date(), "topic": extract_visit_topic()}
    )


def tagged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ICD chapter to each claim."""
    return read_table(spark, data_dir, "claims").withColumn("chapter", claim_chapter())


def app_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's app usage features: frequency, activity span and recency."""
    bundle = read_bundle(spark, data_dir, TRAIN)
    members = _with_window_end(activity.app_activity(bundle.app_usage), bundle)
    return members.withColumns(activity.app_measures()).select(
        "member_id",
        F.col("num_app_sessions").alias("session_count"),
        "active_session_days",
        "first_session_ts",
        "last_session_ts",
        "session_span_days",
        "sessions_per_active_day",
        "days_since_last_session",
        "num_app_sessions",
        "avg_daily_app_sessions",
    )


def web_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's web features: volume, distinct pages, recency and top topic."""
    bundle = read_bundle(spark, data_dir, TRAIN)
    interests = terms.main_interests(
        terms.count_terms(terms.topic_mentions(bundle.web_visits))
    )
    members = activity.web_activity(bundle.web_visits).join(
        interests.select("member_id", "main_interest"), "member_id"
    )
    members = _with_window_end(members, bundle)
    return members.withColumns(activity.web_measures()).drop("window_end")


def claims_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's claims features: volume, distinct ICD codes and recency."""
    bundle = read_bundle(spark, data_dir, TRAIN)
    members = _with_window_end(activity.claims_activity(bundle.claims), bundle)
    return members.withColumns(activity.claims_measures()).drop("window_end")


def topic_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide member-by-topic table of counts and ratios; return its non-zero entries."""
    mentions = terms.topic_mentions(read_table(spark, data_dir, "web_visits"))
    counts = materialize(terms.count_terms(mentions))
    path = f"{resolve_output_folder(spark, output_dir)}/topic_matrix"
    _store_matrix(counts, Vocabulary.learn(counts), path)
    ratios = terms.with_shares(counts).withColumnsRenamed(
        {"term": "topic", "mentions": "visits"}
    )
    return ratios.select("member_id", "topic", "visits", "ratio")


def icd_code_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide member-by-code table of counts and ratios; return its non-zero entries."""
    mentions = terms.code_mentions(read_table(spark, data_dir, "claims"))
    counts = materialize(terms.count_terms(mentions))
    path = f"{resolve_output_folder(spark, output_dir)}/icd_code_matrix"
    _store_matrix(counts, Vocabulary.learn(counts), path)
    rename_map = {"term": "icd_code", "mentions": "code_count", "total": "total_claims"}
    return terms.with_shares(counts).drop("kind").withColumnsRenamed(rename_map)


def claim_chapter_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide member-by-chapter claim counts; return them unpivoted, including zeros."""
    mentions = terms.chapter_mentions(read_table(spark, data_dir, "claims"))
    counts = materialize(terms.count_terms(mentions))
    vocabulary = Vocabulary.learn(counts)
    path = f"{resolve_output_folder(spark, output_dir)}/claim_chapter_matrix"
    wide_df = _store_matrix(counts, vocabulary, path)
    entries = [
        F.struct(
            *alias_columns(chapter=F.lit(row.term), claim_count=F.col(row.column_name))
        )
        for row in vocabulary.term_table().collect()
    ]
    chapter_counts = F.array(*entries).cast(
        "array<struct<chapter: string, claim_count: long>>"
    )
    return wide_df.select("member_id", F.inline(chapter_counts))


def feature_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training vocabulary; return term counts per split to compare their coverage."""
    mentions = union_all(
        terms.term_mentions(*_read_term_logs(spark, data_dir, split)).withColumn(
            "side", F.lit(split)
        )
        for split in SPLITS
    )
    term_counts = materialize(
        mentions.filter(F.col("term").isNotNull())
        .groupBy("kind", "term")
        .agg(
            *[
                F.count_if(F.col("side") == split).alias(f"{split}_rows")
                for split in SPLITS
            ]
        )
    )
    vocabulary = Vocabulary.learn(term_counts.filter(F.col("train_rows") > 0))
    terms_df = vocabulary.term_table().select("kind", "term", "term_no", "column_name")
    vocabulary.store(terms_df, f"{resolve_output_folder(spark, output_dir)}/vocabulary")
    return term_counts.join(terms_df, ["kind", "term"], "left")


def training_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide feature row per untreated member; return the label and activity columns.

    The vocabulary for the topic, chapter and code columns is committed with the table. Label
    columns beyond the four in the schema pass through and override any feature of the same name.
    """
    bundle = read_training_bundle(spark, data_dir, extra_labels=True)
    path = f"{resolve_output_folder(spark, output_dir)}/training_features"
    return _store_feature_table(*features.learn_features(bundle), path)


def csv_folder_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label_inputs: Sequence[str] = (),
) -> DataFrame:
    """Write training features from a CSV export; count the line breaks in each member's page text.

    Extra label columns are kept as numbers or strings. ``label_inputs`` lists the numeric ones to
    register as model inputs in the stored vocabulary. ``line_breaks`` can be used to verify that
    quoted multiline fields were parsed intact.
    """
    bundle = read_training_bundle(spark, data_dir, extra_labels=True)
    line_break_count = F.regexp_count(page_text(), F.lit("\n"))
    visits = bundle.web_visits.withColumn("line_breaks", line_break_count).drop(
        "description"
    )
    # Materialize the tables so each CSV is parsed once; parsing costs far more than a scan.
    tables = [bundle.app_usage, visits, bundle.claims, bundle.churn_labels]
    bundle = Bundle(*map(materialize, tables))
    path = f"{resolve_output_folder(spark, output_dir)}/training_features"
    members = _store_feature_table(*features.learn_features(bundle, label_inputs), path)
    if "line_breaks" in map(str.lower, members.columns):
        return members
    totals = bundle.web_visits.groupBy("member_id").agg(
        F.sum("line_breaks").alias("line_breaks")
    )
    return members.join(totals, "member_id", "left").fillna(0, "line_breaks")


def scoring_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Write the scoring set's features, using its own window end and the training vocabulary."""
    vocabulary = _training_vocabulary(spark, data_dir, vocabulary_dir)
    bundle = read_scoring_bundle(spark, data_dir, extra_labels=True)
    path = f"{resolve_output_folder(spark, output_dir)}/scoring_features"
    return _store_feature_table(
        features.member_features(bundle, vocabulary), vocabulary, path
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untreated members' non-zero feature values in long format, with the churn label."""
    members, vocabulary = features.learn_features(read_training_bundle(spark, data_dir))
    return features.to_long(
        features.to_vectors(members, vocabulary), vocabulary, ["churn"]
    )


def aligned_scoring_matrix(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Encode the scoring set's topics, chapters and codes using the training vocabulary."""
    vocabulary = _training_vocabulary(spark, data_dir, vocabulary_dir)
    counts = terms.count_terms(
        terms.term_mentions(*_read_term_logs(spark, data_dir, TEST))
    )
    labels = read_table(spark, data_dir, "test_churn_labels")
    members = features.term_features(counts, vocabulary).join(
        labels, "member_id", "left_semi"
    )
    return features.to_long(members, vocabulary)


def weekly_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write point-in-time features for each untreated member as of the end of every week.

    The table is partitioned by snapshot date. If ``snapshot_dates`` (Mondays) is given, only those
    partitions are overwritten.
    """
    bundle = read_training_bundle(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/weekly_features"
    table = StoredTable(spark, path)
    if snapshot_dates is None:
        target_dates = snapshots.infer_snapshot_dates(bundle)
    else:
        target_dates = snapshots.build_snapshot_dates(spark, snapshot_dates)
    weekly_df = snapshots.weekly_features(bundle, target_dates)
    if snapshot_dates is None or not table.exists:
        return table.replace(weekly_df, partition_by="snapshot_date").read()
    weekly_df = materialize(weekly_df)
    for snapshot_date in set(snapshot_dates):
        snapshot = weekly_df.filter(F.col("snapshot_date") == snapshot_date).drop(
            "snapshot_date"
        )
        StoredTable(spark, f"{path}/snapshot_date={snapshot_date}").replace(snapshot)
    return table.read()


def _with_window_end(members: DataFrame, bundle: Bundle) -> DataFrame:
    return members.withColumn("window_end", activity.window_end(bundle))


def _read_term_logs(spark: SparkSession, data_dir: str, side: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table_name(side, log))
        for log in ("web_visits", "claims")
    ]


def _training_vocabulary(
    spark: SparkSession, data_dir: str, stored_in: str | None
) -> Vocabulary:
    if stored_in is not None:
        return Vocabulary.load(spark, result_path(spark, stored_in, "vocabulary"))
    return Vocabulary.learn(
        terms.term_mentions(*_read_term_logs(spark, data_dir, TRAIN))
    )


def _store_matrix(counts: DataFrame, vocabulary: Vocabulary, path: str) -> DataFrame:
    wide_df = features.to_wide(features.term_features(counts, vocabulary), vocabulary)
    return vocabulary.store(wide_df, path)


def _store_feature_table(
    members: DataFrame, vocabulary: Vocabulary, path: str
) -> DataFrame:
    stored_df = vocabulary.store(features.to_wide(members, vocabulary), path)
    return stored_df.select(
        *quoted_columns(activity.with_label_columns(members.drop("features")))
    )
