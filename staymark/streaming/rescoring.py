"""Streaming job that rescores members as their activity arrives."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.functions.times import as_timestamp
from staymark.models.churn_model import ChurnModel, probability
from staymark.operators import activity
from staymark.operators.digests import digest_tallies, log_rows, tally_logs
from staymark.operators.features import digest_features, to_vectors
from staymark.operators.frames import lookup_join, quoted_columns
from staymark.plans.training import store_default_model
from staymark.sources.stored import AppendOnlyTable, StoredTable
from staymark.sources.tables import read_scoring_bundle
from staymark.sources.workspace import materialize, resolve_output_folder
from staymark.streaming.runner import (
    batch_commit_metadata,
    is_batch_pending,
    read_stream,
    run_stream,
)
from staymark.streaming.tallies import append_batch_counts, merge_tallies


def stream_member_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_interval: str | None = None,
    model_dir: str | None = None,
    window_end: str | None = None,
) -> DataFrame:
    """Update roster scores as activity arrives and return them joined with batch scores.

    Recency is measured from ``window_end``, which defaults to the latest log timestamp at job
    start. Without ``model_dir``, the first run fits and stores a model with the default settings.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/member_rescoring"
    if model_dir is None and not StoredTable(spark, f"{folder}/model").exists:
        store_default_model(spark, data_dir, folder)
    model = ChurnModel.load(spark, model_dir or f"{folder}/model")
    bundle = read_scoring_bundle(spark, data_dir, model.needs_extra_labels)
    if window_end is None:
        window_end = (
            activity.latest_log_times(bundle)
            .selectExpr("string(window_end)")
            .first()[0]
        )

    roster = bundle.churn_labels.drop("churn")
    rescorer = Rescorer(spark, folder, model, roster, window_end)
    logs = [read_stream(spark, data_dir, f"test_{name}") for name in bundle.logs]
    run_stream(
        activity.drop_null_members(log_rows(*logs)), rescorer, folder, poll_interval
    )

    batch_scores = model.score(bundle, as_timestamp(F.lit(window_end))).select(
        "member_id", F.col("churn_probability").alias("batch_probability")
    )
    return rescorer.current.read().join(batch_scores, "member_id")


class Rescorer:
    """Batch handler that upserts scores for the roster members present in each micro-batch.

    Scores depend on the model, roster and window end. If any of these has changed on restart,
    the full roster is first rescored from the stored partial aggregates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ChurnModel,
        roster: DataFrame,
        window_end: str | None,
    ):
        self.current = StoredTable(spark, f"{folder}/current")
        self._tallies = AppendOnlyTable(spark, f"{folder}/tallies")
        # Materialize the terms so the job can keep running while the model folder is overwritten.
        self._vocabulary = replace(
            model.vocabulary, terms=materialize(model.vocabulary.terms)
        )
        self._model, self._roster = model, roster
        roster_hash = roster.agg(
            F.bit_xor(F.xxhash64(*quoted_columns(roster)))
        ).first()[0]
        self._basis = {
            "model": model.fingerprint,
            "roster": roster_hash,
            "window_end": window_end,
        }
        if self.current.exists and self.current.notes["basis"] != self._basis:
            scores = self._scores(roster, self._tallies_of(roster))
            self.current.replace(scores, {**self.current.notes, "basis": self._basis})

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.current, batch_id):
            return
        members = self._roster
        counts = append_batch_counts(self._tallies, events, batch_id, tally_logs)
        if self.current.exists:
            members = members.join(counts.select("member_id").distinct(), "member_id")
            counts = self._tallies_of(members)
        metadata = {**batch_commit_metadata(batch_id), "basis": self._basis}
        self.current.upsert(self._scores(members, counts), ["member_id"], metadata)

    def _tallies_of(self, members: DataFrame) -> DataFrame:
        """Filter the stored partial aggregates to ``members``, then merge them."""
        member_ids = members.select("member_id")
        member_counts = lookup_join(
            self._tallies.read(), member_ids, ["member_id"], "term", how="left_semi"
        )
        return materialize(merge_tallies(member_counts))

    def _scores(self, members: DataFrame, counts: DataFrame) -> DataFrame:
        vocabulary = self._vocabulary
        window_end = as_timestamp(F.lit(self._basis["window_end"]))
        features = digest_features(
            members, digest_tallies(counts), vocabulary, window_end
        )
        row_count = sum(F.col(name) for name in activity.ROW_COUNTS.values())
        with_row_count = features.withColumn("activity_rows", row_count)
        score = probability(self._model.booster).alias("churn_probability")
        return to_vectors(with_row_count, vocabulary).select(
            "member_id", "activity_rows", score
        )
