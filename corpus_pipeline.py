"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenise raw documents.

Every stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the previous stage's output, and
``sf_dir`` is the corpus directory containing ``documents``, ``labels`` and ``benchmark``. All
stages except the last preserve their input columns, including extra ones, and all return an empty
result for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.llm import byte_bpe, decontamination, jaccard, jobs, pii, quality
from staymark.llm.pii_examples import generate_synthetic_examples
from staymark.llm.tables import read_corpus_table, stage_table
from staymark.llm.tokenising import resolve_tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Rows with a null id, source or language are scored normally. Duplicate rows get the same result.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    site = jobs.source_site()
    return quality.drop_rejected(docs, quality.score_quality(docs, labels, site), site)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates.

    Duplicate rows are kept once. Texts without words never count as duplicates. Null ids sort last.
    """
    return jaccard.keep_cluster_representatives(docs, jaccard.jaccard_join(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Rows with duplicate or null ids are evaluated independently.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    matches = decontamination.find_matches(decontamination.build_index(docs), benchmark)
    return decontamination.drop_contaminated(docs, matches)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and set ``n_chars`` to the redacted length.

    No rows are dropped. A null text stays null and has a null length.
    """
    redacted = pii.redact(
        docs, pii.fit_span_model(generate_synthetic_examples(spark, docs=docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with byte-level BPE as ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``.

    ``decoded_sha256`` is computed by decoding the ids. A null or empty text has no tokens.
    """
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(jobs.RANK_FILE))
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id", *jobs.round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet.

    Outputs go to new directories under ``output_dir``, or the session's shared directory by default.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(
            stage(spark, docs, sf_dir), output_dir and f"{output_dir}/{name}"
        )
    return docs
