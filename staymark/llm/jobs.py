"""Corpus jobs: each applies one operator to the full tables in a corpus directory.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id,
quality, toxic)``, ``benchmark (item_id, text)`` and ``embeddings (vec_id, embedding, label)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymark.llm import (
    byte_bpe,
    centroids,
    decontamination,
    embeddings,
    infilling,
    jaccard,
    pii,
    quality,
    sharding,
    substrings,
    token_files,
    toxicity,
)
from staymark.llm.pii_candidates import KINDS
from staymark.llm.pii_examples import generate_synthetic_examples
from staymark.llm.tables import read_corpus_table
from staymark.llm.tokenising import resolve_tokenizer_path
from staymark.operators.frames import alias_columns
from staymark.sources.workspace import resolve_output_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Flag the 20% holdout split, by ``doc_id`` checksum. Models must not train on its labels."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def source_site() -> quality.Site:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return quality.Site(F.col("source"), F.col("lang"))


def round_trip_digests() -> list[Column]:
    """Return the token count and hashes of the ids and bytes from ``byte_bpe.round_trip``."""
    return alias_columns(
        n_tokens=F.size("ids").cast("long"),
        ids_sha256=F.sha2("id_bytes", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return hashes of both results."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    tokens = byte_bpe.round_trip(read_corpus_table(spark, data_dir), ranks)
    return tokens.select("doc_id", *round_trip_digests())


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus to binary token files and read back each document's offset and checksum."""
    token_dir = f"{resolve_output_folder(spark, output_dir)}/token_files"
    tokenizer_file = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir)
    token_files.write_token_files(docs, token_dir, tokenizer_file, end_id)
    metrics = alias_columns(
        n_tokens=(F.length("ids") / 4).cast("long"), ids_crc32=F.crc32("ids")
    )
    exported = token_files.read_token_files(spark, token_dir, packed=True)
    return exported.select("doc_id", "start", *metrics)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and the statistics of its source and language."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = quality.score_quality(
        read_corpus_table(spark, data_dir), labels, source_site()
    )
    predicted = F.col("kept").cast("int")
    prediction_cols = alias_columns(
        held_out=is_held_out(), score=F.col("score"), predicted=predicted
    )
    return scores.select(
        "doc_id", *prediction_cols, "kept", "evidence", "host_rate", "path_rate"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, slop: int = 2
) -> DataFrame:
    """Count each document's words covered by exact or proximity matches with benchmark items."""
    index = decontamination.build_index(read_corpus_table(spark, data_dir))
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches = decontamination.find_matches(index, benchmark, slop=slop)
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    digests = alias_columns(
        n_items=F.size("item_ids").cast("long"), items_sha256=F.sha2(item_ids, 256)
    )
    report = decontamination.compute_contamination(index, matches)
    return report.select(
        "doc_id", "n_words", "n_hit", *digests, "contaminated", "n_near"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_join(read_corpus_table(spark, data_dir)).drop("doc_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count those matched by the base rules."""
    docs = read_corpus_table(spark, data_dir)
    detected = pii.find_personal_data(
        docs, pii.fit_span_model(generate_synthetic_examples(spark, docs=docs))
    )
    base_spans = F.filter("pii", lambda span: span["base"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = F.concat(*[filter_by_kind(spans, kind) for kind in KINDS])
        entries = F.transform(
            by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    count_cols = [
        F.size(filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in KINDS[:4]
    ]
    span_cols = alias_columns(
        base_sha256=F.sha2(serialize_spans(base_spans), 256),
        spans=serialize_spans(F.col("pii")),
    )
    return detected.select("doc_id", *count_cols, *span_cols)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity network on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    score = F.col("toxicity")
    prediction_cols = alias_columns(
        held_out=is_held_out(), score=score, predicted=(score >= 0.5).cast("int")
    )
    return scored.select("doc_id", *prediction_cols)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if one more shard were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metrics = alias_columns(
        size=F.length(text_bytes).cast("long") + 1, text_crc32=F.crc32(text_bytes)
    )
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", *metrics, F.lit("key").alias("law")
    )
    sharded = sharding.assign_shards(docs, shards)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", shards + 1)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and hash the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir)
    )
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents and hash the output and restored text."""
    examples = infilling.with_examples(read_corpus_table(spark, data_dir))
    digests = alias_columns(
        output_sha256=F.sha2("text", 256),
        restored_sha256=F.sha2(infilling.restore_text("text", "form"), 256),
    )
    return examples.select("doc_id", "example.*").select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *digests,
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = centroids.NUM_CLUSTERS,
    rounds: int = centroids.NUM_ITERATIONS,
) -> DataFrame:
    """Run k-means and return each vector's cluster and distance, plus cluster and total inertia."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    clustering = centroids.cluster_vectors(vectors, clusters, rounds)
    centroid_strings = F.lit(
        [",".join(map(str, centroid)) for centroid in clustering.centroids]
    )
    cluster_cols = alias_columns(
        cluster_inertia=F.lit(clustering.inertias).cast("array<long>")[
            F.col("cluster")
        ],
        inertia=F.lit(sum(clustering.inertias)).cast("long"),
        centroid_sha256=F.sha2(
            centroid_strings.cast("array<string>")[F.col("cluster")], 256
        ),
    )
    return clustering.assignments.select("*", *cluster_cols)
