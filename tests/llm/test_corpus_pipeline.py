"""Test the corpus pipeline on synthetic edge cases and every job on empty tables."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from staymark.llm import byte_bpe, jobs
from staymark.llm.tables import stage_table
from staymark.llm.tokenising import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    high_quality = {i: generate_text(i, 100 + 10 * i) for i in range(20)}
    low_quality = {
        100 + i: "!! ".join(generate_text(100 + i).upper().split()) for i in range(20)
    }
    benchmark_text = generate_text(500, 15)
    # The email address is synthetic.
    pii_text = f"{generate_text(203)} jo.doe@example.com {generate_text(204)}"
    edge_cases = {
        200: high_quality[3],
        201: high_quality[19] + " One more.",
        202: f"{generate_text(202)} {benchmark_text}",
        203: pii_text,
        204: None,
        205: "",
        None: generate_text(206),
    }
    texts = [
        *high_quality.items(),
        *low_quality.items(),
        *edge_cases.items(),
        (5, high_quality[5]),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path / "in",
        docs=[
            (doc_id, text, "en" if doc_id else None, "site" if doc_id else None, None)
            for doc_id, text in texts
        ],
        labels=[
            (doc_id, int(doc_id in high_quality), 0)
            for doc_id in [*high_quality, *low_quality]
        ],
        benchmark=[(1, benchmark_text)],
    )
    tokens = corpus_pipeline.run(spark, data_dir, tmp_path).collect()

    *stage_outputs, _ = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_outputs)
    assert [df.count() for df in stage_outputs] == [26, 23, 22, 22]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1].collect())

    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(jobs.RANK_FILE))
    token_bytes = {token_id: token for token, token_id in ranks.items()}
    decoded = {
        row.doc_id: b"".join(map(token_bytes.get, row.ids)).decode() for row in tokens
    }
    redacted = pii_text.replace("jo.doe@example.com", "[EMAIL]")
    assert decoded == {**high_quality, 203: redacted, None: edge_cases[None]}


def test_all_stages_handle_edge_cases_long_texts_and_extra_columns(spark, tmp_path):
    rows = [(doc_id, text, None, None, None) for doc_id, text in make_edge_case_docs()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = documents(spark, rows, schema)
    long_doc_suffix = " ".join(dict(make_edge_case_docs())[-8].split()[-10:])
    data_dir = write_corpus(
        spark, tmp_path, labels=[(1, 1, 0)], benchmark=[(1, long_doc_suffix)]
    )
    with ThreadPoolExecutor() as pool:
        *results, tokens = pool.map(
            lambda stage: stage_table(stage[1](spark, docs, data_dir)),
            corpus_pipeline.STAGES,
        )

    expected_by_stage = [
        [row for row in make_edge_case_docs() if (row[1] or "").strip()],
        make_edge_case_docs()[1:],
        [row for row in make_edge_case_docs() if row[0] != -8],
        make_edge_case_docs(),
    ]
    for result, expected in zip(results, expected_by_stage, strict=True):
        assert result.dtypes == docs.dtypes
        assert_same_rows([row[:2] for row in result.collect()], expected)
        assert {value for row in result.collect() for value in row[5:]} == {"extra"}
    digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in make_edge_case_docs()
    ]
    assert_same_rows(tokens.select("doc_id", "decoded_sha256").collect(), digests)


def test_empty_input_returns_empty_results(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    all_jobs = [
        corpus_pipeline.run,
        jobs.token_file_export,
        jobs.benchmark_contamination,
        jobs.near_duplicate_embeddings,
        jobs.toxicity_scores,
        jobs.document_shards,
        jobs.repeated_passages,
        jobs.infilling_examples,
        jobs.embedding_clusters,
    ]
    with ThreadPoolExecutor(3) as pool:
        assert not any(pool.map(lambda job: job(spark, data_dir).collect(), all_jobs))
