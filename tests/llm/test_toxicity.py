"""Test the toxicity classifier: gradients, held-out accuracy and full-document coverage."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from staymark.llm import gru, jobs
from staymark.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity, train
from staymark.llm.word_inputs import EmbeddingIndices, embed_words
from staymark.operators.frames import small_table
from tests.llm.support import documents, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, pairwise_auc, read_pandas

# Insults made up for the test.
INSULTS = ("grobwick", "zaplunk", "kwimdox")


def generate_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i, 80))
        for i in range(100, 300)
    ]
    labels = [
        *[(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] * 2,
        (None, 1),
        (4, 0),
        (5, 0),
        (6, None),
    ]
    docs = documents(spark, [*rows, *make_edge_case_docs()])
    return fit_toxicity(
        docs, small_table(spark, labels, "doc_id long, toxic int"), max_rows=160
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in gru.init_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 4, 3))
    d_output = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs)[1](d_output)

    for values, gradient in [
        (inputs, d_inputs),
        *[(weights[n], gradients[n]) for n in weights],
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = gru.forward(weights, inputs)[0]
        values += perturbation
        finite_difference = (gru.forward(weights, inputs)[0] - baseline) @ d_output
        values -= perturbation
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def reference_score(model, text):
    """Compute the expected score using explicit loops over windows, directions and words."""
    weights = {name: values.astype(float) for name, values in model.weights.items()}

    def embed_word(word):
        [word_id], ngram_ids, _ = EmbeddingIndices.of(pa.array([word]))
        return (
            model.embeddings[word_id]
            + model.embeddings[ngram_ids].sum(axis=0) / len(ngram_ids) ** 0.5
        )

    def run_gru(vectors, direction):
        state = np.zeros(weights["recurrent"].shape[-1])
        for x in vectors:
            x_proj = weights["input"][direction] @ x + weights["bias"][direction, :, 0]
            x_proj, h_proj = np.split(x_proj, 3), np.split(
                weights["recurrent"][direction] @ state, 3
            )
            update, reset = (
                1 / (1 + np.exp(-x_proj[gate] - h_proj[gate])) for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                x_proj[2] + reset * h_proj[2]
            )
            yield state

    vectors = [embed_word(word) for word in re.findall(r"\w+", text.lower())]
    window_scores = []
    for start in range(0, max(len(vectors) - 8, 1), 24):
        window = [*vectors[start:], *np.zeros_like(model.embeddings[:32])][:32]
        hidden = np.hstack([[*run_gru(window, 0)], [*run_gru(window[::-1], 1)][::-1]])
        pooled = np.average(
            hidden, axis=0, weights=np.exp(hidden @ weights["attention"])
        )
        window_scores.append(
            np.log1p(np.exp(pooled @ weights["output"] + weights["output_bias"][0]))
        )
    return 1 / (1 + np.exp(-weights["text_bias"][0] - sum(sorted(window_scores)[-6:])))


def test_scores_match_reference(model):
    texts = [
        *[generate_text(n, n) for n in (0, 1, 32, 33, 56, 57, 400)],
        generate_toxic_text(3),
        "a Zaplunk!",
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.scores(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_words_have_distinct_embeddings_and_share_subword_ngrams(model):
    words = ["never", "seen", "x", "東京", "7" * 30_000]
    *vectors, padding = embed_words(pa.array(words), model.embeddings)
    assert len({vector.tobytes() for vector in [*vectors, padding]}) == len(words) + 1
    singular, plural = (
        set(EmbeddingIndices.of(pa.array([word])).gram_rows)
        for word in ("zaplunk", "zaplunks")
    )
    assert len(singular & plural) == 5 + 3


def test_insults_increase_score_regardless_of_position_case_or_inflection(model):
    filler = generate_text(0, 30_000)
    passage = generate_toxic_text(1, 20)
    uppercased = "!! ".join(passage.upper().split())
    toxic_texts = [
        f"{passage} {filler}",
        f"{filler} {passage} {filler}",
        f"{filler} {passage}",
        uppercased,
    ]
    assert (model.scores(pa.array(toxic_texts)) > 0.5).all()
    inflected = " ".join(f"{word}s" for word in passage.split())
    benign_score, inflected_score = model.scores(pa.array([filler, inflected]))
    assert benign_score < min(inflected_score, 0.5)


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = documents(spark, make_edge_case_docs())
    scored_df = score_toxicity(docs.withColumn("toxicity", docs.text), model)
    assert scored_df.columns == [*docs.columns, "toxicity"]
    rows = scored_df.collect()
    assert_same_rows([row[:2] for row in rows], make_edge_case_docs())
    for row in rows:
        assert 0 <= row.toxicity < 0.5
        assert row.toxicity == pytest.approx(
            model.scores(pa.array([row.text or ""]))[0], rel=1e-4
        )


def test_single_class_training_set_yields_constant_score():
    model = train(pa.array([generate_text(i) for i in range(9)]), np.zeros(9, int))
    assert model.scores(pa.array([None, generate_toxic_text(1)])) == pytest.approx(
        [0.01, 0.01]
    )


def test_untrained_model_auc_is_near_chance(large_dir):
    sample = (
        read_pandas(large_dir, "documents")
        .merge(read_pandas(large_dir, "labels"))
        .head(1_500)
    )
    texts = pa.array(sample.text.tolist())
    untrained = train(texts, sample.toxic.to_numpy(), TrainingConfig(epochs=0))
    assert pairwise_auc(sample.toxic, untrained.scores(texts)) == pytest.approx(
        0.5, abs=0.07
    )


def test_held_out_auc_and_accuracy(spark, large_dir):
    scores = jobs.toxicity_scores(spark, large_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read_pandas(large_dir, "labels"))
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.95
    assert (held_out.predicted == held_out.toxic).mean() > 0.97
