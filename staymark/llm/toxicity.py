"""Toxicity classification using a bidirectional GRU with attention pooling.

Each word is represented by its own embedding plus its character n-gram embeddings, so inflected and
unseen forms are recognised too. Texts are split into overlapping windows. The network scores each
window, and a text's log-odds are a bias plus the sum of its top-k window scores. A toxic passage
therefore contributes equally regardless of its position or the amount of non-toxic text around it.

Weights are randomly initialised. Labels exist only at the text level, so each epoch first scores
all windows in the sample, then trains on the top-k windows of each text.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymark.llm import arrays, gru
from staymark.llm.tables import (
    hash_sample,
    deduplicate_labels,
    limit_arrow_batches,
    stage_table,
    select_texts,
)
from staymark.llm.word_inputs import (
    ROW_BITS,
    EmbeddingIndices,
    split_input_words,
    scatter_add_rows,
    embed_words,
)
from staymark.operators.frames import alias_columns, small_table

WINDOW_WORDS = 32
STRIDE_WORDS = 24
TOP_K_WINDOWS = 6
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 12 << 20

_WINDOWS_PER_BATCH = 256
# Initial value of AdaGrad's squared-gradient accumulator, which damps each embedding's first updates.
_INITIAL_ACCUMULATOR = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Attributes:
        features: Embedding dimension.
        units: Number of recurrent units per direction.
        epochs: Number of passes over the training sample.
        steps_per_epoch: Number of mini-batches per epoch.
        rate: Maximum Adam learning rate for the network, with warm-up over the first epochs.
        embedding_rate: AdaGrad learning rate for the embeddings.
        word_dropout: Fraction of words masked in each batch.
        seed: Random seed for weight initialisation, shuffling and dropout.
    """

    features: int = 16
    units: int = 24
    epochs: int = 5
    steps_per_epoch: int = 80
    rate: float = 0.01
    embedding_rate: float = 0.5
    word_dropout: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed embedding table and the network weights, including ``text_bias``."""

    embeddings: np.ndarray
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic."""
        _, top_scores = _select_top_windows(self, split_input_words(texts))
        log_odds = top_scores.sum(axis=1, dtype=float) + self.weights["text_bias"]
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a sample of the texts labelled 1 or 0 in ``labels (doc_id, toxic)``.

    The sample is capped at ``max_rows`` full texts and ``max_bytes``, with half of each per class.
    Sampling is hash-based, so it is independent of partitioning, and duplicate texts count once.
    Rows with a null id, text or label are excluded. If either class is missing, the model predicts
    the smoothed fraction of toxic labels for every text.
    """
    texts, targets, log_odds_shift = _balanced_sample(docs, labels, max_rows, max_bytes)
    model = train(texts, targets, config)
    model.weights["text_bias"] += log_odds_shift
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed solely from ``text`` using all of its windows.

    A null or empty text is scored as one window of padding. Row order and existing columns are
    preserved, duplicate rows get the same score, and empty input produces empty output.
    """

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.scores(chunk) for chunk in arrays.iter_text_slices(texts)]
            )
        )

    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn("toxicity", predict_toxicity("text"))


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the network on texts labelled 0 or 1, using backpropagation through time."""
    rng = np.random.default_rng(config.seed)
    words = split_input_words(texts)
    embeddings = rng.normal(0, 0.01, (2**ROW_BITS, config.features)).astype(np.float32)
    weights = gru.init_weights(config.features, config.units, rng)
    prior = np.log((labels.sum() + 0.1) / ((1 - labels).sum() + 0.9))
    model = ToxicityModel(
        embeddings, weights | {"text_bias": np.full(1, prior, np.float32)}
    )
    if len(set(labels)) < 2:
        weights["output_bias"][:] = -np.inf
        return model

    # Initialise the biases so that the first predictions are close to the base rate of toxic texts.
    weights["output_bias"][:] = -2
    model.weights["text_bias"] -= TOP_K_WINDOWS * np.logaddexp(
        0, weights["output_bias"]
    )
    network_opt = gru.Adam(model.weights)
    embedding_opt = gru.RowAdaGrad(embeddings, _INITIAL_ACCUMULATOR)
    n_steps = min(config.steps_per_epoch, len(labels))
    for epoch in range(config.epochs):
        top_windows, _ = _select_top_windows(model, words)
        for step, batch in enumerate(
            np.array_split(rng.permutation(len(labels)), n_steps)
        ):
            codes = _window_codes(
                words, np.repeat(batch, TOP_K_WINDOWS), top_windows[batch].ravel()
            )
            codes[rng.random(codes.shape) < config.word_dropout] = len(words.vocabulary)
            grads, embedding_grads = _compute_gradients(
                model, words, codes, top_windows[batch] >= 0, labels[batch]
            )
            # Without warm-up, the network learns to ignore the embeddings before they are informative.
            warm_up = min((epoch + step / n_steps) / 2, 1) ** 2
            decay = 1 - epoch / config.epochs
            network_opt.step(grads, config.rate * warm_up * decay)
            embedding_opt.step(*embedding_grads, config.embedding_rate * decay)
    return model


def _window_codes(
    words: arrays.TokenizedTexts, text_indices: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the time-major word codes of the given windows, padded with ``len(words.vocabulary)``."""
    positions = (
        words.offsets[text_indices]
        + windows * STRIDE_WORDS
        + np.arange(WINDOW_WORDS)[:, None]
    )
    in_bounds = (windows >= 0) & (positions < words.offsets[text_indices + 1])
    codes = np.full(positions.shape, len(words.vocabulary))
    codes[in_bounds] = words.codes[positions[in_bounds]]
    return codes


def _select_top_windows(
    model: ToxicityModel, words: arrays.TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Score all windows and return each text's top-k window indices (padded with -1) and scores."""
    vectors = embed_words(words.vocabulary, model.embeddings)
    n_windows = np.maximum(-((WINDOW_WORDS - words.counts) // STRIDE_WORDS), 0) + 1
    text_indices = arrays.lengths_to_parent_indices(n_windows)
    windows = arrays.concat_ranges(0, n_windows)
    scores = np.empty(len(text_indices), np.float32)
    for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        inputs = vectors.take(
            _window_codes(words, text_indices[batch], windows[batch]), axis=0
        )
        scores[batch] = np.logaddexp(0, gru.forward(model.weights, inputs)[0])

    order = np.lexsort((-scores, text_indices))
    is_top_k = windows < TOP_K_WINDOWS
    indices = (text_indices[is_top_k], windows[is_top_k])
    shape = (len(n_windows), TOP_K_WINDOWS)
    top_windows = np.full(shape, -1)
    top_scores = np.zeros(shape, np.float32)
    top_windows[indices], top_scores[indices] = (
        windows[order][is_top_k],
        scores[order][is_top_k],
    )
    return top_windows, top_scores


def _compute_gradients(
    model: ToxicityModel,
    words: arrays.TokenizedTexts,
    codes: np.ndarray,
    window_mask: np.ndarray,
    labels: np.ndarray,
) -> tuple[gru.Weights, tuple[np.ndarray, np.ndarray]]:
    """Compute the gradients of the texts' mean logistic loss over the windows in ``window_mask``."""
    unique_codes, inverse = np.unique(
        np.append(codes, len(words.vocabulary)), return_inverse=True
    )
    vocabulary = words.vocabulary.take(unique_codes[:-1])
    inverse = inverse[:-1]
    inputs = embed_words(vocabulary, model.embeddings).take(
        inverse.reshape(codes.shape), axis=0
    )
    outputs, backward = gru.forward(model.weights, inputs)

    outputs = outputs.reshape(window_mask.shape)
    log_odds = (np.logaddexp(0, outputs) * window_mask).sum(axis=1) + model.weights[
        "text_bias"
    ]
    d_log_odds = ((arrays.sigmoid(log_odds) - labels) / len(labels)).astype(np.float32)
    gradients, d_inputs = backward(
        (d_log_odds[:, None] * window_mask * arrays.sigmoid(outputs)).ravel()
    )
    d_vectors = scatter_add_rows(
        inverse, d_inputs.reshape(len(inverse), -1), len(unique_codes)
    )[:-1]
    gradients["text_bias"] = d_log_odds.sum(keepdims=True)
    return gradients, EmbeddingIndices.of(vocabulary).gradients(d_vectors)


def _balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, float]:
    """Return sampled texts, their labels, and the log-odds shift that corrects for class balancing."""
    texts = select_texts(docs).dropna().withColumn("draw", F.xxhash64("text"))
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
    candidates = sizes.join(
        stage_table(deduplicate_labels(labels, "toxic")), "doc_id"
    ).groupBy("draw")
    candidates = stage_table(
        candidates.agg(*alias_columns(size=F.max("size"), label=F.max("label")))
    )
    class_counts = dict(candidates.groupBy("label").count().collect())

    sampled_keys, sampling_rates = [], []
    for label in (0, 1):
        class_candidates = candidates.filter(
            (F.col("label") == label) & (F.col("size") <= max_bytes // 2)
        )
        class_sample = hash_sample(
            class_candidates, F.col("draw"), max_rows // 2
        ).collect()
        n_within_budget = sum(
            total <= max_bytes // 2
            for total in accumulate(row.size for row in class_sample)
        )
        sampled_keys += [(row.draw, label) for row in class_sample[:n_within_budget]]
        sampling_rates.append(max(n_within_budget, 1) / class_counts.get(label, 1))

    keys_df = F.broadcast(
        small_table(docs.sparkSession, sampled_keys, "draw long, label int")
    )
    sample_df = texts.join(keys_df, "draw").select("draw", "text", "label").distinct()
    sample = sample_df.toArrow().sort_by("draw")
    return (
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        np.log(sampling_rates[0] / sampling_rates[1]),
    )
