"""Language-agnostic text quality signals and a document classifier trained on them."""

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymark.llm import arrays

# Each byte class yields one signal: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
SIGNALS = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "stutters",
    "distinct_words",
    "top_word",
    "distinct_lines",
)
_BYTE_CLASS_MASK = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)]
)
_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.3, 0.7, 0.9, 0.97, 0.99, 1)
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 25


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per full text. Null or empty texts get all zeros."""
    data, offsets = arrays.flatten_bytes(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    byte_fractions = (
        histograms
        @ _BYTE_CLASS_MASK.astype(float)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = arrays.split_on_whitespace(texts)
    text_indices = arrays.lengths_to_parent_indices(words.counts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    keys = text_indices << 32 | words.codes
    is_repeat = np.diff(keys, prepend=-1) == 0
    keys.sort()
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    max_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_freq, text_indices[run_starts], np.diff(run_starts, append=len(keys))
    )
    sums = [
        np.diff(arrays.lengths_to_offsets(x)[words.offsets])
        for x in (lengths, lengths <= 3, is_repeat)
    ]
    word_stats = np.column_stack(
        [*sums, np.bincount(text_indices[run_starts], minlength=len(texts)), max_freq]
    )

    lines_per_text = [
        list(filter(None, (text or "").split("\n"))) for text in texts.to_pylist()
    ]
    distinct_line_ratios = [
        len(set(lines)) / max(len(lines), 1) for lines in lines_per_text
    ]
    word_stats = word_stats / np.maximum(words.counts, 1)[:, None]
    return np.column_stack(
        [byte_fractions, np.log1p(words.counts), word_stats, distinct_line_ratios]
    )


@dataclass(frozen=True)
class SignalClassifier:
    """Ridge logistic regression on a piecewise linear basis expansion of each signal."""

    knots: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    @classmethod
    def fit(cls, signals: np.ndarray, labels: np.ndarray) -> Self:
        """Fit using Newton's method. If either class is missing, ``evidence`` is always 0."""
        if len(set(labels)) < 2:
            return cls(np.zeros((1, len(SIGNALS))), np.zeros(1), 0.0)
        knots = np.quantile(signals, _KNOT_QUANTILES, axis=0)
        design = _piecewise_linear_basis(signals, knots)
        penalty = np.append(np.full(design.shape[1] - 1, _RIDGE_PENALTY), 1e-6)
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = arrays.sigmoid(design @ weights)
            hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - penalty * weights
            )
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(knots, weights, float(np.log(labels.mean() / (1 - labels.mean()))))

    def evidence(self, signals: np.ndarray) -> np.ndarray:
        """Return each row's log-likelihood ratio of high-quality to low-quality text."""
        return (
            _piecewise_linear_basis(signals, self.knots) @ self.weights
            - self.base_log_odds
        )


def _piecewise_linear_basis(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: a 0-to-1 ramp per signal and knot interval, then an intercept."""
    ramps = (signals[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-3
    )
    basis = np.clip(ramps, 0, 1).reshape(len(signals), knots[:-1].size)
    return np.column_stack([basis, np.ones(len(signals))])
