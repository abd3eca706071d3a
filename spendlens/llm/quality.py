"""Document quality learned from preference pairs.

A Bradley-Terry model gives each document a score such that the chance of
preferring one document to another is the logistic function of the difference
of their scores.  Scores are linear in a few features of the text, so the model
is fitted by logistic loss on feature differences of pairs of a good and a bad
document.  The cut between keeping and rejecting is a quantile of the scores of
the labelled documents: as large a share is rejected as was labelled bad.

Only fitting uses a sample, of at most ``max_rows`` labelled rows; every
document is scored by its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = ["log_words", "distinct_words", "distinct_pairs", "commonest_word", "word_length", "one_case_words",
            "marked_words", "upper", "digits", "exclamations", "bars", "symbols", "sentence_marks", "line_breaks"]
_COUNTED = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "exclamations": b"!?", "bars": b"|<>{}[]\\^~_=",
            "symbols": b"#$%&*+@", "sentence_marks": b".,;:", "line_breaks": b"\n"}


def text_features(text: str | None) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; an empty text has zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    seen: dict[str, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    n = len(words)
    return [np.log1p(n), len(seen) / n, len(set(zip(words, words[1:]))) / max(1, n - 1), max(seen.values()) / n,
            min(40.0, len(text) / n), sum(k for w, k in seen.items() if w.isupper()) / n,
            sum(k for w, k in seen.items() if not w[-1].isalnum()) / n,
            *(counts[list(chars)].sum() / counts.sum() for chars in _COUNTED.values())]


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, and the score at which documents are kept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold."""
        raw = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.threshold - raw, -500, 500)))


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = 100_000, penalty: float = 1e-3,
                    steps: int = 30, seed: int = 7) -> QualityModel:
    """Fit on labelled rows: ``good`` is true for those preferred to the others.

    ``pairs`` random pairs of a good and a bad row are compared.  Without both
    kinds there is no preference to learn: every document then scores alike, on
    the side of the only label seen.
    """
    mean = features.mean(axis=0) if len(features) else np.zeros(len(FEATURES))
    scale = np.maximum(features.std(axis=0), 1e-6) if len(features) else np.ones(len(FEATURES))
    x = np.clip((features - mean) / scale, -8, 8)
    weights = np.zeros(len(mean))
    if good.all() or not good.any():
        return QualityModel(mean, scale, weights, -1.0 if good.all() else 1.0)
    draw = np.random.default_rng(seed)
    better, worse = x[good], x[~good]
    ahead = better[draw.integers(len(better), size=pairs)] - worse[draw.integers(len(worse), size=pairs)]
    for _ in range(steps):
        preferred = 1 / (1 + np.exp(-ahead @ weights))
        slope = ahead.T @ (1 - preferred) / pairs - penalty * weights
        curve = (ahead * (preferred * (1 - preferred))[:, None]).T @ ahead / pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    ranked = np.sort(x @ weights)
    cut = int((~good).sum())
    return QualityModel(mean, scale, weights, float((ranked[cut - 1] + ranked[cut]) / 2))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 1 or 0.

    At most ``max_rows`` labelled rows are used, those with the smallest hash of
    their id, so a rerun draws the same ones.  Rows with a null id or label are
    left out, and of a repeated label one stays.
    """
    drawn = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("quality", _features("text").alias("x")).toArrow())
    x = np.array(rows["x"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_preferences(x, rows["quality"].to_numpy() == 1)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """The score of a text, 0 to 1; 0.5 and above means keep.  Null counts as empty."""
    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        x = np.array([text_features(t.as_py()) for t in texts], dtype=float).reshape(-1, len(FEATURES))
        return pa.array(model.scores(x))

    return scored(text)
