"""Document quality by attention over passages.

Every passage of ``PASSAGE_WORDS`` words is encoded (its surface statistics
through a learned layer), gated attention learned from document labels weighs
the passages, and the weighted representation is scored.  A long document with
one broken part and many clean ones is judged by the passages that matter.

Defined cases: a NULL or empty text is one passage without words and gets a
score like any other.  Repeated rows get equal scores.  Without labelled
documents of both kinds every document scores the share of good labels (1 when
there are none), so an untrained filter keeps all.  Texts are read whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import training_texts

PASSAGE_WORDS = 128
KEEP_SCORE = 0.3
# Bytes counted by kind: other (0), upper case, digit, markup symbol, exclamation, punctuation, non-ASCII.
_KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!", b".,;:?", range(128, 256)), 1):
    _KINDS[list(_chars)] = _kind
N_FEATURES = 11


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of every passage of every text, and the number of the text each passage belongs to."""
    doc, counts, joined = [], [], []
    for i, text in enumerate(texts):
        words = (text or "").split() or [""]
        for k in range(0, len(words), PASSAGE_WORDS):
            part = words[k:k + PASSAGE_WORDS]
            doc.append(i)
            counts.append((len(part), len(set(part)), sum(map(eq, part, part[1:]))))
            joined.append((" " + "".join(part)).encode("utf-8", "replace"))
    if not doc:
        return np.zeros((0, N_FEATURES)), np.zeros(0, dtype=np.int64)
    size = np.array([len(x) for x in joined])
    kinds = _KINDS[np.frombuffer(b"".join(joined), dtype=np.uint8)]
    starts = np.cumsum(size) - size
    shares = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / size for k in range(1, 7)]
    n, distinct, runs = np.array(counts, dtype=float).T
    stats = [np.log1p(n), distinct / n, runs / n, np.log1p(size / n), np.sqrt(distinct / n)]
    return np.column_stack([*shares, *stats]), np.array(doc)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Weights of the encoder, the attention and its gate, and the final layer."""

    center: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]
    constant: float | None = None

    def forward(self, x: np.ndarray, doc: np.ndarray, n_docs: int) -> dict[str, np.ndarray]:
        w = self.layers
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        e = np.exp(np.clip((t * g) @ w["weigh"], -30, 30))
        a = e / np.bincount(doc, e, n_docs)[doc]
        z = np.column_stack([np.bincount(doc, a * column, n_docs) for column in h.T])
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["score_bias"])}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.constant is not None or not texts:
            return np.full(len(texts), self.constant or 0.0)
        x, doc = passage_features(texts)
        return self.forward((x - self.center) / self.scale, doc, len(texts))["p"]


def _gradients(model: QualityModel, x: np.ndarray, doc: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    w, f = model.layers, model.forward(x, doc, len(y))
    h, t, g, a = f["h"], f["t"], f["g"], f["a"]
    miss = (f["p"] - y) / len(y)
    toward = miss[doc, None] * w["score"]
    gain = a * np.sum(h * toward, axis=1)
    weigh = gain - a * np.bincount(doc, gain, len(y))[doc]
    attend = weigh[:, None] * w["weigh"] * g * (1 - t ** 2)
    gate = weigh[:, None] * w["weigh"] * t * g * (1 - g)
    encode = (a[:, None] * toward + attend @ w["attend"].T + gate @ w["gate"].T) * (1 - h ** 2)
    return {"encode": x.T @ encode, "encode_bias": encode.sum(0), "attend": h.T @ attend, "gate": h.T @ gate,
            "weigh": (t * g).T @ weigh, "score": f["z"].T @ miss, "score_bias": np.array([miss.sum()])}


def train_quality(x: np.ndarray, doc: np.ndarray, labels: np.ndarray, hidden: int = 16, steps: int = 300,
                  seed: int = 7) -> QualityModel:
    """Fit the whole model to document labels by full-batch gradient steps (Adam).

    ``x`` has a row of statistics per passage, ``doc`` the passage's document,
    numbered as in ``labels``.
    """
    y = np.asarray(labels, dtype=float)
    if len(y) == 0 or y.min() == y.max():
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), {}, float(y.mean()) if len(y) else 1.0)
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape)
    model = QualityModel(x.mean(0), x.std(0) + 1e-6, {
        "encode": draw(N_FEATURES, hidden), "encode_bias": np.zeros(hidden), "attend": draw(hidden, hidden),
        "gate": draw(hidden, hidden), "weigh": draw(hidden), "score": draw(hidden), "score_bias": np.zeros(1)})
    x = (x - model.center) / model.scale
    mean = {k: np.zeros_like(v) for k, v in model.layers.items()}
    square = {k: np.zeros_like(v) for k, v in model.layers.items()}
    for step in range(1, steps + 1):
        for k, grad in _gradients(model, x, doc, y).items():
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            square[k] = 0.99 * square[k] + 0.01 * grad ** 2
            model.layers[k] = model.layers[k] * 0.9999 - 0.03 * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 5_000) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents outside the held-out fold.

    Executors compute the passage statistics; only those reach the driver.
    """

    @F.pandas_udf("binary")
    def statistics(texts: pd.Series) -> pd.Series:
        x, doc = passage_features(list(texts))
        parts = np.split(x.astype(np.float32), np.searchsorted(doc, np.arange(1, len(texts))))
        return pd.Series([part.tobytes() for part in parts])

    sample = training_texts(docs, labels, "quality", max_documents).select("label", statistics("text").alias("x"))
    rows = sample.collect()
    passages = [np.frombuffer(r["x"], dtype=np.float32).reshape(-1, N_FEATURES) for r in rows]
    doc = np.repeat(np.arange(len(rows)), [len(p) for p in passages])
    return train_quality(np.concatenate([np.zeros((0, N_FEATURES)), *passages]), doc,
                         np.array([r["label"] for r in rows]))


def quality(text: Column | str, model: QualityModel) -> Column:
    """Probability that a document is of good quality."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts)))

    return score(text)


def drop_poor(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``keep_score``, with all their columns."""
    return docs.where(quality("text", fit_quality(docs, labels)) >= keep_score)
