"""Toxicity of documents, and the sentences to blame, learned from document labels only.

This is multiple-instance learning.  A sentence is toxic with probability
``sigmoid(BIAS + weights of its marked terms)``, terms being its words and their
first ``STEM`` letters, which catches inflected and compound forms.  A document is
toxic if any of its sentences is (noisy-or), or by a small leak that absorbs
labels no sentence explains.  Training adjusts the term weights so that the noisy-or of the
sentences fits the document labels; the same sentence probabilities then
locate the offending passages.

Defined cases: a NULL or empty text, or one without marked terms, scores the
leak.  Repeated rows get equal scores.  Without toxic training documents no
term is marked and every document scores the leak.  Texts of any length are
read whole.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import stored, training_texts

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
STEM = 5
# A sentence needs evidence from its terms before it counts as toxic.
BIAS = -4.0
RESULT = "score double, offending array<struct<start: int, end: int, score: double>>"


def terms(text: str) -> set[str]:
    """The words of ``text`` in lower case, and their stems."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:STEM] for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    leak: float

    def assess(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that ``text`` is toxic, and its sentences that are more likely toxic than not."""
        clean, offending = 1.0 - self.leak, []
        marked = self.weights.keys()
        if text and not marked.isdisjoint(terms(text)):
            for m in SENTENCE.finditer(text):
                hits = marked & terms(m[0])
                if hits:
                    p = 1 / (1 + math.exp(-BIAS - sum(self.weights[w] for w in hits)))
                    clean *= 1.0 - p
                    if p >= 0.5:
                        offending.append((m.start(), m.end(), p))
        return 1.0 - clean, offending


def _marked_terms(texts: DataFrame, min_documents: int) -> list[str]:
    """All terms at least three times as frequent in toxic documents as in others."""

    @F.pandas_udf("array<string>")
    def of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: sorted(terms(t or "")))

    toxic, total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    rate = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("n") - F.col("toxic") + 0.5) / (total - toxic + 1))
    found = (texts.select("label", F.explode(of("text")).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
             .where((F.col("toxic") >= min_documents) & (rate >= 3))
             .orderBy(F.desc("toxic"), "term"))
    return [r["term"] for r in found.collect()]


def _fit_noisy_or(bags: list[list[list[int]]], labels: np.ndarray, n_terms: int, steps: int,
                  sparsity: float) -> tuple[np.ndarray, float]:
    """Term weights and leak that maximise the likelihood of the document labels.

    ``bags`` holds, per document, the marked terms of each sentence that has
    any.  Weights are kept non-negative and sparse (a proximal step), so terms
    that merely occur beside a toxic one lose their weight to it.
    """
    doc, sentence, term = [], [], []
    for i, bag in enumerate(bags):
        for found in bag:
            term += found
            sentence += [len(doc)] * len(found)
            doc.append(i)
    doc, sentence, term = (np.array(x, dtype=np.int64) for x in (doc, sentence, term))
    w, leak = np.full(n_terms, 3.0), -3.0
    mean, square = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-BIAS - np.bincount(sentence, w[term], len(doc))))
        leaked = 1 / (1 + np.exp(-leak))
        log_clean = np.log1p(-leaked) + np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels))
        clean = np.exp(log_clean)
        blame = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        grad = np.append(np.bincount(term, (blame[doc] * p)[sentence], n_terms), np.sum(blame * leaked))
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-3)
        shrink = 0.1 * sparsity / (np.sqrt(square[:-1] / (1 - 0.99 ** step)) + 1e-3)
        w, leak = np.maximum(w - move[:-1] - shrink, 0), leak - move[-1]
    return w, 1 / (1 + math.exp(-leak))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, min_documents: int = 3,
                 steps: int = 400, sparsity: float = 0.3) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled documents outside the held-out fold.

    Spark finds the terms that occur more in toxic documents; only the
    positions of those terms reach the driver, where the weights are fitted.
    """
    texts = stored(training_texts(docs, labels, "toxic", max_documents), "toxicity")
    marked = _marked_terms(texts, min_documents)
    number = {t: i for i, t in enumerate(marked)}

    @F.pandas_udf("array<array<int>>")
    def sentences(text: pd.Series) -> pd.Series:
        def of(t):
            found = (number.keys() & terms(s) for s in SENTENCE.findall(t or ""))
            return [sorted(number[x] for x in hits) for hits in found if hits]
        return text.map(of)

    rows = texts.select("label", sentences("text").alias("bag")).collect()
    if not rows:
        return ToxicityModel({}, 0.0)
    weights, leak = _fit_noisy_or([r["bag"] for r in rows], np.array([r["label"] for r in rows]), len(marked),
                                  steps, sparsity)
    return ToxicityModel({w: float(x) for w, x in zip(marked, weights) if x > 0}, min(leak, 0.49))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Struct of the document's ``score`` and its ``offending`` sentences (start, end, score)."""

    @F.pandas_udf(RESULT)
    def assess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.assess(t) for t in texts], columns=["score", "offending"])

    return assess(text)
