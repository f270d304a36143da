"""Toxicity severity by cumulative-link ordinal regression over sparse word features.

One set of word weights serves all grades: the score of a text is the sum of the
weights of its distinct words, and P(grade > k) = sigmoid(score - threshold k)
with thresholds in ascending order.  The expected severity is the sum of these
probabilities.  The model is fitted on at most MAX_TRAINING_ROWS labelled rows,
chosen by a hash of their id; every document is scored over its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

MAX_TRAINING_ROWS = 10_000
MIN_DOCUMENTS = 5
STEPS = 300
LEARNING_RATE = 0.2
SHRINKAGE = 1e-3
TOXIC_FROM = 0.3
_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[int]:
    """The distinct lower-case words of a text, without digits and marks, as 64-bit hashes."""
    return {xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in set(_WORD.findall((text or "").lower()))}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """Word weights shared by all grades, and one ascending threshold between each two grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        score = sum(self.weights[w] for w in self.weights.keys() & distinct_words(text))
        return _sigmoid(score - self.thresholds)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Fit grades 0, 1, ... by proximal gradient steps on the penalised likelihood.

    Each row holds the distinct word hashes of one text.  Weights of words that
    don't help end at exactly 0 and are left out.  With fewer than two grades in
    the rows, every text is predicted the lowest one.
    """
    top = int(grades.max()) if len(grades) else 0
    if top == 0 or len(set(grades.tolist())) < 2:
        return OrdinalModel({}, np.full(max(top, 1), 10.0))
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    words, column, times = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    often = times >= MIN_DOCUMENTS
    row, column = row[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    words = words[often]
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log((1 - share) / share) + 1e-3 * np.arange(top))
    weights, seen_w, seen_t = np.zeros(len(words)), np.full(len(words), 1e-8), np.full(top, 1e-8)
    here = np.arange(len(rows))
    for _ in range(STEPS):
        score = np.bincount(row, weights[column], len(rows))
        above = np.column_stack([np.ones(len(rows)), _sigmoid(score[:, None] - thresholds), np.zeros(len(rows))])
        a, b = above[here, grades], above[here, grades + 1]
        p = np.maximum(a - b, 1e-9)
        grad_t = np.zeros(top + 2)
        np.add.at(grad_t, grades, -a * (1 - a) / p)
        np.add.at(grad_t, grades + 1, b * (1 - b) / p)
        grad_w = np.bincount(column, (1 - a - b)[row], len(words)) / len(rows)
        grad_t = grad_t[1:-1] / len(rows)
        seen_w += grad_w ** 2
        seen_t += grad_t ** 2
        rate = LEARNING_RATE / np.sqrt(seen_w)
        weights += rate * grad_w
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SHRINKAGE, 0)
        thresholds = np.maximum.accumulate(thresholds + LEARNING_RATE * grad_t / np.sqrt(seen_t))
    return OrdinalModel({int(w): float(x) for w, x in zip(words, weights, strict=True) if x}, thresholds)


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean, 1 for mildly and 2 for severely toxic.

    Words that are ten times as frequent in toxic texts count as abuse.  The
    half of the toxic texts with more distinct words of abuse is severe.
    """
    if not len(rows):
        return toxic
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    words, column = np.unique(np.concatenate(rows), return_inverse=True)
    bad = np.bincount(column, toxic[row], len(words))
    good = np.bincount(column, 1 - toxic[row], len(words))
    n_bad, n_good = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    abuse = (bad >= MIN_DOCUMENTS) & (bad / n_bad > 10 * (good + 0.5) / n_good)
    found = np.bincount(row, abuse[column], len(rows))
    abusive = found[(toxic == 1) & (found > 0)]
    return toxic + ((toxic == 1) & (found > (np.median(abusive) if len(abusive) else np.inf))).astype(np.int64)


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> OrdinalModel:
    """Fit on a bounded sample of the labelled rows; rows without an id, label or text are left out."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label")).dropna()
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_ROWS))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
              .join(F.broadcast(chosen), "id")
              .mapInPandas(_sample_words, "id long, label long, words binary").toPandas()
              .drop_duplicates("id").sort_values("id"))
    rows = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    toxic = (sample["label"].to_numpy() > 0).astype(np.int64)
    return fit_ordinal(rows, severity_grades(rows, toxic))


def _sample_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [np.array(sorted(distinct_words(t)), np.uint64).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "words": words})


def score_toxicity(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``expected_severity``, ``grade`` and ``toxic``.

    ``grade`` is the most probable grade, and ``toxic`` tells whether a grade
    above 0 has a probability of TOXIC_FROM or more.  NULL and empty texts have no words and
    get the severity of a text without evidence.  Repeated rows give repeated
    results; an empty table gives an empty one.  Other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            above = np.array([model.above(t) for t in batch["text"]]).reshape(len(batch), -1)
            each = -np.diff(np.column_stack([np.ones(len(batch)), above, np.zeros(len(batch))]))
            yield pd.DataFrame({"id": batch["id"], "expected_severity": above.sum(axis=1),
                                "grade": each.argmax(axis=1), "toxic": above[:, 0] >= TOXIC_FROM})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        score, "id long, expected_severity double, grade int, toxic boolean").withColumnRenamed("id", id_col)
