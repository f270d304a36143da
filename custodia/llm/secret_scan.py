"""Secrets in texts: fixed rules, and a character network over every other candidate.

Three rules always count: ``assign`` (a password, secret, token or API key that
is given a value), ``access`` (access key ids) and ``hex`` (long hexadecimal
strings).  Every other long run of key characters is a candidate.  A
convolutional network reads it with its surroundings, long ones in overlapping
windows, and adds it as ``model`` if the highest calibrated probability passes
the threshold.

The network is trained on findings of the rules (secrets) and on host names,
paths and plain numbers (not secrets) in at most MAX_TRAINING_DOCS documents.
Other candidates may be keys of a format without a rule, so they teach nothing.  Half of the time it sees
a candidate without its surroundings, so that it learns what keys look like and
not only what stands before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCS = 20_000
MIN_RECALL = 0.95
BEFORE, INSIDE, AFTER = 24, 48, 8
FILTERS, WIDTH, EPOCHS, BATCH = 16, 5, 12, 64
KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")

_SEPARATOR = re.compile(r"[+/_=.-]+")
_PLAIN = re.compile(r"[0-9]*|v[0-9]{1,3}|(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})|[a-z]{3,15}[0-9]{1,3}")

Span = tuple[int, int, int]


def rule_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) that the three rules find, by start and then by kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long runs of key characters with a digit, without the known spans (sorted by start) in them."""
    free, at = [], 0
    for start, _, end in known:
        free.append((at, start))
        at = max(at, end)
    free.append((at, len(text)))
    runs = (m.span() for lo, hi in free if hi > lo for m in _CANDIDATE.finditer(text, lo, hi))
    return [(s, e) for s, e in runs if any(c.isdigit() for c in text[s:e])]


def harmless(candidate: str) -> bool:
    """Whether a candidate consists of words and plain numbers, like host names and paths."""
    return all(map(_PLAIN.fullmatch, _SEPARATOR.split(candidate)))


def window(text: str, start: int, end: int) -> np.ndarray:
    """Codes of the first INSIDE characters and of those around them; 0 where there are none."""
    parts = ((text[max(0, start - BEFORE):start], BEFORE, True), (text[start:min(end, start + INSIDE)], INSIDE, False),
             (text[end:end + AFTER], AFTER, False))
    codes = []
    for part, size, right in parts:
        own = [c if c < 127 else 127 for c in map(ord, part)]
        codes += [0] * (size - len(own)) + own if right else own + [0] * (size - len(own))
    return np.array(codes, dtype=np.int64)


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """Windows over a whole candidate, each half a window after the one before; the last one ends with it."""
    last = max(start, end - INSIDE)
    return [window(text, at, min(end, at + INSIDE)) for at in [*range(start, last, INSIDE // 2), last]]


@dataclass
class CharacterNetwork:
    """One convolution over characters, the maximum of each filter, and a logistic output."""

    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    precision: float | None = None

    def _filters(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = x.shape[1] - WIDTH + 1
        h = sum(self.kernel[k][x[:, k:k + steps]] for k in range(WIDTH)) + self.bias
        at = h.argmax(axis=1)
        return np.maximum(np.take_along_axis(h, at[:, None, :], 1)[:, 0], 0), at

    def score(self, x: np.ndarray) -> np.ndarray:
        """The output before calibration."""
        return self._filters(x)[0] @ self.out + self.out_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The calibrated probability that each window holds a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.score(x) + self.shift, -30, 30)))

    def learn(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One gradient step on the weighted log loss."""
        pooled, at = self._filters(x)
        error = weight * (1 / (1 + np.exp(-np.clip(pooled @ self.out + self.out_bias, -30, 30))) - y) / len(y)
        back = error[:, None] * self.out * (pooled > 0)
        self.out -= rate * (pooled.T @ error)
        self.out_bias -= rate * error.sum()
        self.bias -= rate * back.sum(axis=0)
        for k in range(WIDTH):
            chars = np.take_along_axis(x, at + k, 1)
            np.add.at(self.kernel[k], (chars, np.arange(FILTERS)[None, :]), -rate * back)


def alone(x: np.ndarray) -> np.ndarray:
    """Windows without what surrounds the candidate."""
    x = x.copy()
    x[:, :BEFORE] = 0
    x[:, BEFORE + INSIDE:] = 0
    return x


def train(x: np.ndarray, y: np.ndarray, seed: int = 7) -> CharacterNetwork | None:
    """Train on three quarters of the windows, calibrate and set the threshold on the rest.

    The threshold is the highest that still finds MIN_RECALL of the held-out
    secrets, with and without surroundings; ``precision`` is what it gives there.
    Returns None without both kinds of examples, or with too few to hold some out.
    """
    if min(y.sum(), (1 - y).sum()) < 4:
        return None
    r = np.random.default_rng(seed)
    order = r.permutation(len(y))
    order = order[np.argsort(y[order], kind="stable")]
    held = np.zeros(len(y), bool)
    held[order[::4]] = True
    net = CharacterNetwork(r.normal(0, 0.1, (WIDTH, 128, FILTERS)), np.zeros(FILTERS), r.normal(0, 0.3, FILTERS))
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    own = np.flatnonzero(~held)
    steps = max(EPOCHS * len(own) // BATCH, 400)
    for step in range(steps):
        i = r.choice(own, BATCH)
        seen = x[i].copy()
        bare = r.random(BATCH) < 0.5
        seen[bare] = alone(seen[bare])
        net.learn(seen, y[i], weight[i], 0.5 * (1 - step / steps) + 0.02)
    x, truth = np.concatenate([x[held], alone(x[held])]), np.tile(y[held], 2)
    score = net.score(x)
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(net.scale * score + net.shift, -30, 30))) - truth
        net.scale -= 0.1 * (error * score).mean()
        net.shift -= 0.1 * error.mean()
    p = net.probability(x)
    net.threshold = float(np.quantile(p[truth == 1], 1 - MIN_RECALL, method="lower"))
    net.precision = float(truth[p >= net.threshold].mean())
    return net


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            known = rule_spans(text)
            values = [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
            values += [(s, e) for s, k, e in known if k and not any(a < e and s < b for a, b in values)]
            rows += [(1, w) for v in values for w in windows(text, *v)]
            rows += [(0, w) for s, e in candidates(text, known) if harmless(text[s:e]) for w in windows(text, s, e)]
        yield pd.DataFrame(rows, columns=["label", "codes"])


def fit_on_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> CharacterNetwork | None:
    """Train the network on the findings in a bounded sample of ``docs``, chosen by a hash of the id."""
    ids = docs.select(F.col(id_col).alias("id")).dropna().distinct()
    chosen = ids.orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_DOCS)
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
             .join(F.broadcast(chosen), "id").select("text")
             .mapInPandas(_examples, "label int, codes array<long>").distinct().toPandas())
    if found.empty:
        return None
    rows = sorted((tuple(codes), label) for codes, label in zip(found["codes"], found["label"], strict=True))
    return train(np.array([codes for codes, _ in rows]), np.array([label for _, label in rows]))


def find_spans(text: str, net: CharacterNetwork | None) -> list[Span]:
    """All spans of a text, by start and then by kind."""
    spans = rule_spans(text)
    others = candidates(text, spans) if net else []
    found, parts = set(), ((c, w) for c in others for w in windows(text, *c))
    while part := list(islice(parts, 512)):
        x = np.stack([w for _, w in part])
        # Surroundings of a new kind must not hide what looks like a key by itself.
        p = np.maximum(net.probability(x), net.probability(alone(x)))
        found |= {(s, 3, e) for ((s, e), _), x in zip(part, p, strict=True) if x >= net.threshold}
    return sorted([*spans, *found])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def scan_secrets(docs: DataFrame, net: CharacterNetwork | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, counts by rule, the digest of the rules' spans, all spans.

    A span is ``kind:start:end`` in characters with an exclusive end; spans are
    joined by commas.  NULL and empty texts have none.  Repeated rows give
    repeated results; an empty table gives an empty one.  Other columns are
    ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                spans = find_spans(text or "", net)
                base = [s for s in spans if s[1] < 3]
                n = [sum(s[1] == k for s in base) for k in range(3)]
                rows.append((doc, *n, sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            yield pd.DataFrame(rows, columns=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    ).withColumnRenamed("id", id_col)
