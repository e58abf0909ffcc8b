"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text becomes a few statistics (shares of capitals and symbols, word length, repetition
and so on), transformed so that they are roughly normal. Each class gets its mean and its
covariance, shrunk towards the covariance of all rows. A text's score comes from the
difference of the two log densities, whose Mahalanobis distances use Cholesky factors that
are computed once.

Fitting needs only counts, sums and products of the statistics for each class, which Spark
sums over all labelled rows. Null and empty texts have defined statistics and so a score.
If a class has no labelled row, every score is the share of class 1. Repeated rows count
each. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "size", "capitals", "symbols", "stops", "digits", "lines", "word_length", "short_words",
    "distinct_words", "commonest_word", "distinct_lines", "repeated_neighbours",
)
SHRINKAGE = 0.1
THRESHOLD = 0.7


def _log_share(part: float, whole: float) -> float:
    """A share on a log scale on which 0 lies near a thousandth."""
    return math.log(part / max(whole, 1) + 1e-3)


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of STATISTICS."""
    raw = (text or "").encode("utf-8", "replace")
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = int(seen[65:91].sum()), int(seen[97:123].sum()), int(seen[48:58].sum())
    spaces = int(seen[32] + seen[9:14].sum())
    letters = upper + lower + int(seen[128:].sum())
    stops = int(seen[ord(".")] + seen[ord(",")])
    symbols = len(raw) - letters - digits - spaces - stops
    words, lines = raw.split(), raw.split(b"\n")
    counts = Counter(words)
    n = len(words)
    return [
        math.log1p(len(raw)),
        _log_share(upper, letters),
        _log_share(symbols, len(raw)),
        _log_share(stops, n),
        _log_share(digits, len(raw)),
        _log_share(len(lines), n),
        math.log1p(letters / max(n, 1)),
        _log_share(sum(c for w, c in counts.items() if len(w) <= 3), n),
        math.log1p(len(counts)) / math.log1p(max(n, 1)),
        _log_share(max(counts.values(), default=0), n),
        _log_share(len(lines) - len(set(lines)), len(lines)),
        _log_share(sum(map(bytes.__eq__, words, words[1:])), n),
    ]


def add_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one double column for each of STATISTICS."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(s.as_py()) for s in batch["text"]]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, rows.T)], ["doc_id", *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class QuadraticDiscriminant:
    """Class means with the inverse Cholesky factors and log determinants of the covariances."""

    prior: float  # share of class 1
    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    log_dets: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        if not self.means:
            return np.full(len(x), self.prior)
        log_density = []
        for mean, whitener, log_det in zip(self.means, self.whiteners, self.log_dets, strict=True):
            distance = (((x - mean) @ whitener.T) ** 2).sum(1)
            log_density.append(-(distance + log_det) / 2)
        odds = log_density[0] - log_density[1] + math.log((1 - self.prior) / self.prior)
        return 1 / (1 + np.exp(np.clip(odds, -700, 700)))


def fit(labelled: DataFrame, label: str) -> QuadraticDiscriminant:
    """Fit on rows that have STATISTICS and a 0/1 column ``label`` (null labels are skipped)."""
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]
    sums = [F.sum(s) for s in STATISTICS] + [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    known = labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).agg(F.count("*"), *sums)
    classes = {row[0]: row[1:] for row in known.collect()}
    total = sum(c[0] for c in classes.values())
    prior = classes[1][0] / total if 1 in classes else 0.0
    if len(classes) < 2:
        return QuadraticDiscriminant(prior, [], [], [])
    size = len(STATISTICS)
    means, scatters, counts = [], [], []
    for k in (0, 1):
        n, first, second = classes[k][0], np.array(classes[k][1 : 1 + size]), np.zeros((size, size))
        for (i, j), value in zip(pairs, classes[k][1 + size :], strict=True):
            second[i, j] = second[j, i] = value
        means.append(first / n)
        scatters.append(second - np.outer(first, first) / n)
        counts.append(n)
    pooled = sum(scatters) / total + 1e-6 * np.eye(size)
    factors = [np.linalg.cholesky((1 - SHRINKAGE) * s / n + SHRINKAGE * pooled) for s, n in zip(scatters, counts, strict=True)]
    log_dets = [2 * float(np.log(np.diag(f)).sum()) for f in factors]
    return QuadraticDiscriminant(prior, means, [np.linalg.inv(f) for f in factors], log_dets)


def score(statistics: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id, score, predicted`` for rows made by ``add_statistics``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch[s].to_numpy(zero_copy_only=False) for s in STATISTICS], 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(x))], ["doc_id", "score"])

    scored = statistics.select("doc_id", *STATISTICS).mapInArrow(apply, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
