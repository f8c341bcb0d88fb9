"""Document quality by regularised quadratic discriminant analysis over text statistics.

Each class of labelled documents gives a mean and a covariance of its
statistics; covariances are shrunk towards their pooled value and towards a
multiple of the identity. A document's score is the probability of the good
class from the difference of the two log-densities, each a Mahalanobis
distance taken with a cached Cholesky factor.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.llm.frames import of_text

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
#: Marks that running text uses.
COMMON = b".,;:'\"-()?"
RARE = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in COMMON)
HIGH = bytes(range(128, 256))

STATISTICS = ("rare_marks", "marks", "capitals", "digits", "repeats", "distinct", "word_length", "line_words")


def statistics(text: bytes) -> tuple[float, ...]:
    """Transformed statistics of one text, in the order of ``STATISTICS``.

    Shares are log-odds of smoothed counts, so short texts stay near the middle.
    """
    words = text.split()
    size, n = len(text), len(words)

    def count(marks: bytes) -> int:
        return size - len(text.translate(None, marks))

    def odds(part: float, whole: float, prior: float) -> float:
        """Log-odds of ``part`` in ``whole`` after 20 more cases of which ``prior`` have it."""
        share = (part + 20 * prior) / (whole + 20)
        return float(np.log(share / (1 - share)))

    high = count(HIGH)
    letters = count(UPPER) + count(LOWER) + high
    repeats = sum(map(operator.eq, words, islice(words, 1, None)))
    lines = text.count(b"\n") + 1
    return (
        odds(count(RARE), size, 0.002),
        odds(count(COMMON), size, 0.02),
        odds(count(UPPER), letters, 0.03),
        odds(count(DIGITS), size, 0.002),
        odds(repeats, n, 0.02),
        # Distinct words grow with the square root of a text, roughly.
        float(np.log((len(set(words)) + 5) / (n + 5) ** 0.8)),
        float(np.log((letters - high / 2 + 25) / (n + 5))),
        float(np.log((n + 20) / (lines + 1))),
    )


def with_statistics(docs: DataFrame, text: str = "text", out: str = "statistics") -> DataFrame:
    """``docs`` with the array ``out`` of the statistics of ``text`` (null: as an empty text)."""
    found = of_text(lambda texts: pa.array(map(statistics, texts), pa.list_(pa.float64())), "array<double>")
    return docs.withColumn(out, found(text))


@dataclass
class Discriminant:
    """Means and Cholesky factors of the inverse covariances of the two classes, and the log prior odds of the good one."""

    means: np.ndarray
    factors: np.ndarray
    log_scales: np.ndarray
    log_odds: float

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        density = [-0.5 * (((values - m) @ w) ** 2).sum(axis=1) + s for m, w, s in zip(self.means, self.factors, self.log_scales)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -500, 500)))


def fit(samples: DataFrame, label: str, column: str = "statistics", shrink: float = 0.2, ridge: float = 0.05) -> Discriminant:
    """Fit on every row of ``samples`` whose ``label`` is 0 or 1.

    Only sums of the statistics and of their products, per class, reach the
    driver. ``shrink`` is the weight of the pooled covariance, ``ridge`` that of
    the mean variance on the diagonal. A class with no rows takes the mean and
    covariance of the other, so scores then follow the counts alone; with no
    rows at all every score is one half.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col(column)[i] for i in range(d)]
    sums = [F.count("*").cast("double"), *(F.sum(a) for a in x), *(F.sum(x[i] * x[j]) for i, j in pairs)]
    rows = samples.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.array(*sums).alias("s")).collect()
    total = np.zeros((2, 1 + d + len(pairs)))
    for row in rows:
        total[int(row[0])] = row["s"]
    if not rows:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2), 0.0)
    counts = total[:, 0].copy()
    for k in (0, 1):
        if not counts[k]:
            total[k] = total[1 - k]
    means = total[:, 1 : 1 + d] / total[:, :1]
    spread = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), value in zip(pairs, total[k, 1 + d :]):
            spread[k, i, j] = spread[k, j, i] = value / total[k, 0] - means[k, i] * means[k, j]
    pooled = np.average(spread, axis=0, weights=total[:, 0])
    scale = np.diag(np.maximum(np.diag(pooled), 1e-6))
    factors, log_scales = [], []
    for k in (0, 1):
        covariance = (1 - shrink) * ((1 - ridge) * spread[k] + ridge * np.diag(np.diag(spread[k]))) + shrink * pooled + 1e-3 * scale
        lower = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(lower).T)
        log_scales.append(-np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(log_scales), float(np.log((counts[1] + 1) / (counts[0] + 1))))


def score(docs: DataFrame, model: Discriminant, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability that ``text`` is good in the double ``out`` (null: as an empty text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[bytes]) -> pa.Array:
        values = np.array([statistics(text) for text in texts]).reshape(-1, len(STATISTICS))
        return pa.array(shared.value.probabilities(values))

    return docs.withColumn(out, of_text(run, "double")(text))


def fit_on_labels(docs: DataFrame, labels: DataFrame, ident: str = "doc_id", text: str = "text", label: str = "quality", fold: int = 5) -> Discriminant:
    """Fit on the labelled documents but for one in ``fold``, which is held out by a checksum of its id.

    Repeated documents or labels count as often as they meet; rows without an
    id or label are left out.
    """
    known = labels.where(~held_out(ident, fold)).select(F.col(ident).alias("_label_of"), F.col(label).alias("_label"))
    found = with_statistics(docs.select(F.col(ident).alias("_id"), F.col(text).alias("_text")).where(~held_out("_id", fold)), "_text").drop("_text")
    return fit(found.join(known, F.col("_id") == F.col("_label_of")), "_label")


def held_out(ident: str, fold: int = 5):
    """Whether the CRC-32 of the id as text is divisible by ``fold``."""
    return F.coalesce(F.crc32(F.col(ident).cast("string").cast("binary")) % fold == 0, F.lit(False))
