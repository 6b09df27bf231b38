"""Text quality by regularised quadratic discriminant analysis of document statistics.

Good and bad text each get a Gaussian over transformed statistics of a
document. Class covariances are shrunk towards their own diagonal; their
Cholesky factors are computed once and give the Mahalanobis distances. The
difference of the log densities is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm.common import fit_logistic, map_rows, one_label, remainder, sigmoid, table
from gridclimate.session import store_and_reload, work_dir

FOLDS, HELD_OUT = 4, 2
KEEP_FROM = 0.7
N_STATISTICS = 13


def _bytes_in(chars: str) -> np.ndarray:
    flags = np.zeros(256)
    flags[list(chars.encode())] = 1
    return flags


# Shares of a text's bytes that are of interest, one column each.
BYTE_KINDS = np.column_stack(
    [
        _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _bytes_in("0123456789"),
        _bytes_in(".,;:?'\"-()"),
        _bytes_in("#$%&*!|<>{}[]=+~^@/\\_"),
        _bytes_in(" \t\r\n"),
        _bytes_in("\n"),
    ]
)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text; an empty or null text has all of them at their lowest."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = (text or "").split()
    n, distinct = len(words), len(set(words))
    shares = np.bincount(raw, minlength=256) @ BYTE_KINDS / max(1, len(raw))
    repeats = sum(map(eq, words, words[1:])) / max(1, n)
    bare = sum(map(str.isalpha, words)) / max(1, n)
    short = sum(len(w) == 1 for w in words) / max(1, n)
    rates = np.append(shares, [repeats, short, 1 - bare])
    return [
        np.log1p(n),
        np.log1p(len(raw) / max(1, n)),
        np.log1p(distinct) - np.log1p(n),
        *np.log(rates + 0.003),
        np.log1p(len(raw)) ** 0.5,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every row."""

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            yield doc_id, statistics(text)

    return map_rows(docs, ["doc_id", "text"], "doc_id long, x array<double>", rows)


@dataclass
class Discriminant:
    """Two Gaussians and the calibration of their log-density difference."""

    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors of the shrunk covariances
    log_norms: np.ndarray
    calibration: np.ndarray

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, compressed for far outliers."""
        logs = [
            -0.5 * np.square((x - mean) @ factor.T).sum(axis=1) + norm
            for mean, factor, norm in zip(self.means, self.factors, self.log_norms)
        ]
        return np.arcsinh((logs[1] - logs[0]) / 2)

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.difference(x) * self.calibration[0] + self.calibration[1])


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows of (label, x). Only sums leave the executors: their number does not grow with the rows.

    Without two labelled rows of each class there is nothing to tell apart, and every text scores 1.
    """
    size = N_STATISTICS
    entries = F.transform(
        F.sequence(F.lit(0), F.lit(size * size - 1)),
        lambda i: F.get(F.col("x"), (i / size).cast("int")) * F.get(F.col("x"), (i % size).cast("int")),
    )
    sums = (
        labelled.select("label", F.posexplode(F.concat(F.array(F.lit(1.0)), "x", entries)).alias("i", "v"))
        .groupBy("label", "i")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    totals = np.zeros((2, 1 + size + size * size))
    for row in sums:
        totals[row.label, row.i] = row.v
    n = totals[:, 0]
    if n.min() < 2:
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2), np.array([0.0, 30.0]))
    means = totals[:, 1 : 1 + size] / n[:, None]
    squares = totals[:, 1 + size :].reshape(2, size, size) / n[:, None, None]
    covariances = squares - means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.tensordot(n / n.sum(), covariances, 1).diagonal() * 0.05 + 1e-4)
    factors, norms = [], []
    for covariance in covariances:
        shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(covariance.diagonal()) + pooled
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        norms.append(-np.log(lower.diagonal()).sum())
    model = Discriminant(means, np.array(factors), np.array(norms), np.array([1.0, 0.0]))
    model.calibration = _calibrate(model, labelled)
    return model


def _calibrate(model: Discriminant, labelled: DataFrame) -> np.ndarray:
    """Logistic calibration from counts of labels in fine steps of the difference."""

    def rows(labels: list, xs: list) -> Iterator[tuple]:
        steps = np.round(model.difference(np.array(xs)) * 20).astype(int)
        yield from zip(labels, steps.tolist())

    counts = map_rows(labelled, ["label", "x"], "label int, step long", rows).groupBy("label", "step").count().collect()
    y, x, weight = (np.array([row[i] for row in counts], float) for i in range(3))
    return fit_logistic(x[:, None] / 20, y, weight)


def scores(statistics_of: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) for rows of (doc_id, x)."""

    def rows(ids: list, xs: list) -> Iterator[tuple]:
        yield from zip(ids, model.score(np.array(xs)).tolist())

    return map_rows(statistics_of, ["doc_id", "x"], "doc_id long, score double", rows)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` holds doc_id and quality (1 good, 0 bad). A quarter of the
    documents, chosen by a checksum of their id, never takes part in the fit.
    Repeated rows are scored once each; null texts count as empty.
    """
    work_dir(docs.sparkSession)
    found = store_and_reload(with_statistics(docs), docs.sparkSession, "text-statistics")
    wanted = one_label(labels, "quality").where(remainder(F.col("doc_id"), FOLDS) != HELD_OUT)
    model = fit(store_and_reload(found.join(wanted, "doc_id").select("label", "x"), docs.sparkSession, "quality-training"))
    return scores(found, model).select(
        "doc_id",
        (remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
