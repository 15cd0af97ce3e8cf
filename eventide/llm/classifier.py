"""A quality classifier: regularised quadratic discriminant analysis over statistics of a text.

Each class of labelled texts is described by the mean and covariance of its transformed statistics.
The covariance is shrunk towards a diagonal one, so that a small class still gives a usable model.
A text's score is the probability of class 1 under the two normal densities, whose Mahalanobis
distances come from Cholesky factors computed once. The sums behind means and covariances are
aggregated by Spark over all labelled texts; only those few numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rules import count_text
from eventide.session import work_path

FEATURES = ["length", "symbols", "marks", "capitals", "duplicate_lines", "repeated_words", "word_length"]
ACCEPT = 0.3


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; null and empty texts give zeros.

    Logarithms bring shares, most of which are near zero, closer to a normal distribution.
    """
    words, chars, symbols, duplicates, repeated, lines, marks, capitals = count_text(text)
    if not words:
        return [0.0] * len(FEATURES)
    return [np.log1p(words), np.log1p(20 * symbols / words), np.log1p(20 * marks / chars),
            np.log1p(20 * capitals / chars), np.log1p(5 * duplicates / lines), np.log1p(10 * repeated / words),
            np.log(chars / words)]


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor and log determinant of the covariance."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1,
           least_deviation: float = 0.1) -> Discriminant:
        """The model of two classes given their row counts, sums and sums of outer products.

        ``least_deviation`` is added to every statistic's spread: a statistic that is constant in a
        class must not decide alone.
        """
        means = sums / counts[:, None]
        factors, log_dets = [], []
        for count, mean, product in zip(counts, means, products):
            covariance = product / count - np.outer(mean, mean)
            target = np.diag(np.diag(covariance))
            covariance = (1 - shrinkage) * covariance + shrinkage * target + np.eye(len(mean)) * least_deviation**2
            lower = np.linalg.cholesky(covariance)
            factors.append(np.linalg.inv(lower))
            log_dets.append(2 * np.log(np.diag(lower)).sum())
        return cls(np.log(counts / counts.sum()), means, np.array(factors), np.array(log_dets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        log_density = [prior - 0.5 * (log_det + (((rows - mean) @ factor.T) ** 2).sum(axis=1))
                       for prior, mean, factor, log_det in zip(self.priors, self.means, self.factors, self.log_dets)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def text_statistics(text: Column) -> Column:
    """``statistics`` as an array column. The optimizer may not repeat or move it."""
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([statistics(text) for text in batch], dtype=object)
    return F.pandas_udf(batches, "array<double>").asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit(statistics_of: DataFrame, labels: DataFrame) -> Discriminant:
    """Learns from every labelled row of ``doc_id, x`` that is not held out.

    Raises ValueError if a class has no rows.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    rows = statistics_of.select("doc_id", "x").where(~held_out(F.col("doc_id"))).join(known, "doc_id")
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy("quality").agg(
        F.count("*").alias("n"), *(F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(size)),
        *(F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i, j in pairs)).orderBy("quality").collect()
    if len(sums) < 2:
        raise ValueError("labels of both classes are needed")
    products = np.zeros((2, size, size))
    for c, row in enumerate(sums):
        for i, j in pairs:
            products[c, i, j] = products[c, j, i] = row[f"p{i}_{j}"]
    return Discriminant.of(np.array([row.n for row in sums], float),
                           np.array([[row[f"s{i}"] for i in range(size)] for row in sums]), products)


def score_statistics(x: Column, model: Discriminant) -> Column:
    def batches(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in rows:
            yield pd.Series(model.score(np.array(batch.tolist(), float).reshape(-1, len(FEATURES))))
    return F.pandas_udf(batches, "double").asNondeterministic()(x)


def score_text(text: Column, model: Discriminant) -> Column:
    """Score of whole texts in one step, for a model that is already fitted."""
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = np.array([statistics(text) for text in batch], float).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(rows))
    return F.pandas_udf(batches, "double").asNondeterministic()(text)


def saved_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, x`` of every document, written once so that fitting and scoring read no text again."""
    path = work_path(documents.sparkSession, "text-statistics")
    documents.select("doc_id", text_statistics(F.col("text")).alias("x")).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def keep_good(documents: DataFrame, model: Discriminant, least: float = ACCEPT) -> DataFrame:
    """The rows that score at least ``least``, with their columns unchanged."""
    return documents.withColumn("_score", score_text(F.col("text"), model)).where(F.col("_score") >= least) \
        .drop("_score")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores all ``documents`` with a model learned from ``labels``."""
    rows = saved_statistics(spark.read.parquet(f"{base}/documents.parquet"))
    model = fit(rows, spark.read.parquet(f"{base}/labels.parquet"))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score_statistics(F.col("x"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))
