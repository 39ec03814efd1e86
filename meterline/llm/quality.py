"""Document quality from text statistics.

A regularised quadratic discriminant: each class is a normal distribution of
transformed text statistics whose covariance is shrunk towards its diagonal.
A document's score compares the two densities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import scratch_path

STATISTICS = (
    "log_words", "distinct_words", "repeated_neighbours", "word_length", "upper_case", "digits", "symbols",
    "bare_symbols", "repeated_lines",
)
#: At most so many labelled documents are measured to learn which documents to keep.
TRAINING_DOCUMENTS = 50_000
#: Share of the covariance that is replaced by its diagonal.
SHRINKAGE = 0.1
#: Least variance of a statistic, for those that hardly vary in a class.
LEAST_VARIANCE = 0.01

# Byte classes: 0 other, 1 white space, 2 upper-case letter, 3 digit, 4 symbol.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4
_BARE_SYMBOLS = re.compile(rb"(?<!\S)[!-/:-@\[-`{-~]+(?!\S)")


def _share(count: int, total: int, usual: float, weight: int) -> float:
    """A share on a scale where small shares differ. ``weight`` observations
    of the usual share are added, so a short text does not seem extreme."""
    share = (count + weight * usual) / (total + weight)
    return math.log((share + 0.01) / (1.01 - share))


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a text; those of a null text are an empty one's."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    kinds = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=5).tolist()
    visible = len(data) - kinds[1]
    return [
        math.log1p(len(words)) / 2,
        _share(len(set(words)), len(words), 0.8, 20),
        _share(sum(map(eq, words, words[1:])), len(words), 0.01, 20),
        math.log((visible + 120) / (len(words) + 20)),
        _share(kinds[2], visible, 0.03, 100),
        _share(kinds[3], visible, 0.0, 100),
        _share(kinds[4], visible, 0.03, 100),
        _share(len(_BARE_SYMBOLS.findall(data)), len(words), 0.0, 20),
        _share(len(lines) - len(set(lines)), len(lines), 0.02, 5),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): mean, inverse Cholesky factor of the covariance,
    and the logarithm of its weight over the density's constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """For each row of statistics, how much likelier class 1 is, from 0
        to 1 with 0.5 where both are equally likely. The difference of the
        log densities is taken per statistic, which keeps sure cases apart."""
        log_density = [
            constant - 0.5 * (((statistics - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, constant in zip(self.means, self.factors, self.constants, strict=True)
        ]
        odds = (log_density[1] - log_density[0]) / statistics.shape[1]
        return 1 / (1 + np.exp(np.minimum(-odds, 700)))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of every document's whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(text.as_py()) for text in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *STATISTICS])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(compute, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(measured: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id") -> QualityModel:
    """Learn from all labelled documents that are not held out.

    ``labels`` has an id and a label of 0 or 1; other labels and unknown ids
    do not count. Only sums per class reach the driver.
    """
    known = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label).cast("int").alias("class"))
    rows = measured.join(known.where(F.col("class").isin(0, 1) & ~is_held_out()), "doc_id")
    size = len(STATISTICS)
    products = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i in range(size) for j in range(i, size)]
    sums = {row[0]: row[1:] for row in rows.groupBy("class").agg(F.count("*"), *map(F.sum, STATISTICS), *products).collect()}
    if set(sums) != {0, 1}:
        raise ValueError("both classes need labelled documents")
    means, factors, constants = [], [], []
    for _, (count, *values) in sorted(sums.items()):
        mean = np.array(values[:size]) / count
        moments = np.zeros((size, size))
        moments[np.triu_indices(size)] = np.array(values[size:]) / count
        covariance = np.triu(moments) + np.triu(moments, 1).T - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(covariance), 0))
        covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * diagonal + LEAST_VARIANCE * np.eye(size)
        cholesky = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(cholesky))
        constants.append(math.log(count) - np.log(np.diag(cholesky)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(constants))


def score_measured(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of measured documents."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return measured.select("doc_id", *STATISTICS).mapInArrow(compute, "doc_id long, score double")


def _stored(measured: DataFrame) -> DataFrame:
    """The statistics, written once because several steps read them."""
    path = scratch_path(measured.sparkSession, "text-statistics")
    measured.write.parquet(path)
    return measured.sparkSession.read.schema(measured.schema).parquet(path)


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality"
) -> DataFrame:
    """The documents, with all their columns, that score at least 0.5.

    The model learns from up to ``TRAINING_DOCUMENTS`` labelled documents, chosen
    by a hash of their ids. An empty table stays empty, whatever the labels.
    """
    if docs.isEmpty():
        return docs
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").cast("long").alias("__labelled")).where(~is_held_out("__labelled"))
    known = F.broadcast(known.orderBy(F.xxhash64("__labelled"), "__labelled").limit(TRAINING_DOCUMENTS))
    labelled = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    labelled = labelled.join(known, F.col("doc_id") == F.col("__labelled"), "left_semi")
    model = fit_quality(_stored(measure(labelled)), labels, label)
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(text.as_py()) for text in batch.column(place)])
            yield batch.filter(pa.array(model.scores(rows.reshape(-1, len(STATISTICS))) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn quality from the labels and score all documents. Null and empty
    texts are scored like any other; repeated rows are scored each, and an
    empty table gives no rows."""
    measured = _stored(measure(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    if measured.isEmpty():
        scored = measured.select("doc_id", F.lit(0.0).alias("score"))
    else:
        scored = score_measured(measured, fit_quality(measured, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
