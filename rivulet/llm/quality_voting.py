"""Document quality by the votes of the most similar labelled documents.

A document's terms are its byte trigrams, hashed to a fixed number of columns,
with sublinear counts and inverse document frequencies, and the share of words
that repeat the word before them. A truncated singular value decomposition of a
labelled sample gives the latent space. Every document is compared with every
labelled vector by one exact matrix product a block; the labels of the nearest
ones are weighted by their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = 4096
_SHIFT = np.uint32(32 - 12)
#: How much the share of repeated words counts beside the trigrams, which have length one.
_REPEATS = 2.0
_BLOCK = 256


class Neighbours(NamedTuple):
    """A fitted classifier; its size depends on the sample bound alone."""

    weights: np.ndarray  # inverse document frequencies
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def term_counts(text: str | None) -> np.ndarray:
    """Counts of hashed byte trigrams; column 0 holds the share of repeated words instead."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(COLUMNS, np.float32)
    for first in range(0, len(data) - 2, 1 << 20):  # bounds memory for very long texts
        part = data[first:first + (1 << 20) + 2].astype(np.uint32)
        code = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        counts += np.bincount(code * np.uint32(2654435761) >> _SHIFT, minlength=COLUMNS)
    words = (text or "").split()
    # A few words more keep one chance repetition in a short text from looking like a habit.
    counts[0] = sum(map(eq, words, words[1:])) / (len(words) + 20)
    return counts


def _sublinear(counts: np.ndarray) -> np.ndarray:
    """The logarithms of the counts; column 0 keeps the share of repeated words."""
    terms = np.log1p(counts)
    terms[..., 0] = counts[..., 0]
    return terms


def _weighted(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weigh sublinear counts in place, so that a large sample is held once."""
    repeats = _REPEATS * terms[:, 0]
    terms *= weights
    terms[:, 0] = 0
    terms /= np.maximum(np.sqrt(np.einsum("ij,ij->i", terms, terms)), 1e-9)[:, None]
    terms[:, 0] = repeats
    return terms


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_neighbours(documents: DataFrame, labels: DataFrame, per_label: int = 2000, dimensions: int = 64,
                   id_col: str = "doc_id", label_col: str = "quality") -> Neighbours:
    """Fit on at most ``per_label`` labelled documents of each label (0 and 1), chosen by a hash of the id.

    That bound fixes the size of what the driver holds and broadcasts. Rows
    without an id or a label are left out; without any labelled document every
    score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label")).where(
        "label IN (0, 1) AND labelled IS NOT NULL").distinct()
    shares = dict(known.groupBy("label").count().collect())
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_label ids, so the documents stay where they are.
    sample = documents.select(id_col, F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), F.col(id_col) == F.col("labelled"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_sublinear(term_counts(t.as_py())).astype(np.float16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["terms", "label"])

    rows = sample.select("text", "label").mapInArrow(counted, "terms binary, label int").orderBy("label", "terms").collect()
    if not rows:
        return Neighbours(np.ones(COLUMNS, np.float32), np.zeros((COLUMNS, 1), np.float32), np.zeros((1, 1), np.float32),
                          np.zeros(1, np.float32), 0.5)
    known_labels = np.array([r["label"] for r in rows], np.float32)
    terms = np.empty((len(rows), COLUMNS), np.float32)
    for n in range(len(rows)):
        terms[n], rows[n] = np.frombuffer(rows[n]["terms"], np.float16), None
    weights = (np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1).astype(np.float32)
    _weighted(terms, weights)
    # Randomised subspace iteration: the leading directions need only a few thin products.
    basis = np.random.default_rng(0).standard_normal((COLUMNS, min(dimensions + 16, len(terms)))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, _, turned = np.linalg.svd(terms @ basis, full_matrices=False)
    projection = (basis @ turned.T)[:, :dimensions]
    return Neighbours(weights, projection, _unit(terms @ projection), known_labels,
                      shares.get(1, 0) / sum(shares.values()))


def vote(model: Neighbours, texts: list[str | None], neighbours: int) -> np.ndarray:
    """Scores from 0 to 1: the similarity-weighted share of neighbours with label 1."""
    terms = _sublinear(np.stack([term_counts(t) for t in texts]))
    similar = _unit(_weighted(terms, model.weights) @ model.projection) @ model.vectors.T
    neighbours = min(neighbours, similar.shape[1])
    nearest = np.argpartition(-similar, neighbours - 1, axis=1)[:, :neighbours]
    weights = np.maximum(np.take_along_axis(similar, nearest, 1), 0).astype(np.float64) ** 4
    total = weights.sum(1)
    return np.where(total > 0, (weights * model.labels[nearest]).sum(1) / np.maximum(total, 1e-300), model.prior)


def quality_score(spark: SparkSession, model: Neighbours, neighbours: int = 15) -> Callable[[Column], Column]:
    """A function from a text column to its score between 0 and 1.

    Texts that are null, empty or resemble no labelled document get the share of
    label 1 among all labels.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = Neighbours(*shared.value)
        for texts in batches:
            blocks = (texts.iloc[first:first + _BLOCK].tolist() for first in range(0, len(texts), _BLOCK))
            yield pd.Series(np.concatenate([vote(fitted, block, neighbours) for block in blocks] or [np.empty(0)]))

    return score
