"""Draw the documents that resemble a target collection, by importance weights.

Texts are normalised so that one space stands between words. A regular expression
with overlapping matches then finds all word n-grams, which are counted in hashed
buckets. A bucket's gain is the log ratio of its shares in the target and in the
corpus; a document's weight is the mean gain of its n-grams. Adding Gumbel noise to
the weights and keeping the highest sums draws without replacement.

Counts cover the whole corpus. Besides the documents, tasks hold one number a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.staging import written

_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


def ngram_pattern(n: int) -> regex.Pattern:
    """Finds ``n`` whole words with single spaces between them."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def ngram_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of every n-gram."""
    words = (text or "").encode().translate(_WORDS).split()
    plain = b" ".join(words)
    found = [np.fromiter((crc32(m[0]) for m in p.finditer(plain, overlapped=True)), np.uint32) for p in patterns]
    return len(words), np.concatenate(found) % np.uint32(buckets)


def hashed_ngrams(documents: DataFrame, id_col: str, longest: int, buckets: int) -> DataFrame:
    """(id, n_words, n_features, features) with one unsigned number of four or two bytes for each n-gram."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [ngram_pattern(n) for n in range(1, longest + 1)]
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                n_words, features = zip(*(ngram_buckets(t.as_py(), patterns, buckets) for t in part.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_words, pa.int64()), pa.array(map(len, features), pa.int64()),
                     pa.array([f.astype(kind).tobytes() for f in features], pa.binary())],
                    names=["id", "n_words", "n_features", "features"])

    return documents.select(F.col(id_col).alias("id"), F.col("text").cast("string")).mapInArrow(
        hashed, f"id {documents.schema[id_col].dataType.simpleString()}, n_words bigint, n_features bigint, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams each bucket holds; a task passes on at most one row a bucket."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                counts += np.bincount(np.frombuffer(features.as_py(), kind), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("features").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratios of the smoothed shares, in whole thousandths."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def resample(documents: DataFrame, target: DataFrame, *, percent: int = 10, fewest_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id") -> DataFrame:
    """Every document with id, n_words, n_features, weight, score and rank, which is null if it was not drawn.

    Of the documents with ``fewest_words`` words, ``percent`` percent are drawn.
    The noise depends on the seed and the id alone, so repeated ids share it; ties go
    to the smaller id, and documents without an id come last. Null and empty texts
    have no n-grams and weight zero; an empty target or table is no error.
    """
    hashed = written(hashed_ngrams(documents, id_col, longest, buckets), "ngrams")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_ngrams(target, target.columns[0], longest, buckets), buckets))
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (np.frombuffer(f.as_py(), kind) for f in batch.column(3))
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in features]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], names=["id", "n_words", "n_features", "weight"])

    weights = hashed.mapInArrow(weighed, f"id {hashed.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = written(weights.withColumns({"score": F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))),
                                          "eligible": F.col("n_words") >= fewest_words}), "scores")

    # Whole numbers in a range that gains and noise bound, so there are few different scores.
    places = scored.where("eligible").groupBy(F.col("score").alias("of")).count()
    above = Window.orderBy(F.desc("of")).rowsBetween(Window.unboundedPreceding, -1)
    places = places.select("of", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above"))
    drawn = scored.where("eligible").count() * percent // 100
    among = F.row_number().over(Window.partitionBy("score", "eligible").orderBy(F.asc_nulls_last("id")))
    ranked = scored.withColumn("among", among).join(F.broadcast(places), F.col("score") == F.col("of"), "left")
    rank = (F.col("above") + F.col("among")).cast("bigint")
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score",
                         F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank"))
