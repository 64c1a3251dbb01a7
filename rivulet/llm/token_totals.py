"""Token totals of a corpus, kept up to date by signed changes.

The totals by source, language and tokenizer version are sums, so a batch of
changes needs no look at the rest of the corpus: what documents count now is
added, what they counted before is subtracted. An inserted document has only the
first part, a deleted one only the second, a revised one both, also when it has
moved to another source or tokenizer.

A batch is summed and written under a name of its own attempt; a small record
then commits the attempt. Readers take one committed attempt of each batch. So a
batch that is applied again, after a failure or by mistake, changes nothing, and
half-written attempts are never seen.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tokens import RankTokenizer

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"


def count_tokens(documents: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """id, source, lang, tokenizer (the rank file's name) and n_tokens of every document; null texts have none."""
    kind = documents.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = RankTokenizer(rank_file)
        for batch in batches:
            n = [len(ids) // tokenizer.dtype.itemsize for ids in map(tokenizer.encode, (t.as_py() for t in batch.column(3)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n, pa.int64())], names=[id_col, "source", "lang", "n_tokens"])

    texts = documents.select(id_col, *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")))
    version = os.path.basename(rank_file).split(".")[0]
    return texts.mapInArrow(counted, f"`{id_col}` {kind}, source string, lang string, n_tokens bigint").withColumn(
        "tokenizer", F.lit(version))


def signed_totals(now: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    """What a batch changes: the counts that hold ``now`` less those that held ``before``, by key.

    Both have source, lang, tokenizer and n_tokens for each changed document;
    null keys form groups of their own, null counts are 0, repeated rows count each.
    """
    signed = [part.select(*KEYS, F.lit(sign).cast("bigint").alias("sign"), (sign * F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
              for part, sign in ((now, 1), (before, -1)) if part is not None]
    if not signed:
        raise ValueError("a batch needs counts from now, from before, or both")
    rows = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
    return rows.groupBy(*KEYS).agg(F.sum("sign").alias("n_documents"), F.sum("tokens").alias("n_tokens")).where(
        "n_documents <> 0 OR n_tokens <> 0")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class TokenTotals:
    """The totals kept in ``folder``, which all executors must be able to reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder.rstrip("/")

    def _commits(self) -> DataFrame:
        """One committed attempt of each batch; two that ran at the same time hold the same changes."""
        return _read(self._spark, f"{self._folder}/commits", "batch string, attempt string").groupBy("batch").agg(
            F.min("attempt").alias("attempt"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add the result of ``signed_totals`` once; False if the batch was applied before."""
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        changes.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self._folder}/changes")
        self._spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode(
            "append").parquet(f"{self._folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, n_documents and n_tokens after all applied batches; empty groups are left out."""
        changes = _read(self._spark, f"{self._folder}/changes", f"{_TOTALS}, attempt string")
        return changes.join(self._commits(), "attempt", "left_semi").groupBy(*KEYS).agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")).where(
            "n_documents <> 0 OR n_tokens <> 0")
