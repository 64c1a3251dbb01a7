"""Landing tables that count quality rules while rows arrive.

Each micro-batch writes its rows and its counts to folders of its own, so one that
is repeated after a failure replaces both. Counts belong to the run that completed
the micro-batch and outlive restarts; rows that fail a rule are landed all the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.quality import Rules, observe_rules, observed_counts
from rivulet.streaming.sources import drain_batches

COUNTS = "run INT, rule STRING, passed BIGINT, failed BIGINT"


class CheckedLanding:
    """``root`` holds the rows under ``data``, the rule counts under ``counts`` and the stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules, rows: Callable[[DataFrame], DataFrame],
                 partition_by: Sequence[str] = ()) -> None:
        self.spark, self.root, self.rules, self.rows, self.partition_by = spark, root.rstrip("/"), rules, rows, list(partition_by)

    def run(self, stream: DataFrame) -> int:
        """Land everything that is new in ``stream`` and stop; returns the number of the run, from 1."""
        number = (self._counts().agg(F.max("run")).first()[0] or 0) + 1
        # A run that lands nothing has counts too.
        self._write(number, f"run-{number}", dict.fromkeys(self.rules, (0, 0)))

        def land(batch: DataFrame, batch_id: int) -> None:
            observed, counts = observe_rules(batch, self.rules, f"rules-{number}-{batch_id}")
            writer = self.rows(observed).write.mode("overwrite")
            (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(f"{self.root}/data/batch_id={batch_id}")
            self._write(number, f"batch-{batch_id}", observed_counts(counts, self.rules))

        drain_batches(stream, land, f"{self.root}/_checkpoint")
        return number

    def _write(self, run: int, part: str, counts: dict[str, tuple[int, int]]) -> None:
        rows = [(run, rule, passed, failed) for rule, (passed, failed) in counts.items()]
        self.spark.createDataFrame(rows, COUNTS).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/counts/part={part}")

    def _counts(self) -> DataFrame:
        try:
            return self.spark.read.schema(COUNTS).parquet(f"{self.root}/counts")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COUNTS)

    def rule_log(self) -> DataFrame:
        """One row per run and rule: the rows landed in that run that passed and failed."""
        return self._counts().groupBy("run", "rule").agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))

    def read(self) -> DataFrame:
        """The landed rows."""
        return self.spark.read.parquet(f"{self.root}/data").drop("batch_id")
