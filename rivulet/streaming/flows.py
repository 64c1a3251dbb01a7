"""Append flows: several named streams feeding one target table.

Two streaming queries writing one file-sink folder lose rows, so every flow
writes its own partition of the target: each micro-batch overwrites
``<target>/flow=<name>/batch_id=<n>``.  A replayed micro-batch rewrites the
same folder (no duplicates), a flow can be added later with its own
checkpoint without reprocessing the others, and a flow's rows stay after the
flow itself is retired.  Columns are aligned by name.

After its rows a micro-batch writes a commit record.  ``follow_flows`` streams
these records instead of the files, so a downstream job gets each micro-batch
once, also if a flow had to repeat it, and rows of flows added later as well.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.streaming.sources import drain_batches, file_reader


def stored_schema(spark: SparkSession, schema_dir: str, infer: Callable[[], StructType]) -> StructType:
    """The schema stored in ``schema_dir``; inferred and stored on first use.

    Later runs reuse it, so a stream's columns do not drift between runs.
    """
    try:
        text = spark.read.text(schema_dir).first()
    except AnalysisException:
        text = None
    if text is not None:
        return StructType.fromJson(json.loads(text["value"]))
    schema = infer()
    spark.createDataFrame([(schema.json(),)], "value STRING").coalesce(1).write.mode("overwrite").text(schema_dir)
    return schema


def csv_header_stream(spark: SparkSession, folder: str, schema_dir: str, *,
                      name_glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new header CSV files of ``folder``; column names come from the
    folder's header (inferred once, all text) so a flow can align by name."""
    def infer() -> StructType:
        return (spark.read.option("header", "true").option("pathGlobFilter", name_glob)
                .csv(folder).schema)

    schema = stored_schema(spark, schema_dir, infer)
    reader = (file_reader(spark, schema).option("header", "true")
              .option("pathGlobFilter", name_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


COMMITS = "flow STRING, batch_id BIGINT"


def _commits(target: str) -> str:
    return f"{target.rstrip('/')}_commits"


def run_flow(stream: DataFrame, target: str, flow: str, checkpoint: str,
             columns: Sequence[str]) -> None:
    """Drain ``stream`` into the target as flow ``flow`` and stop."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, record = batch.sparkSession, f"{_commits(target)}/{flow}-{batch_id}"
        if _exists(spark, record):
            return  # written and committed before the run stopped
        (batch.select(*[F.col(f"`{c}`") if c in batch.columns else F.lit(None).cast("string").alias(c)
                        for c in columns])
         .write.mode("overwrite").parquet(f"{target}/flow={flow}/batch_id={batch_id}"))
        spark.createDataFrame([(flow, batch_id)], COMMITS).coalesce(1).write.mode("overwrite").json(record)

    drain_batches(stream, write_batch, checkpoint)


def _exists(spark: SparkSession, record: str) -> bool:
    try:
        return not spark.read.schema(COMMITS).json(record).isEmpty()
    except AnalysisException:
        return False


def follow_flows(spark: SparkSession, target: str, columns: Sequence[str], handle: Callable[[DataFrame, int], None],
                 checkpoint: str, max_commits: int = 1000) -> None:
    """Hand the rows (``flow`` and ``columns``) of every micro-batch not seen before to ``handle``, and stop."""
    commits = (file_reader(spark, COMMITS).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", str(max_commits))
               .json(_commits(target)))

    def read(batch: DataFrame, batch_id: int) -> None:
        # At most ``max_commits`` names.
        folders = [f"{target}/flow={c['flow']}/batch_id={c['batch_id']}" for c in batch.collect()]
        schema = "flow STRING, " + ", ".join(f"`{c}` STRING" for c in columns)
        if folders:
            handle(spark.read.schema(schema).option("basePath", target).parquet(*folders).select("flow", *columns), batch_id)

    drain_batches(commits, read, checkpoint)


def read_flows(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """All flows' rows: ``flow`` plus ``columns`` (text)."""
    schema = "flow STRING, batch_id BIGINT, " + ", ".join(f"`{c}` STRING" for c in columns)
    try:
        df = spark.read.schema(schema).option("basePath", target).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], schema).drop("batch_id")
    return df.select("flow", *columns)
