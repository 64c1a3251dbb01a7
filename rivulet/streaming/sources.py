"""Streaming file sources and sinks.

Every file is read once, whatever its age: by default a file stream would
silently skip files more than a week older than the newest one it has seen, so
``file_reader`` lifts that limit. File streams remember consumed files in their checkpoint, so a rerun reads
only new files ("incremental ingestion"), and ``availableNow`` drains what is
there and stops.  One query writes one sink folder; several flows into one
target each get their own folder (see ``rivulet.streaming.flows``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from rivulet.sources.files import AVRO_FORMAT


ANY_AGE = "36500d"


def file_reader(spark: SparkSession, schema: str | StructType) -> DataStreamReader:
    """A reader of new files that also takes files older than those already read."""
    return spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)


def file_stream(spark: SparkSession, path: str, fmt: str, schema: str | StructType, *,
                options: Mapping[str, object] | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of new files under ``path`` with a fixed schema."""
    reader = file_reader(spark, schema).format(AVRO_FORMAT if fmt == "avro" else fmt)
    if options:
        reader = reader.options(**{k: (str(v).lower() if isinstance(v, bool) else str(v))
                                   for k, v in options.items()})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def drain_to_path(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = (), query_name: str | None = None) -> None:
    """Process every available input row into ``path``, then stop.

    The checkpoint records consumed input, so running again later picks up
    only new input.
    """
    writer = (df.writeStream.format(fmt).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    q: StreamingQuery = writer.start(path)
    q.awaitTermination()
    _raise_if_failed(q)


def drain_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every available micro-batch and its number to ``handle``, then stop.

    A micro-batch whose handling did not end comes again with its number, so
    ``handle`` should replace what it wrote under that number.
    """
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    _raise_if_failed(q)


def _raise_if_failed(q: StreamingQuery) -> None:
    err = q.exception()
    if err is not None:
        raise err
