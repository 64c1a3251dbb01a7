"""Intermediate tables in the shared folder, so that lost executors cost one stage, not the job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import scratch_dir

#: Folders written since the innermost ``temporary_tables`` began.
_FOLDERS: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def written(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result has no lineage beyond files that every executor can read, and
    joins on it get exchanges of their own, which Spark can split where a key
    is hot. ``options`` are those of Spark's Parquet writer.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, label)
    folders = _FOLDERS.get()
    if folders is not None:
        folders.append(path)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that ``written`` makes in this block when it ends.

    The block gets a function like ``written`` whose tables stay: results must
    be written with it, as they are read after the block.
    """
    mine: list[str] = []
    token = _FOLDERS.set(mine)

    def lasting(df: DataFrame, label: str) -> DataFrame:
        table = written(df, label)
        path = mine.pop()
        outer = token.old_value
        if isinstance(outer, list):
            outer.append(path)
        return table

    try:
        yield lasting
    finally:
        _FOLDERS.reset(token)
        for path in mine:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
