"""Streaming tables with incremental runs and full refreshes.

A streaming table is a catalog table over the output folder of one streaming
query.  Each version of the table has its own output folder and checkpoint.

* ``refresh`` continues the current version from its checkpoint (only new
  input is read);
* ``refresh(full=True)`` rebuilds from the sources into a new folder with a
  new checkpoint and repoints the table only after the rebuild succeeded,
  so readers never see a half-built table;
* a protected table (table property ``full_refresh.allowed = false``) ignores full
  refreshes: it keeps its rows and its checkpoint, so no input is loaded
  twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rivulet.sinks.tables import point_table, quote, table_location
from rivulet.streaming.sources import drain_to_path

FULL_REFRESH_ALLOWED = "full_refresh.allowed"


@dataclass
class StreamingTable:
    name: str
    root: str
    build: Callable[[], DataFrame]
    partition_by: Sequence[str] = ()
    protected: bool = False
    comment: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def _current(self, spark: SparkSession) -> str | None:
        return table_location(spark, self.name) if spark.catalog.tableExists(self.name) else None

    def refresh(self, spark: SparkSession, full: bool = False) -> str:
        """Run the table's query; returns the output folder now in use."""
        current = self._current(spark)
        if current is not None and (not full or self.protected):
            drain_to_path(self.build(), current, _checkpoint_of(current), partition_by=tuple(self.partition_by))
            return current
        path = f"{self.root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
        drain_to_path(self.build(), path, _checkpoint_of(path), partition_by=tuple(self.partition_by))
        props = dict(self.properties)
        if self.protected:
            props[FULL_REFRESH_ALLOWED] = "false"
        point_table(spark, self.name, path, partition_by=self.partition_by,
                    comment=self.comment, properties=props or None)
        return path

    def read(self, spark: SparkSession) -> DataFrame:
        """Rows of the current version (through the stream's commit log)."""
        current = self._current(spark)
        if current is None:
            raise ValueError(f"{self.name} has not been refreshed")
        return spark.read.parquet(current)


def _checkpoint_of(path: str) -> str:
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/_checkpoints/{tail}"


def full_refresh(spark: SparkSession, tables: Sequence[StreamingTable]) -> None:
    """Rebuild every unprotected table (in order); protected ones just continue."""
    for t in tables:
        t.refresh(spark, full=True)


def drop(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
