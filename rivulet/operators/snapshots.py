"""Type 2 history from full snapshots, for sources without a change feed.

A version of a key is an unbroken run of snapshots that hold it with the same
values. So snapshots are numbered, the numbers of equal rows are collected, and
each list is cut where a number is missing. Rows are grouped before they are
shuffled, and a key's list is no longer than the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.cdc import END_AT, START_AT


def history_from_snapshots(snapshots: DataFrame, taken: DataFrame, snapshot_col: str, keys: Sequence[str],
                           payload: Sequence[str]) -> DataFrame:
    """One row per version: keys, payload, ``__START_AT`` and ``__END_AT``.

    ``__START_AT`` is the snapshot in which the version appears, ``__END_AT`` the
    first one that lacks it, or NULL. Values are compared exactly and NULL equals
    NULL, in keys too. A snapshot holds each key once; one without any row is not
    known here and ends nothing. A key that returns gets a new version.
    """
    in_order = Window.orderBy(snapshot_col)
    # One row a snapshot, so the window and the broadcasts are small.
    numbered = taken.select(snapshot_col).distinct().select(
        F.col(snapshot_col).alias("_at"), F.row_number().over(in_order).alias("_number"))
    rows = snapshots.join(F.broadcast(numbered), F.col(snapshot_col) == F.col("_at"))
    runs = rows.groupBy(*keys, *payload).agg(F.collect_set("_number").alias("_held")).select(
        *keys, *payload, F.sort_array(F.array_except("_held", F.transform("_held", lambda n: n + 1))).alias("_first"),
        F.sort_array(F.array_except(F.transform("_held", lambda n: n + 1), "_held")).alias("_after"))
    versions = runs.select(*keys, *payload, F.explode(F.arrays_zip("_first", "_after")).alias("_run"))
    begins = F.broadcast(numbered.toDF(START_AT, "_begin"))
    ends = F.broadcast(numbered.toDF(END_AT, "_end"))
    return (versions.join(begins, F.col("_run._first") == F.col("_begin")).join(ends, F.col("_run._after") == F.col("_end"), "left")
            .select(*keys, *payload, START_AT, END_AT))
