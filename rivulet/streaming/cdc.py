"""Maintain a type 1 or type 2 dimension incrementally from a change stream.

Layout of a dimension, all under one folder::

    log/[_bucket=<b>/]_epoch=<e>   the changes of each micro-batch (in buckets for type 2, which reads them again)
    rows/_epoch=<e>                the rows of the keys that a micro-batch changed
    merged/<id>/_bucket=<b>        one row set a key: older epochs without superseded rows
    updates/_epoch=<e>             one row: what the dimension consists of after the epoch

Every micro-batch is handled by ``IncrementalDimension.apply_batch``.  Changes
fall into hash buckets of their keys.  Only the buckets of changed keys are read,
and the few epochs that are not merged yet.  Type 1 compares the micro-batch with the keys' latest changes; type 2
computes the keys' histories anew from the log.  The ``updates`` row is written
last and readers start from the newest one, so they see an update whole or not
at all, and a replayed micro-batch changes nothing.

For every key the newest epoch counts.  Type 1 keeps deleted keys there as
well: a late change must not revive them unless it is newer.  After
``merge_every`` epochs they are merged.  Folders that a merge replaced are
deleted at the next one, so that running readers can finish, if this object
wrote them; those of earlier runs are left to the storage's retention.

So out-of-order arrival, replays and restarts give the same result as a batch
run over all changes read so far.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.cdc import (_DEL, _TRUNC, END_AT, START_AT, _scd2, _scd2_tracked, distinct_changes,
                                   one_per_sequence)
from rivulet.session import delete_folder

BUCKET = "_bucket"
EPOCH = "_epoch"
TRUNCATE_BUCKET = -1
_BEFORE, _AFTER, _SAME = "_before", "_after", "_same"


class IncrementalDimension:
    """A dimension kept under ``root``.

    ``buckets`` stays as it was when the dimension began; choose it so that a
    bucket of the whole dimension is a few files.  ``delivery`` names columns
    that say how a change arrived and are no part of it; ``describe`` gives
    aggregates over a micro-batch that are kept with its counts.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sequence_by: str, *,
                 payload: Sequence[str], delete_when: str | Column | None = None,
                 truncate_when: str | Column | None = None, scd_type: int = 1,
                 track_columns: Sequence[str] | None = None, buckets: int = 16, merge_every: int = 8,
                 delivery: Sequence[str] = (), describe: Mapping[str, Column] | None = None):
        if scd_type == 2 and truncate_when is not None:
            raise ValueError("truncates are supported for type 1 tables only")
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.seq, self.payload = list(keys), sequence_by, list(payload)
        self.delete_when, self.truncate_when = delete_when, truncate_when
        self.scd_type, self.tracked = scd_type, list(track_columns or ())
        self.buckets, self.merge_every = buckets, merge_every
        self.delivery, self.describe = list(delivery), dict(describe or {})
        self._written: dict[int, str] = {}
        self._schemas: dict[str, StructType] = {}
        self._replaced: list[str] = []

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        last = self._last_update()
        if last is not None and epoch_id <= last[EPOCH]:
            if epoch_id == last[EPOCH]:
                return
            raise ValueError(f"{self.root} is at epoch {last[EPOCH]}: epoch {epoch_id} belongs to another checkpoint")
        changes = distinct_changes(batch.drop(*self.delivery), self.keys, self.seq, delete_when=self.delete_when,
                                   truncate_when=self.truncate_when)
        bucket = F.when(F.col(_TRUNC), F.lit(TRUNCATE_BUCKET)).otherwise(self._bucket())
        changes, seen = self._logged(changes.withColumn(BUCKET, bucket), epoch_id)
        base, merged = self._merged_if_due(last)
        covered = max((c for c in (last and last["covered"], seen["truncated"]) if c is not None), default=None)
        changed = changes.where(~F.col(_TRUNC))
        touched = [b for b in seen["buckets"] if b != TRUNCATE_BUCKET]
        counted = Observation()
        if touched:
            if self.scd_type == 1:
                known = self._versions(last, base, merged)
                rows = self._latest(self._with_equal_sequences(changed, touched, seen), changed, known, touched, last, covered)
                rows = rows.observe(counted, *self._changes_of_rows())
            else:
                rows = self._history(changed, touched)
            path = f"{self.root}/rows/{EPOCH}={epoch_id}"
            rows.withColumn(BUCKET, self._bucket()).write.mode("overwrite").parquet(path)
            self._written[epoch_id] = path
        counts = self._counts(counted.get if touched and self.scd_type == 1 else {}, changed, last, base, merged, covered)
        self._record(batch, epoch_id, base, merged, covered, counts)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _logged(self, changes: DataFrame, epoch_id: int) -> tuple[DataFrame, dict]:
        """The changes, written to the log and read from there, with their buckets and range of sequences."""
        seen = Observation()
        changes = changes.observe(seen, F.collect_set(BUCKET).alias("buckets"), F.min(self.seq).alias("first"), F.max(self.seq).alias("last"),
                                  F.max(F.when(F.col(_TRUNC), F.col(self.seq))).alias("truncated"))
        log = f"{self.root}/log"
        if self.scd_type == 1:
            changes.write.mode("overwrite").parquet(f"{log}/{EPOCH}={epoch_id}")
        else:
            (changes.withColumn(EPOCH, F.lit(epoch_id).cast("long")).hint("rebalance", BUCKET).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET, EPOCH).parquet(log))
        schema = changes.schema.add(EPOCH, "long")
        return self.spark.read.schema(schema).parquet(log).where(F.col(EPOCH) == epoch_id), seen.get

    def _with_equal_sequences(self, changed: DataFrame, touched: list[int], seen: dict) -> DataFrame:
        """The changes, compared with logged ones of the same key and sequence: different ones are an error.

        The log has the changes as well. Only its row groups within their range of sequences are read.
        """
        log = self.spark.read.schema(changed.schema).parquet(f"{self.root}/log").where(
            F.col(BUCKET).isin(touched) & F.col(self.seq).between(seen["first"], seen["last"]))
        return one_per_sequence(self._of_keys(log.drop(BUCKET, EPOCH), changed, [*self.keys, self.seq]), self.keys, self.seq)

    def _latest(self, new: DataFrame, changed: DataFrame, known: DataFrame | None, touched: list[int], last: Row | None, covered) -> DataFrame:
        """The latest change of each changed key, and whether the key was and is in the table."""
        columns = [*self.keys, self.seq, _DEL, *self.payload]
        rows = new.select(*columns, F.lit(None).cast("long").alias(EPOCH))
        if known is not None:
            old = self._of_keys(known.where(F.col(BUCKET).isin(touched)), changed, self.keys)
            rows = rows.unionByName(old.select(*columns, EPOCH))
        state = F.struct(self.seq, _DEL, *self.payload)
        both = rows.groupBy(*self.keys).agg(F.max_by(state, self.seq).alias("_new"), F.max_by(state, EPOCH).alias("_old"))
        same = F.struct(*[F.col(f"_new.{c}") for c in self.payload]).eqNullSafe(F.struct(*[F.col(f"_old.{c}") for c in self.payload]))
        return both.select(*self.keys, "_new.*", self._present("_old.", last and last["covered"]).alias(_BEFORE),
                           self._present("_new.", covered).alias(_AFTER), same.alias(_SAME))

    def _present(self, prefix: str, covered) -> Column:
        """Whether a latest change is a row of the type 1 table, given the highest truncate."""
        there = ~F.col(f"{prefix}{_DEL}")
        if covered is not None:
            there = there & (F.col(f"{prefix}{self.seq}") > F.lit(covered))
        return F.coalesce(there, F.lit(False))

    def _history(self, changed: DataFrame, touched: list[int]) -> DataFrame:
        log = self.spark.read.parquet(f"{self.root}/log").where(F.col(BUCKET).isin(touched)).select(*changed.columns)
        changes = one_per_sequence(self._of_keys(log.drop(BUCKET, EPOCH, _TRUNC), changed, self.keys), self.keys, self.seq)
        if self.tracked:
            return _scd2_tracked(changes, self.keys, self.seq, self.payload, self.tracked)
        return _scd2(changes, self.keys, self.seq, self.payload)

    def _changes_of_rows(self) -> list[Column]:
        return [F.count_if(F.col(_AFTER) & ~(F.col(_BEFORE) & F.col(_SAME))).alias("upserted"),
                F.count_if(F.col(_BEFORE) & ~F.col(_AFTER)).alias("deleted"), F.count_if(F.col(_AFTER) & ~F.col(_BEFORE)).alias("added")]

    def _counts(self, counted: dict, changed: DataFrame, last: Row | None, base: str | None, merged: int, covered) -> tuple:
        """Keys upserted and deleted by a type 1 update, and the table's rows after it."""
        if self.scd_type == 2:
            return None, None, None
        upserted, deleted, added = (counted.get(name, 0) for name in ("upserted", "deleted", "added"))
        before = last and last["covered"]
        known = self._rows(last, base, merged) if covered != before else None
        if known is not None:  # a truncate also removes keys that did not change
            gone = known.where(self._present("", before) & (F.col(self.seq) <= F.lit(covered)))
            deleted += self._of_keys(gone, changed, self.keys, "left_anti").count()
        return upserted, deleted, (last["table_rows"] if last else 0) + added - deleted

    def _record(self, batch: DataFrame, epoch_id: int, base: str | None, merged: int, covered, counts: tuple) -> None:
        facts = batch.agg(F.count(F.lit(1)).alias("num_changes"), *[value.alias(name) for name, value in self.describe.items()])
        names = ("num_upserted_rows", "num_deleted_rows", "table_rows")
        (facts.select("*", F.lit(base).cast("string").alias("base"), F.lit(merged).cast("long").alias("merged_epoch"),
                      F.lit(covered).cast(batch.schema[self.seq].dataType).alias("covered"),
                      *[F.lit(n).cast("long").alias(name) for name, n in zip(names, counts)])
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/updates/{EPOCH}={epoch_id}"))

    def _merged_if_due(self, last: Row | None) -> tuple[str | None, int]:
        """The folder of merged rows and the last epoch in it, after merging if enough epochs have come."""
        if last is None:
            return None, -1
        if last[EPOCH] - last["merged_epoch"] < self.merge_every:
            return last["base"], last["merged_epoch"]
        rows = self._rows(last, last["base"], last["merged_epoch"])
        if rows is None:
            return None, last["merged_epoch"]
        if last["covered"] is not None:
            rows = rows.where(F.col(self.seq) > F.lit(last["covered"]))
        path = f"{self.root}/merged/{uuid.uuid4().hex}"
        rows.drop(EPOCH).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        for folder in self._replaced:
            delete_folder(self.spark, folder)
        self._replaced = [self._written.pop(e) for e in list(self._written) if e <= last[EPOCH]]
        self._written[last[EPOCH]] = path
        return path, last[EPOCH]

    def _of_keys(self, rows: DataFrame, changed: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
        """The rows whose key is among the changed ones, or is not (NULL is a key like any other)."""
        wanted = changed.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        return rows.join(wanted, self._same_key(keys, "_k_"), how)

    def _same_key(self, keys: list[str], prefix: str) -> Column:
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        return same

    def _read_or_none(self, path: str) -> DataFrame | None:
        """The table in a folder; the schema of each kind of table is taken from its files once."""
        kind = path.removeprefix(self.root).split("/")[1]
        reader = self.spark.read.schema(self._schemas[kind]) if kind in self._schemas else self.spark.read
        try:
            table = reader.parquet(path)
            self._schemas[kind] = table.schema
            return table
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _last_update(self) -> Row | None:
        updates = self._read_or_none(f"{self.root}/updates")
        return None if updates is None else updates.orderBy(F.desc(EPOCH)).first()

    def _versions(self, last: Row | None, base: str | None, merged: int) -> DataFrame | None:
        """The rows written for each key up to the last update: one for the merged epochs and one for each later one."""
        if last is None:
            return None
        rows = self._read_or_none(f"{self.root}/rows") if last[EPOCH] > merged else None
        if rows is not None:
            rows = rows.where((F.col(EPOCH) > merged) & (F.col(EPOCH) <= last[EPOCH]))
        older = self._read_or_none(base) if base is not None else None  # without rows after a truncate
        if older is not None:
            older = older.withColumn(EPOCH, F.lit(merged))
            rows = older if rows is None else older.unionByName(rows)
        return rows

    def _rows(self, last: Row | None, base: str | None, merged: int) -> DataFrame | None:
        """The rows that each key's newest epoch wrote, up to the last update."""
        rows = self._versions(last, base, merged)
        if rows is None or last[EPOCH] == merged:
            return rows
        newest = rows.groupBy(BUCKET, *[F.col(k).alias(f"_n_{k}") for k in self.keys]).agg(F.max(EPOCH).alias("_newest"))
        newest = newest.withColumnRenamed(BUCKET, "_n_bucket")
        return rows.join(newest, (F.col(BUCKET) == F.col("_n_bucket")) & self._same_key(self.keys, "_n_")
                         & (F.col(EPOCH) == F.col("_newest")), "left_semi")

    def read(self) -> DataFrame:
        """The current dimension (deleted and truncated keys and bookkeeping columns hidden)."""
        last = self._last_update()
        if last is None:
            raise ValueError(f"no change has been applied to {self.root}")
        rows = self._rows(last, last["base"], last["merged_epoch"])
        if rows is None:  # a truncate removed all
            return self.spark.read.parquet(f"{self.root}/log").select(*self.keys, *self.payload).limit(0)
        if self.scd_type == 2:
            return rows.select(*self.keys, *self.payload, START_AT, END_AT)
        return rows.where(self._present("", last["covered"])).select(*self.keys, *self.payload)

    def updates(self) -> DataFrame:
        """One row per update: its epoch, counts and what ``describe`` asked for."""
        return self.spark.read.parquet(f"{self.root}/updates").drop("base", "merged_epoch", "covered")


def run_incremental(stream: DataFrame, dim: IncrementalDimension, checkpoint: str) -> None:
    """Drain ``stream`` into ``dim`` (one ``apply_batch`` per micro-batch) and stop."""
    q = (stream.writeStream.foreachBatch(dim.apply_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
