"""Change data capture into slowly changing dimensions.

A change feed has key columns, a sequence column that orders changes, an
operation, and payload columns.  ``apply_changes`` turns a feed into

* a type 1 table: the latest change per key wins, a delete removes the key,
  a truncate at sequence ``t`` removes every change with sequence ``<= t``;
* a type 2 table: one version per upsert with a half-open validity range
  ``[__START_AT, __END_AT)`` in sequence numbers (``__END_AT`` NULL = current);
* a type 2 table with tracked columns: a new version only when a tracked
  column changes (NULL-safe); other columns are updated in place.

The result depends only on the set of changes, never on arrival order,
batching or replays: exact duplicate changes collapse, and two different
changes with the same key and sequence (or a NULL sequence) fail the job.

Plan shape: duplicates and conflicts are resolved by one aggregation on
``(keys, sequence)`` (partial aggregation makes replays cheap and spreads a
hot key over its many sequence values).  Type 1 then needs one more
aggregation on the keys (``max_by``, again with map-side partial results).
Type 2 needs the changes before and after each one; they are found within range
partitions of ``(keys, sequence)`` so one very active key is split over many
tasks (``with_neighbours``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

START_AT = "__START_AT"
END_AT = "__END_AT"
_DEL = "_is_delete"
_TRUNC = "_is_truncate"


def _cond(c: str | Column | None) -> Column:
    if c is None:
        return F.lit(False)
    return F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False))


def _scd_type(scd_type: int | str) -> int:
    t = int(str(scd_type).strip())
    if t not in (1, 2):
        raise ValueError(f"scd_type must be 1 or 2, got {scd_type!r}")
    return t


def distinct_changes(changes: DataFrame, keys: Sequence[str], sequence_by: str, *,
                     delete_when: str | Column | None = None,
                     truncate_when: str | Column | None = None) -> DataFrame:
    """One row per distinct ``(keys, sequence)`` with delete/truncate flags.

    Fails (when evaluated) on a NULL sequence or on two different changes
    sharing a key and sequence.  All non-key columns define a change's
    identity, so callers drop delivery metadata (batch ids, arrival times)
    first.
    """
    flagged = changes.withColumns({_DEL: _cond(delete_when), _TRUNC: _cond(truncate_when)})
    return one_per_sequence(flagged, keys, sequence_by)


def one_per_sequence(flagged: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """Collapse equal changes; fail on different ones with one key and sequence."""
    rest = [c for c in flagged.columns if c not in keys and c != sequence_by]
    rec = F.struct(*rest)
    per = flagged.groupBy(*keys, sequence_by).agg(F.min(rec).alias("_lo"), F.max(rec).alias("_hi"))
    ok = F.col(sequence_by).isNotNull() & F.col("_lo").eqNullSafe(F.col("_hi"))
    msg = "change feed has a NULL sequence or two different changes with one key and sequence"
    per = per.where(F.assert_true(ok, msg).isNull())
    return per.select(*keys, sequence_by, "_lo.*")


def _payload(columns: Sequence[str] | None, all_cols: Sequence[str], keys: Sequence[str],
             sequence_by: str, except_columns: Sequence[str]) -> list[str]:
    if columns is not None:
        return list(columns)
    skip = set(keys) | {sequence_by, _DEL, _TRUNC} | set(except_columns)
    return [c for c in all_cols if c not in skip]


def apply_changes(changes: DataFrame, keys: Sequence[str], sequence_by: str, *,
                  delete_when: str | Column | None = None,
                  truncate_when: str | Column | None = None,
                  columns: Sequence[str] | None = None,
                  except_columns: Sequence[str] = (),
                  scd_type: int | str = 1,
                  track_columns: Sequence[str] | None = None) -> DataFrame:
    """Apply a change feed to a type 1 or type 2 dimension (see module doc)."""
    keys = list(keys)
    t = _scd_type(scd_type)
    if t == 2 and truncate_when is not None:
        raise ValueError("truncates are supported for type 1 tables only")
    dc = distinct_changes(changes, keys, sequence_by,
                          delete_when=delete_when, truncate_when=truncate_when)
    payload = _payload(columns, changes.columns, keys, sequence_by, except_columns)
    if t == 1:
        return _scd1(dc, keys, sequence_by, payload, has_truncates=truncate_when is not None)
    if track_columns:
        return _scd2_tracked(dc, keys, sequence_by, payload, list(track_columns))
    return _scd2(dc, keys, sequence_by, payload)


def drop_truncated(dc: DataFrame, sequence_by: str) -> DataFrame:
    """Remove truncate markers and every change at or below the highest one.

    The highest truncate sequence is a scalar subquery: Spark evaluates it
    once and inlines the value, so no join is needed.
    """
    last_truncate = dc.where(F.col(_TRUNC)).agg(F.max(sequence_by)).scalar()
    return dc.where(~F.col(_TRUNC) & (last_truncate.isNull() | (F.col(sequence_by) > last_truncate)))


def latest_changes(dc: DataFrame, keys: Sequence[str], seq: str, payload: Sequence[str]) -> DataFrame:
    """The change with the highest sequence per key, deletes included."""
    return (dc.groupBy(*keys).agg(F.max_by(F.struct(_DEL, seq, *payload), seq).alias("_w"))
            .select(*keys, "_w.*"))


def _scd1(dc: DataFrame, keys: list[str], seq: str, payload: list[str], *, has_truncates: bool) -> DataFrame:
    if has_truncates:
        dc = drop_truncated(dc, seq)
    return latest_changes(dc, keys, seq, payload).where(~F.col(_DEL)).select(*keys, *payload)


def _ranged(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` range-partitioned by ``order``, with the partition number as ``_pid``.

    The rows are checkpointed (into ``spark.checkpoint.dir``) so that every use
    reads identical partition numbers: recomputing the range shuffle for each
    use could coalesce partitions differently.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def with_neighbours(df: DataFrame, keys: Sequence[str], seq: str, columns: Sequence[str]) -> DataFrame:
    """Add ``_before`` and ``_after``: ``seq`` and ``columns`` of the same key's
    previous and next row (NULL for the first and last).

    A plain window partitioned by key would put a very active key in one
    task.  Instead rows are range-partitioned on ``(keys, seq)`` (a busy key
    spans several partitions), neighbours are found within each ``(partition,
    key)``, and the outer rows of each such group take theirs from the same key's
    adjoining partitions.  That fix-up table has one row per partition and key.
    """
    ranged = _ranged(df, *keys, seq)
    row = F.struct(seq, *columns)
    inner = Window.partitionBy("_pid", *keys).orderBy(seq)
    linked = ranged.withColumns({"_lag": F.lag(row).over(inner), "_lead": F.lead(row).over(inner)})
    edges = ranged.groupBy("_pid", *keys).agg(F.min_by(row, seq).alias("_first"), F.max_by(row, seq).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_pid")
    edges = edges.select(F.col("_pid").alias("_epid"), *[F.col(k).alias(f"_e_{k}") for k in keys],
                         F.lag("_last").over(across).alias("_previous"), F.lead("_first").over(across).alias("_next"))
    cond = F.col("_pid") == F.col("_epid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_e_{k}"))
    return (linked.join(edges, cond, "left")
            .withColumns({"_before": F.coalesce("_lag", "_previous"), "_after": F.coalesce("_lead", "_next")})
            .drop("_pid", "_lag", "_lead", "_previous", "_next", "_epid", *[f"_e_{k}" for k in keys]))


def _scd2(dc: DataFrame, keys: list[str], seq: str, payload: list[str]) -> DataFrame:
    return (with_neighbours(dc, keys, seq, [])
            .where(~F.col(_DEL))
            .select(*keys, *payload, F.col(seq).alias(START_AT), F.col("_after")[seq].alias(END_AT)))


def _scd2_tracked(dc: DataFrame, keys: list[str], seq: str, payload: list[str],
                  tracked: list[str]) -> DataFrame:
    """Versions that open only when a tracked column changes.

    An in-place update never alters tracked values, so an upsert opens a version
    iff the change before it is absent, a delete, or differs in a tracked
    column; it is the version's last change iff the same holds for the one after
    it.  With only these outer changes left, the last change of a version is
    either the opening one or the next row of the same key.
    """
    def parted_from(other: Column) -> Column:
        differs = other.isNull() | other[_DEL]
        for c in tracked:
            differs = differs | ~F.col(c).eqNullSafe(other[c])
        return ~F.col(_DEL) & differs

    untracked = [c for c in payload if c not in tracked]
    outer = (with_neighbours(dc, keys, seq, [_DEL, *tracked])
             .withColumns({"_opens": parted_from(F.col("_before")), "_closes": parted_from(F.col("_after")),
                           END_AT: F.col("_after")[seq]})
             .where("_opens OR _closes").drop("_before", "_after"))
    versions = with_neighbours(outer, keys, seq, [END_AT, *untracked]).where("_opens")
    last = {c: F.when(F.col("_closes"), F.col(c)).otherwise(F.col("_after")[c]).alias(c) for c in [*untracked, END_AT]}
    return versions.select(*keys, *[last.get(c, F.col(c)) for c in payload], F.col(seq).alias(START_AT), last[END_AT])


def as_of(history: DataFrame, point: int | Column, keys: Sequence[str],
          columns: Sequence[str]) -> DataFrame:
    """The version of each key valid at sequence ``point`` in a type 2 table."""
    p = point if isinstance(point, Column) else F.lit(point)
    valid = (F.col(START_AT) <= p) & (F.col(END_AT).isNull() | (F.col(END_AT) > p))
    return history.where(valid).select(*keys, *columns)


def version_as_changes(spark: SparkSession, template: DataFrame, values: dict, *,
                       sequence_by: str, operation_col: str, start: int,
                       end: int | None, upsert_op: str = "INSERT",
                       delete_op: str = "DELETE") -> DataFrame:
    """Change rows that insert a version with explicit bounds.

    An upsert of ``values`` at ``start`` and, when ``end`` is given, a delete
    at ``end``.  Columns not in ``values`` are NULL; the frame has the
    ``template``'s schema so it can be unioned into the feed.
    """
    rows = [{**values, operation_col: upsert_op, sequence_by: start}]
    if end is not None:
        rows.append({**{k: v for k, v in values.items()}, operation_col: delete_op, sequence_by: end})
    schema = template.schema
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def scd1_batch_metrics(changes: DataFrame, keys: Sequence[str], sequence_by: str, batch_col: str,
                       payload: Sequence[str], *, delete_when: str | Column | None = None,
                       truncate_when: str | Column | None = None) -> DataFrame:
    """Rows upserted and deleted in a type 1 table by each delivery batch.

    ``state(b)`` is the type 1 table over all changes delivered in batches
    ``<= b``.  For each distinct batch ``b`` (with previous batch ``p``):
    upserted = keys present in ``state(b)`` that were absent from ``state(p)``
    or differ in the payload (NULL-safe); deleted = keys present in
    ``state(p)`` and absent from ``state(b)``.

    Work is done per ``(key, batch)``, so a key's timeline has at most one row
    per delivery batch however many changes it has.  ``state(b)`` of a key is
    its running winner (highest sequence) over batches, unless a truncate
    delivered by ``b`` covers the winner's sequence.  A truncate removes a key
    at the first batch whose truncates reach the key's winning sequence: the next
    one in sequence order among those that raise the highest truncate so far.
    """
    keys = list(keys)
    payload = list(payload)
    base = changes.withColumns({_DEL: _cond(delete_when), _TRUNC: _cond(truncate_when)})
    data = base.where(~F.col(_TRUNC))
    truncs = base.where(F.col(_TRUNC)).select(F.col(sequence_by).alias("_tseq"),
                                              F.col(batch_col).alias("_tbatch"))

    # Best change per key and batch, then the running winner over batches.
    rec = F.struct(F.col(sequence_by).alias("s"), F.col(_DEL).alias("d"),
                   *[F.col(c) for c in payload])
    per_batch = data.groupBy(*keys, batch_col).agg(F.max(rec).alias("_best"))
    wk = Window.partitionBy(*keys).orderBy(batch_col)
    timeline = (per_batch
                .withColumn("_win", F.max("_best").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_next_batch", F.lead(batch_col).over(wk)))

    # Highest truncate sequence delivered up to each batch (one row per batch).
    batches = changes.select(batch_col).distinct()
    per_batch_trunc = (truncs.groupBy(F.col("_tbatch").alias(batch_col))
                       .agg(F.max("_tseq").alias("_t")))
    cum_trunc = (batches.join(per_batch_trunc, batch_col, "left")
                 .withColumn("_T", F.max("_t").over(
                     Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)))
                 .select(batch_col, "_T"))

    states = (timeline.join(cum_trunc, batch_col, "left")
              .withColumn("_present", ~F.col("_win.d") & (F.col("_T").isNull() | (F.col("_win.s") > F.col("_T")))))
    earlier = F.max("_T").over(Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1))
    rises = (cum_trunc.withColumn("_before", earlier).where("_T IS NOT NULL AND (_before IS NULL OR _T > _before)")
             .select(F.col("_T").alias("_at"), F.col(batch_col).alias("_removed_at")))
    placed = states.withColumn("_at", F.col("_win.s")).unionByName(rises, allowMissingColumns=True)
    states = _next_value(placed, "_at", "_removed_at").where(F.col("_win").isNotNull())

    snap_cols = [F.col(f"_win.{c}").alias(c) for c in payload]
    change_events = states.select(*keys, batch_col, F.col("_present"), *snap_cols)
    removal_events = (states.where(F.col("_present") & F.col("_removed_at").isNotNull() &
                                   (F.col("_next_batch").isNull() | (F.col("_removed_at") < F.col("_next_batch"))))
                      .select(*keys, F.col("_removed_at").alias(batch_col), F.lit(False).alias("_present"),
                              *[F.lit(None).cast(data.schema[c].dataType).alias(c) for c in payload]))
    events = change_events.unionByName(removal_events)
    we = Window.partitionBy(*keys).orderBy(batch_col)
    same = F.lit(True)
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(we))
    was = F.coalesce(F.lag("_present").over(we), F.lit(False))
    scored = events.select(
        batch_col,
        (F.col("_present") & (~was | ~same)).alias("_up"),
        (was & ~F.col("_present")).alias("_down"))
    counts = scored.groupBy(batch_col).agg(F.count_if("_up").alias("num_upserted_rows"),
                                           F.count_if("_down").alias("num_deleted_rows"))
    return (batches.join(counts, batch_col, "left")
            .select(batch_col,
                    F.coalesce("num_upserted_rows", F.lit(0)).cast("long").alias("num_upserted_rows"),
                    F.coalesce("num_deleted_rows", F.lit(0)).cast("long").alias("num_deleted_rows")))


def _next_value(df: DataFrame, order: str, mark: str) -> DataFrame:
    """Fill ``mark`` with its first value at or after each row's ``order``.

    Rows are searched within range partitions; where a partition has no later
    mark, the first one of the following partitions counts.  Among rows of equal
    ``order``, those with a mark come last, so that the others find it.
    """
    ranged = _ranged(df, order)
    ranks = [F.col(order).asc(), F.col(mark).isNotNull().asc()]
    ahead = Window.partitionBy("_pid").orderBy(*ranks).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = ranged.withColumn("_found", F.first(mark, ignorenulls=True).over(ahead))
    # One row a partition, so the window over all of them is small.
    later = Window.orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    firsts = (ranged.groupBy("_pid").agg(F.min_by(mark, F.when(F.col(mark).isNotNull(), F.col(order))).alias("_mark"))
              .select(F.col("_pid").alias("_fpid"), F.first("_mark", ignorenulls=True).over(later).alias("_later")))
    return (found.join(firsts, F.col("_pid") == F.col("_fpid"))
            .withColumn(mark, F.coalesce("_found", "_later")).drop("_pid", "_fpid", "_found", "_later", order))
