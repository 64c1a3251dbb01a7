"""Near-duplicate vectors by lattice hashing.

Each of several tables projects the unit vectors to eight random dimensions and
decodes them to the nearest point of the E8 lattice, whose cells are the buckets.
A vector is at home in its own cell and visits those of the nearest neighbouring
lattice points, so near copies on two sides of a border meet. In a bucket, the
cosines of all pairs with at least one vector at home are computed exactly.

Equal vectors are one node with a number of copies. A pair may meet in several
buckets; each vector carries its cells, so that every task can tell the first
meeting place of a pair and counts it only there. Tasks pass on counts and one
link a vector, never pairs. Buckets of more than ``_BLOCK`` vectors are divided
into blocks, and pairs of blocks are compared in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components, local_roots
from rivulet.llm.staging import written

_BLOCK = 2000
_GROUP_ROWS = 20_000


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, doubled so that all coordinates are whole."""
    ends = [[2 * s * (k == i) + 2 * t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [signs for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(ends + halves, np.int64)


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row, doubled: whole or half coordinates with an even sum."""
    best = None
    for shift in (0.0, 0.5):
        near = np.rint(points - shift)
        off = points - shift - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        near += shift
        distance = ((points - near) ** 2).sum(1, keepdims=True)
        best = (near, distance) if best is None else (np.where(distance < best[1], near, best[0]), np.minimum(distance, best[1]))
    return (2 * best[0]).astype(np.int64)


def lattice_cells(unit: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """(rows, tables, 1 + probes) hashed cells: the vector's own, then the nearest neighbours."""
    random, roots = np.random.default_rng(unit.shape[1]), _minimal_vectors()
    cells = np.empty((len(unit), tables, 1 + probes), np.int64)
    for t in range(tables):
        projected = scale * (unit @ random.standard_normal((unit.shape[1], 8)))
        # A linear hash, so a neighbour's is the sum of the cell's and the step's.
        odd = random.integers(-(1 << 62), 1 << 62, 8, np.int64) * 2 + 1
        home = nearest_lattice_point(projected)
        cells[:, t, 0] = home @ odd + random.integers(-(1 << 62), 1 << 62)
        toward = (projected - home / 2) @ roots.T
        steps = np.argpartition(-toward, probes - 1, axis=1)[:, :probes] if probes else np.empty((len(unit), 0), int)
        cells[:, t, 1:] = cells[:, t, :1] + (roots @ odd)[steps]
    return cells


def first_meeting(cells: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first bucket, by table, in which each pair (a, b) of rows is compared."""
    place, found = np.zeros(len(a), np.int64), np.zeros(len(a), bool)
    for t in range(cells.shape[1]):
        home_a, home_b = cells[a, t, 0], cells[b, t, 0]
        at_a, at_b = (home_a[:, None] == cells[b, t]).any(1), (home_b[:, None] == cells[a, t]).any(1)
        here = np.where(at_a & at_b, np.minimum(home_a, home_b), np.where(at_a, home_a, home_b))
        place = np.where(~found & (at_a | at_b), here, place)
        found |= at_a | at_b
    return place


def _unit(vectors: list[bytes], kind: np.dtype) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps the squares of extreme components finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(rows: pa.Table, kind: np.dtype, tables: int, min_cosine: float) -> pa.Table:
    """Counts and links (node, n, root) from all buckets in ``rows``."""
    rows = rows.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")])
    bucket, low, high, block, node, copies = (rows.column(c).to_numpy() for c in ("bucket", "low", "high", "block", "node", "copies"))
    home = rows.column("home").to_numpy()
    vectors = rows.column("vector")
    cells = np.frombuffer(b"".join(rows.column("cells").to_pylist()), np.int64).reshape(len(rows), tables, -1)
    new = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
    out = []
    for first, end in zip([0, *new.tolist()], [*new.tolist(), len(rows)]):
        if end - first < 2 or not home[first:end].any():
            continue
        unit = _unit(vectors.slice(first, end - first).to_pylist(), kind)
        if low[first] == high[first]:
            a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
        else:
            lower, upper = (np.flatnonzero(block[first:end] == side[first]) for side in (low, high))
            a, b = np.nonzero(unit[lower] @ unit[upper].T >= min_cosine)
            a, b = lower[a], upper[b]
        own = cells[first:end]
        counted = first_meeting(own, a, b) == bucket[first]
        a, b = a[counted], b[counted]
        if len(a):
            size = end - first
            linked = np.bincount(a, copies[first:end][b], size) + np.bincount(b, copies[first:end][a], size)
            named = np.argsort(node[first:end], kind="stable")  # so that the root is the smallest node
            place = np.empty(size, np.int64)
            place[named] = np.arange(size)
            root = named[local_roots(place[a], place[b], size)[place]]
            some = np.flatnonzero(linked)
            out.append((node[first:end][some], linked[some].astype(np.int64), node[first:end][root[some]]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("node", "n", "root"), columns)))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, tables: int = 4, probes: int = 2, scale: float = 0.6,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` (the smallest id reachable by links) and ``kept``.

    Vectors are linked if they have the same label and dimension and a cosine
    (in double precision) of at least ``min_cosine``. Larger ``scale`` makes
    smaller cells, which suits more vectors; more ``tables`` and ``probes`` raise
    the share of links found. Rows without a label, and vectors that are null,
    empty, zero or have null or non-finite components, have no links. A repeated
    row counts as a vector of its own. Ids are whole numbers.
    """
    element = vectors.schema[vector_col].dataType.elementType.simpleString()
    kind = np.dtype(np.float32 if element == "float" else np.float64)
    source = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                            F.col(vector_col).cast("array<float>" if element == "float" else "array<double>").alias("vector"))
    unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = source.where(F.col("label").isNotNull() & F.coalesce(~unfit & F.exists("vector", lambda x: x != 0), F.lit(False)))
    keys = (F.xxhash64("label", "vector").alias("hash"), F.hash("vector", "label").alias("check"))
    nodes = written(fit.select("*", *keys).groupBy("hash", "check").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"),
        F.first(F.xxhash64("label", F.size("vector"))).alias("kin")), "vectors")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):  # vectors of one dimension at a time
                own = batch.filter(pa.array(sizes == size))
                packed = [np.asarray(v, kind).tobytes() for v in own.column(2).to_pylist()]
                with np.errstate(over="ignore"):
                    cells = lattice_cells(_unit(packed, kind), tables, probes, scale) + own.column(3).to_numpy()[:, None, None]
                each = tables * (1 + probes)
                row = pa.array(np.repeat(np.arange(len(own)), each))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), pa.array(np.tile(np.arange(each) % (1 + probes) == 0, len(own))),
                     own.column(0).take(row), own.column(1).take(row), pa.array(packed, pa.binary()).take(row),
                     pa.array([c.tobytes() for c in cells], pa.binary()).take(row)],
                    names=["bucket", "home", "node", "copies", "vector", "cells"])

    spread = written(nodes.select("node", "copies", "vector", "kin").mapInArrow(
        placed, "bucket bigint, home boolean, node bigint, copies bigint, vector binary, cells binary"), "cells")
    sizes = spread.groupBy("bucket").agg(F.count("*").alias("n"), F.max("home").alias("lived_in")).where("n > 1 AND lived_in")
    full = written(sizes.where(F.col("n") > _BLOCK).select(F.col("bucket").alias("of"), F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks")), "full")
    # A bucket's block is compared with every block of it, itself included.
    blocked = spread.join(full, F.col("bucket") == F.col("of"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocked = blocked.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                             "block", "home", "node", "copies", "vector", "cells")
    groups = max(1, nodes.count() * tables * (1 + probes) // _GROUP_ROWS)
    found = written(blocked.groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(groups)).alias("group")).applyInArrow(
        lambda rows: _compare(rows.drop_columns([c for c in rows.column_names if c == "group"]), kind, tables, min_cosine),
        "node bigint, n bigint, root bigint"), "found")

    counts = found.groupBy(F.col("node").alias("counted")).agg(F.sum("n").alias("n"))
    roots = written(components(found.select("node", "root")), "components")
    described = written(nodes.select("hash", "check", "node", "copies").join(counts, F.col("node") == F.col("counted"), "left").join(
        roots.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select(
        F.col("hash").alias("h"), F.col("check").alias("c"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "node").alias("component")), "described")
    usable = F.col("label").isNotNull() & F.coalesce(~unfit & F.exists("vector", lambda x: x != 0), F.lit(False))
    named = source.select("id", F.when(usable, F.xxhash64("label", "vector")).alias("hash"), F.hash("vector", "label").alias("check"))
    component = F.coalesce("component", "id")
    return named.join(described, (F.col("hash") == F.col("h")) & (F.col("check") == F.col("c")), "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))
