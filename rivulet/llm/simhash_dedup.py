"""Near-duplicate documents by SimHash, found by meeting in the middle of Hamming balls.

Two fingerprints that differ in at most ``2 * r`` bits have a common variant
that differs from each in at most ``r`` bits. So every fingerprint is expanded
to all its variants within ``r`` bits, variants meet in a shuffle, and all
fingerprints that share a variant are linked.

A fingerprint has 2,081 variants for ``r = 2``. Those which agree in their first
bits go to the same task, so only one row is shuffled for each such prefix, and
the receiving task writes out the variants that begin with it. The number of
prefix bits follows from the fullest prefix; where 20 bits leave too many variants
in one group, that group alone is divided by further bits, again and again. This
keeps groups small when many fingerprints lie close together. Equal fingerprints are one node of the search,
and fingerprints that share a variant are chained instead of paired; the distance
is checked for every link of a chain. A task passes on one link a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components, local_roots
from rivulet.llm.staging import written

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_HASH = partial(xxhash.xxh64_intdigest, seed=42)
BITS = 64
#: Shingles counted at once, which bounds memory for very long texts.
_CHUNK = 1 << 15
#: Bits by which the prefix of an overfull group grows.
_STEP = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over word shingles: a bit is set if more than half of the shingles' hashes have it."""
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, shingles, _CHUNK):
        part = words[first:first + _CHUNK + shingle - 1]
        joined = zip(*(part[i:] for i in range(shingle))) if shingles > 1 else [words[:shingle]]
        hashes = np.fromiter(map(_HASH, map(b" ".join, joined)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and its 64-bit fingerprint (as a signed number); null and blank texts have zero."""
    kind = documents.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "simhash"])

    return documents.select(id_col, F.col(text_col).cast("string")).mapInArrow(hashed, f"`{id_col}` {kind}, simhash bigint")


def masks(bits: int, radius: int) -> np.ndarray:
    """All numbers with at most ``radius`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)],
                    np.uint64)


def _links_in_prefix(prints: np.ndarray, prefix: int, bits: int, flips: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Links that connect the fingerprints with a common variant that begins with ``prefix``.

    ``flips[d]`` holds the changes left to the other bits of a fingerprint whose
    own prefix is ``d`` bits away.
    """
    low = BITS - bits
    away = np.bitwise_count((prints >> np.uint64(low)) ^ np.uint64(prefix)) if bits else np.zeros(len(prints), np.uint8)
    tails = prints & np.uint64((1 << low) - 1)
    variants, owners = [], []
    for distance, changes in enumerate(flips):
        own = np.flatnonzero(away == distance)
        variants.append((tails[own, None] ^ changes).ravel())
        owners.append(np.repeat(own, len(changes)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants, kind="stable")
    variants, owners = variants[order], owners[order]
    met = np.flatnonzero(variants[1:] == variants[:-1])
    a, b = np.divmod(np.unique(owners[met] * len(prints) + owners[met + 1]), len(prints))
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
    root = local_roots(a[near], b[near], len(prints))
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return np.stack([prints[linked], prints[root[linked]]], axis=1)


def _linked(spread: DataFrame, bits: int, radius: int, max_distance: int) -> DataFrame:
    """The links found in each group of (simhash, head), where ``head`` is a prefix of ``bits`` bits."""
    flips = [masks(BITS - bits, radius - distance) for distance in range(radius + 1)]

    def linked(key: tuple, rows: pa.Table) -> pa.Table:
        found = _links_in_prefix(np.sort(rows.column("simhash").to_numpy().view(np.uint64)), key[0].as_py(), bits, flips, max_distance)
        return pa.table({"a": found[:, 0].copy().view(np.int64), "b": found[:, 1].copy().view(np.int64)})

    return spread.select("simhash", "head").groupBy("head").applyInArrow(linked, "a bigint, b bigint")


def _divided(spread: DataFrame, bits: int, radius: int) -> DataFrame:
    """(simhash, head) with prefixes longer by ``_STEP`` bits, for all variants that begin with the old ones."""
    own = F.shiftrightunsigned("simhash", BITS - bits - _STEP)
    changes = F.array(*(F.lit(int(m)).cast("bigint") for m in masks(_STEP, radius)))
    away = F.bit_count(F.shiftrightunsigned(own, _STEP).bitwiseXOR(F.col("head")))
    left = F.filter(changes, lambda m: F.bit_count(m) + away <= radius)
    tail = own.bitwiseAND(F.lit((1 << _STEP) - 1).cast("bigint"))
    return spread.select("simhash", F.explode(F.transform(
        left, lambda m: F.shiftleft("head", _STEP).bitwiseOR(tail.bitwiseXOR(m)))).alias("head"))


def close_links(prints: DataFrame, max_distance: int, prefix_rows: int = 2000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits, by way of others or directly."""
    radius = (max_distance + 1) // 2
    distinct = written(prints.select("simhash").distinct(), "fingerprints")
    # The fullest of the shortest prefixes that keeps groups within prefix_rows, up to 20 bits.
    counted = distinct.groupBy(F.shiftrightunsigned("simhash", BITS - 20).alias("head")).count()
    levels = [F.shiftright("head", 20 - bits) for bits in range(0, 21, 2)]
    bits = 0
    for bits in range(0, 21, 2):
        fullest = counted.groupBy(levels[bits // 2].alias("head")).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0]
        if (fullest or 0) <= prefix_rows:
            break
    heads = [int(m) for m in masks(bits, min(radius, bits))]
    own = F.shiftrightunsigned("simhash", BITS - bits) if bits else F.lit(0).cast("bigint")
    spread = distinct.select("simhash", F.explode(F.transform(F.array(*map(F.lit, heads)), lambda m: own.bitwiseXOR(m.cast("bigint")))).alias("head"))

    links = []
    # A prefix with so many fingerprints of its own and in all others around it gets no more variants than this.
    most = prefix_rows * len(masks(BITS, radius))
    while (fullest or 0) > prefix_rows and bits + _STEP < BITS:
        sizes = F.array(*(F.lit(len(masks(BITS - bits, radius - d))) for d in range(radius + 1)))
        away = F.bit_count(F.shiftrightunsigned("simhash", BITS - bits).bitwiseXOR(F.col("head")))
        full = written(spread.groupBy("head").agg(F.sum(F.get(sizes, away)).alias("n")).where(F.col("n") > most).select("head"), "full")
        if full.isEmpty():
            break
        links.append(_linked(spread.join(full, "head", "left_anti"), bits, radius, max_distance))
        spread = written(_divided(spread.join(full, "head", "left_semi"), bits, radius), "divided")
        bits += _STEP
    return reduce(DataFrame.union, links, _linked(spread, bits, radius, max_distance))


def simhash_groups(documents: DataFrame, shingle: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, ``simhash`` and ``component_id``, the smallest id of its group.

    Documents are in one group if a chain of fingerprints, each at most
    ``max_distance`` (an even number) bits from the next, leads from one to the
    other. Null and blank texts have fingerprint zero and are grouped like any
    other; repeated rows are in the same group; an empty table has no groups.
    Only the id and the text are read.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that balls of half the radius meet exactly")
    prints = written(fingerprints(documents, shingle, id_col, text_col), "simhash")
    groups = written(components(close_links(prints, max_distance)), "groups")
    smallest = prints.groupBy("simhash").agg(F.min(id_col).alias("smallest"))
    grouped = smallest.join(groups, F.col("simhash") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component_id", "simhash")).select("simhash", "smallest", "group")
    grouped = written(grouped, "grouped")
    first = written(grouped.groupBy(F.col("group").alias("root")).agg(F.min("smallest").alias("component_id")), "first")
    by_print = written(grouped.join(first, F.col("group") == F.col("root")).select(F.col("simhash").alias("print"), "component_id"), "members")
    return prints.join(by_print, F.col("simhash") == F.col("print")).select(id_col, "simhash", "component_id")
