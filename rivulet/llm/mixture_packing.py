"""Pack tokenised documents into fixed windows that all hold the same mixture of sources.

Each source is a queue of tokens. Deficit round-robin fills one window after the
other: every window credits each source with its share of the window, a source
whose credit reaches ``min_turn`` tokens gets a turn of that length, and what it
is owed or has overdrawn is carried to the next window.

The queues are cut into parts of about ``part_tokens`` tokens, so that parts can
be packed in parallel. A part begins for every source at the same fraction of
its queue; what rounding withholds from one part goes to the next. So each part
holds the target proportions, and all its queues run dry together.

Windows are full; what is left at the end of a part, fewer tokens than a window,
becomes sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import written
from rivulet.llm.tokens import RankTokenizer

PIECES = ("source string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def tokenised(documents: DataFrame, rank_file: str, end_id: int, special: dict[str, int] | None = None,
              id_col: str = "doc_id") -> DataFrame:
    """Id, source, packed token ids closed by ``end_id``, their number, and their place in the task's queue.

    ``part`` is the task and ``before`` the number of tokens of the same source
    that the task wrote earlier, from which places in the whole queue follow.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = RankTokenizer(rank_file, special)
        end = np.asarray([end_id], tokenizer.dtype).tobytes()
        task, queued = TaskContext.get().partitionId(), {}
        for batch in batches:
            ids, counts, before = [], [], []
            texts = (t.as_py() for t in batch.column(2))
            for source, encoded in zip(batch.column(1).to_pylist(), map(tokenizer.encode, texts), strict=True):
                ids.append(encoded + end)
                counts.append(len(ids[-1]) // tokenizer.dtype.itemsize)
                before.append(queued.get(source, 0))
                queued[source] = before[-1] + counts[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([task] * len(ids), pa.int32()), pa.array(before, pa.int64())],
                names=[id_col, "source", "ids", "n_tokens", "part", "before"])

    return documents.select(id_col, F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        encode, f"`{id_col}` {kind}, source string, ids binary, n_tokens bigint, part int, before bigint")


def round_robin(queued: dict[object, int], window: int, min_turn: int) -> Iterator[list[tuple[object, int]]]:
    """The turns (source, tokens) of every window, until all queues are empty."""
    left = {s: n for s, n in queued.items() if n}
    total = sum(left.values())
    credit = {s: n * window / total for s, n in left.items()}
    owed = dict.fromkeys(left, 0.0)
    while left:
        space, turns = min(window, sum(left.values())), []
        for source in left:
            owed[source] += credit[source]
        while space:
            source = max(left, key=owed.__getitem__)
            turn = min(max(min_turn, int(owed[source])), left[source], space)
            turns.append((source, turn))
            owed[source] -= turn
            left[source] -= turn
            space -= turn
            if not left[source]:
                del left[source]
        yield turns


def sequence_lengths(tokens: int, window: int) -> Iterator[int]:
    """Full windows, then the rest as falling powers of two."""
    yield from [window] * (tokens // window)
    rest = tokens % window
    yield from (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1)


def pack_part(rows: pa.Table, part: int, window: int, min_turn: int, wide: np.dtype, id_col: str) -> pa.Table:
    """Pack one part: rows of (id, source, ids, start, doc_tokens) into pieces."""
    order = rows.sort_by([(id_col, "ascending"), ("start", "ascending")])
    queues: dict[object, list] = {}
    for n, (source, ids, start, doc_tokens) in enumerate(zip(*(order.column(c).to_pylist() for c in ("source", "ids", "start", "doc_tokens")), strict=True)):
        queues.setdefault(source, []).append((n, np.frombuffer(ids, wide).astype("<u4"), start, doc_tokens))
    turns = [t for w in round_robin({s: sum(len(d[1]) for d in q) for s, q in queues.items()}, window, min_turn) for t in w]
    at = {source: [0, 0] for source in queues}
    lengths = sequence_lengths(sum(n for _, n in turns), window)
    out: list[tuple] = []
    sequence, offset, room = -1, 0, 0
    for source, turn in turns:
        place = at[source]
        while turn:
            if not room:
                sequence, offset, room = sequence + 1, 0, next(lengths)
            n, ids, start, doc_tokens = queues[source][place[0]]
            take = min(turn, room, len(ids) - place[1])
            out.append((n, source, start + place[1], take, ids[place[1]:place[1] + take].tobytes(), doc_tokens,
                        (part << 24) + sequence, offset))
            place[1] += take
            if place[1] == len(ids):
                place[:] = place[0] + 1, 0
            turn, room, offset = turn - take, room - take, offset + take
    columns = list(zip(*out))
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.table([order.column(id_col).take(pa.array(columns[0])), *map(pa.array, columns[1:], kinds)],
                    names=[id_col, "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_mixture(documents: DataFrame, rank_file: str, window: int = 1024, end_id: int = 0, min_turn: int = 128,
                 part_tokens: int = 1_000_000, special: dict[str, int] | None = None, id_col: str = "doc_id") -> DataFrame:
    """Pieces of documents in packed sequences; every token of every document lies in exactly one piece.

    Columns: the id, source, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. The target proportions are
    the sources' shares of all tokens, so every source lasts to the end. A null
    or empty text is the closing id alone; documents without a source form a
    queue of their own; repeated rows are packed each; an empty table has no
    pieces. Only id, source and text are read.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    queue = written(tokenised(documents, rank_file, end_id, special, id_col), "tokenised")
    wide = RankTokenizer(rank_file, special).dtype
    total = queue.agg(F.sum("n_tokens")).first()[0] or 0
    parts = max(1, round(total / part_tokens))

    by_task = queue.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    # Tasks are few beside documents, so their running totals are a small table.
    places = written(by_task.selectExpr(
        "source AS queue", "part AS task",
        "sum(n) OVER (PARTITION BY source ORDER BY part) - n AS earlier",
        "sum(n) OVER (PARTITION BY source) AS queue_tokens"), "queues")
    placed = queue.join(places, queue["source"].eqNullSafe(places["queue"]) & (queue["part"] == places["task"]))
    kind = documents.schema[id_col].dataType.simpleString()
    placed = placed.select(id_col, "source", "ids", "n_tokens", (F.col("earlier") + F.col("before")).alias("place"), "queue_tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut documents where their queue passes from one part to the next."""
        for batch in batches:
            rows = []
            for n, (ids, count, place, of) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True)):
                done = 0
                while done < count:
                    # Part p holds the places from ceil(of * p / parts) on.
                    part = (place + done) * parts // of
                    end = min(count, -(-of * (part + 1) // parts) - place)
                    rows.append((n, ids[done * wide.itemsize:end * wide.itemsize], done, count, part))
                    done = end
            columns = list(zip(*rows)) or [()] * 5
            taken = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(columns[1], pa.binary()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                names=[id_col, "source", "ids", "start", "doc_tokens", "part"])

    cuts = placed.mapInArrow(cut, f"`{id_col}` {kind}, source string, ids binary, start bigint, doc_tokens bigint, part bigint")
    return cuts.groupBy("part").applyInArrow(
        lambda key, rows: pack_part(rows, key[0].as_py(), window, min_turn, wide, id_col), f"`{id_col}` {kind}, {PIECES}")
