"""Find benchmark passages in training texts with one Aho-Corasick automaton.

Texts and benchmark items are reduced to words: A-Z is lower-cased, ASCII
characters other than letters and digits separate words, everything beyond
ASCII belongs to a word. Every run of ``window`` consecutive words of an item is
a pattern; an item with fewer words is one pattern as a whole. Each word of the
benchmark's vocabulary is given one character, and any other word a blank, so a
text becomes a string with one character a word. The automaton reads it once,
and positions in it are word numbers, which map back to offsets of the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20
    for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_OTHER = "\0"
#: Characters of benchmark text in one automaton, which bounds a worker's memory to some 500 MB.
BLOCK_CHARS = 8_000_000


def words(text: str | None) -> list[bytes]:
    """Normalised words as UTF-8 (after translation, spaces are the only ASCII white space)."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def _char(n: int) -> str:
    """The n-th usable character: not the blank, and no surrogate."""
    n += 1
    return chr(n if n < 0xD800 else n + 0x800)


class PassageIndex:
    """The automaton of one block of benchmark items."""

    def __init__(self, items: list[tuple[object, str | None]], window: int) -> None:
        self.vocabulary: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            coded = "".join(self.vocabulary.setdefault(w, _char(len(self.vocabulary))) for w in words(text))
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[i:i + window], set()).add("" if item_id is None else str(item_id))
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            self.automaton.add_word(pattern, (len(pattern), tuple(sorted(ids))))
        if owners:
            self.automaton.make_automaton()
        # A match needs this many known words in a row; the automaton skips all else.
        shortest = min(map(len, owners), default=0)
        self._candidates = re.compile(f"[^{_OTHER}]{{{shortest},}}") if owners else None

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, hit runs of words [first, end) without overlap, and the items found."""
        found = words(text)
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if self._candidates is None:
            return len(found), runs, items
        coded = "".join(map(self.vocabulary.get, found, repeat(_OTHER)))
        for stretch in self._candidates.finditer(coded):
            for last, (length, ids) in self.automaton.iter(coded, *stretch.span()):
                runs.append((last + 1 - length, last + 1))
                items.update(ids)
        return len(found), merge_spans(runs), items


def merge_spans(spans: list[tuple]) -> list[tuple]:
    """Join overlapping and adjoining spans (first word, end word, and offsets that grow with them)."""
    merged: list[tuple] = []
    for span in sorted(spans):
        if merged and span[0] <= merged[-1][1]:
            if span[1] > merged[-1][1]:
                merged[-1] = (merged[-1][0], span[1], *merged[-1][2:3], *span[3:])
        else:
            merged.append(span)
    return merged


def word_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets [start, end) in the original text for runs of words."""
    places = [m.span() for m in _WORD.finditer(text)] if runs else []
    return [(places[first][0], places[end - 1][1]) for first, end in runs]


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list]:
    """Benchmark items, streamed to the driver in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        chars = len(row[1] or "")
        if block and size + chars > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += chars
    yield block


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: id, n_words, n_hit, spans and items.

    ``n_hit`` counts the words inside any found window, ``spans`` locates them
    (numbers of the first word and past the last, start and end offsets in the
    original text), ``items`` lists the ids of the items found, as sorted text.
    Null and empty texts have no words and no hits; an empty benchmark finds
    nothing; repeated documents are scanned each, and repeated items are one.
    Only the named columns are read. A benchmark too large for one automaton is
    scanned block by block, each block against all documents, with the same result.
    """
    sc = documents.sparkSession.sparkContext
    kind = documents.schema[id_col].dataType.simpleString()
    span = "struct<first:int,end:int,start:bigint,stop:bigint>"
    span_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("start", pa.int64()), ("stop", pa.int64())]))
    scanned = documents.select(id_col, F.col(text_col).cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                               F.lit(None).cast(f"array<{span}>").alias("spans"),
                               F.lit(None).cast("array<string>").alias("items"))
    blocks = [sc.broadcast(b) for b in _item_blocks(benchmark, item_col, item_text_col, block_chars)]
    for n, block in enumerate(blocks, 1):

        def scan(batches: Iterator[pa.RecordBatch], block=block, last=n == len(blocks)) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(block.value, window)
            for batch in batches:
                rows = []
                for text, spans, items in zip(*(batch.column(i) for i in (1, 3, 4)), strict=True):
                    text = text.as_py()
                    count, runs, found = index.scan(text)
                    known = [tuple(s.values()) for s in spans.as_py() or ()]
                    new = [(*run, *place) for run, place in zip(runs, word_spans(text, runs), strict=True)]
                    rows.append((count, merge_spans(known + new), sorted(found.union(items.as_py() or ()))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.nulls(len(batch), pa.string()) if last else batch.column(1),
                     pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([[dict(zip(("first", "end", "start", "stop"), s)) for s in r[1]] for r in rows], span_type),
                     pa.array([r[2] for r in rows], pa.list_(pa.string()))],
                    names=batch.schema.names)

        scanned = scanned.mapInArrow(scan, f"`{id_col}` {kind}, text string, n_words bigint, spans array<{span}>, "
                                           "items array<string>")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["first"])
    return scanned.select(id_col, "n_words", n_hit.alias("n_hit"), "spans", "items")
