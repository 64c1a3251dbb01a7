"""Remove repeated lines, paragraphs and sentences from a corpus by hashing them.

Every line or paragraph is a unit, and so is each sentence of one that has
several: a passage that was pasted into a line is found by its sentences. The
normalised words of a unit give a 128-bit digest. Digests are grouped over all
documents; the occurrence in the first-ranked document stays, at its first place
there, and all others go. Their places in the original texts are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import written
from rivulet.llm.units import keyed, normal_words

_SENTENCE_END = re.compile(r"(?<=[.!?]) +(?=\S)|(?:(?<=[。！？｡])|(?<=[。！？｡][」』”’）])) *(?=[^\s。！？｡」』”’）])")
#: Letters of scripts that put no space between words: Thai to Tibetan, Burmese, Khmer, kana and ideographs.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _size(text: str, words: list[bytes]) -> int:
    """The number of words, or of letters where a script does not separate words."""
    return len(words) if text.isascii() else max(len(words), len(_UNSPACED.findall(text)))


def unit_places(text: str, separator: str, min_words: int, min_sentence_words: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Start, end (past the separator or space that follows) and words of every unit."""
    start = 0
    for line in text.split(separator):
        stop = min(start + len(line) + len(separator), len(text))
        if len(words := normal_words(line)) >= min_words:
            yield start, stop, words
        if _size(line, words) > min_sentence_words:
            ends = [m.end() for m in _SENTENCE_END.finditer(line)]
            for a, b in zip([0, *ends], [*ends, len(line)]) if ends else ():
                if (words := normal_words(line[a:b])) and _size(line[a:b], words) >= min_sentence_words:
                    yield start + a, start + b, words
        start = stop


def cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the spans, and the spans without overlap."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    kept, at = [], 0
    for start, stop in merged:
        # What is left of a line keeps no space at its end, the text no separator.
        loose = " \n" if stop == len(text) else " " if text[stop] == "\n" else ""
        kept.append(text[at:start].rstrip(loose) if loose else text[at:start])
        at = stop
    return "".join(kept) + text[at:], merged


def hashed_units(documents: DataFrame, separator: str, min_words: int, min_sentence_words: int, id_col: str) -> DataFrame:
    """(id, row_key, start, stop, digest) for every unit that is long enough."""
    kind = documents.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                rows = [(n, start, stop, xxhash.xxh3_128_digest(b" ".join(words)))
                        for n, text in enumerate(batch.column(1))
                        for start, stop, words in unit_places(text.as_py() or "", separator, min_words, min_sentence_words)]
                columns = list(zip(*rows)) or [()] * 4
                owner = pa.array(columns[0], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(2).take(owner), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                    names=["id", "row_key", "start", "stop", "digest"])

    return keyed(documents, id_col).mapInArrow(hashed, f"id {kind}, row_key bigint, start bigint, stop bigint, digest binary")


def without_repeated_units(documents: DataFrame, separator: str = "\n", min_words: int = 1, min_sentence_words: int = 5,
                           id_col: str = "doc_id") -> DataFrame:
    """Every document with ``kept_text`` and ``removed`` (start and stop in the original text).

    Documents rank by id, those without one first. Every line with a word is
    compared, unless ``min_words`` asks for more. Within a line, sentences of
    fewer than ``min_sentence_words`` words stay, as short phrases repeat without
    repeating content; in scripts without spaces, letters count as words. A
    null text stays null; a text whose units all go becomes empty; in rows with
    the same id, equal units at the same place all stay or all go. All columns of
    ``documents`` come as one struct, ``document``, so that no names can clash.
    """
    found = written(hashed_units(documents, separator, min_words, min_sentence_words, id_col), "units")
    place = F.struct("id", "start")
    repeated = written(found.groupBy(F.col("digest").alias("same")).agg(F.min(place).alias("first"), F.count("*").alias("n"))
                       .where("n > 1").select("same", "first"), "repeated")
    later = found.join(repeated, F.col("digest") == F.col("same")).where(~place.eqNullSafe(F.col("first")))
    # A list holds units of one document, so it is no longer than the document.
    lists = written(later.groupBy(F.col("row_key").alias("of")).agg(F.collect_set(F.struct("start", "stop")).alias("gone"))
                    .select("of", F.flatten(F.transform("gone", lambda s: F.array(s["start"], s["stop"]))).alias("gone")), "removed")

    @F.pandas_udf("kept string, removed array<struct<start:bigint,stop:bigint>>")
    def cut_all(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = [(text, []) if spans is None else cut(text, list(zip(spans[::2].tolist(), spans[1::2].tolist())))
                for text, spans in zip(texts, gone)]
        return pd.DataFrame({"kept": [text for text, _ in rows],
                             "removed": [[{"start": a, "stop": b} for a, b in spans] for _, spans in rows]})

    text = F.col("document.text").cast("string")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(id_col, F.col("text").cast("string")).alias("row_key"))
    # A hash join: sorting would move every text once more.
    joined = rows.join(lists.hint("shuffle_hash"), F.col("row_key") == F.col("of"), "left")
    return joined.select("document", cut_all(text, "gone").alias("cut")).select(
        "document", F.col("cut.kept").alias("kept_text"), "cut.removed")
