"""Language identification by prediction by partial matching.

For every language, a tree of byte contexts counts which byte followed the last
one, two and three bytes. A text's code length under a language is exact: each
byte is predicted from the longest context the tree holds; where the byte is
new to it, an escape (method C: as likely as the number of distinct bytes seen
there) leads to the next shorter context, and at the end all bytes are equally
likely. The statistics do not change while texts are scored, so the cost of
every byte after every context is computed once and looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
UNKNOWN = "und"
_CHUNK = 1 << 18


def _codes(data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it as one number; a text begins after three zero bytes."""
    padded = np.concatenate([np.zeros(ORDER, np.uint32), data.astype(np.uint32)])
    return padded[:-3] << np.uint32(24) | padded[1:-2] << np.uint32(16) | padded[2:-1] << np.uint32(8) | padded[3:]


def count_contexts(documents: DataFrame, max_bytes: int) -> DataFrame:
    """(lang, code, n): how often a byte followed a context, for each language.

    About ``max_bytes`` of text a language are counted, from documents chosen by
    a hash of their text; the one with the smallest hash always counts, so that
    every language is learned. Rows without language or text teach nothing.
    """
    texts = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where(
        "lang IS NOT NULL AND text <> ''")
    size = F.octet_length("text")
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    totals = texts.groupBy("lang").agg(F.sum(size).alias("bytes"), F.min(place).alias("lowest"))
    # Languages are few; each contributes texts whose hash lies below its share.
    shares = F.broadcast(totals.select(F.col("lang").alias("of"), "lowest", F.least(F.lit(1.0), max_bytes / F.col("bytes")).alias("share")))
    chosen = texts.join(shares, F.col("lang") == F.col("of")).where(
        (place < F.col("share") * 1_000_000) | (place == F.col("lowest"))).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in set(batch.column(0).to_pylist()):
                own = [t.as_py().encode() for name, t in zip(*batch.columns) if name.as_py() == lang]
                codes = np.concatenate([_codes(np.frombuffer(text, np.uint8)) for text in own])
                codes, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n)],
                                                 names=["lang", "code", "n"])

    return chosen.mapInArrow(counted, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class CodeLengths:
    """Bits for every byte after every known context, for all languages at once."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages = sorted(counts)
        every = np.unique(np.concatenate([codes for codes, _ in counts.values()]))
        # Row 0 of each table stands for contexts that no language has.
        pairs, triples = np.unique(every >> 8 & 0xFFFF), np.unique(every >> 8)
        self.pair_of = np.zeros(1 << 16, np.int32)
        self.pair_of[pairs] = np.arange(1, len(pairs) + 1)
        self.triple_of = np.zeros((len(pairs) + 1) * 256, np.int32)
        self.triple_of[self.pair_of[triples & 0xFFFF] * 256 + (triples >> 16)] = np.arange(1, len(triples) + 1)
        n_pairs, n = len(pairs) + 1, len(self.languages)
        # Known triples, then pairs, then single bytes; a lookup takes the longest that exists.
        self.first_pair, self.first_byte = len(triples) + 1, len(triples) + 1 + n_pairs
        self.bits = np.empty(((self.first_byte + 256) * 256, n), np.float32)
        for k, lang in enumerate(self.languages):
            codes, seen = counts[lang]
            low = np.full((1, 256), 8.0)
            flat = self._level(np.zeros(len(codes), np.int64), codes & 255, seen, 1, low)
            single = self._level(codes >> 8 & 255, codes & 255, seen, 256, np.repeat(flat, 256, 0))
            parents = np.concatenate([[0], pairs & 255])
            double = self._level(self.pair_of[codes >> 8 & 0xFFFF], codes & 255, seen, n_pairs, single[parents])
            double[0] = flat[0]
            at = self.pair_of[codes >> 8 & 0xFFFF] * 256 + (codes >> 24)
            parents = np.concatenate([[0], self.pair_of[triples & 0xFFFF]])
            triple = self._level(self.triple_of[at], codes & 255, seen, len(triples) + 1, double[parents])
            self.bits[:, k] = np.concatenate([triple, double, single]).ravel()

    @staticmethod
    def _level(context: np.ndarray, byte: np.ndarray, seen: np.ndarray, n: int, shorter: np.ndarray) -> np.ndarray:
        """Costs in contexts of one length, given the costs (n, 256) in the next shorter ones."""
        counts = np.bincount(context.astype(np.int64) * 256 + byte.astype(np.int64), seen, n * 256).reshape(n, 256)
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            known, escape = -np.log2(counts / (total + kinds)), -np.log2(kinds / (total + kinds))
        # A context that was never seen costs nothing to leave.
        return np.where(counts > 0, known, shorter + np.where(total > 0, escape, 0))

    def score(self, text: str) -> np.ndarray:
        """The code length of the whole text in bits under every language."""
        data, total = text.encode(), np.zeros(len(self.languages))
        for first in range(0, len(data), _CHUNK):
            before = data[max(0, first - ORDER):first].rjust(ORDER, b"\0")
            part = np.frombuffer(before + data[first:first + _CHUNK], np.uint8).astype(np.int64)
            pair = self.pair_of[part[1:-2] << 8 | part[2:-1]]
            triple = self.triple_of[pair * 256 + part[:-3]]
            row = np.where(triple > 0, triple, np.where(pair > 0, self.first_pair + pair, self.first_byte + part[2:-1]))
            total += self.bits.take(row * 256 + part[3:], axis=0).sum(0, dtype=np.float64)
        return total


def fit_languages(documents: DataFrame, max_bytes: int = 2_000_000, max_nodes: int = 20_000) -> dict[str, tuple]:
    """Context counts of each language.

    The driver receives the codes of at most about ``max_bytes`` of text a
    language and keeps the ``max_nodes`` most frequent ones. So the model's size
    depends on these two bounds and the number of languages alone.
    """
    model = {}
    for lang, own in count_contexts(documents, max_bytes).toPandas().groupby("lang"):
        own = own.sort_values(["n", "code"], ascending=[False, True]).head(max_nodes)
        model[lang] = own["code"].to_numpy("int64"), own["n"].to_numpy("float64")
    return model


def identify_languages(documents: DataFrame, model: dict, id_col: str = "doc_id") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of every row, from its whole text alone.

    The language with the shortest code wins, the first by name in a tie;
    ``score`` is its probability among the learned languages when all are
    equally likely beforehand. Texts that are null or have no letter, and all
    texts where nothing was learned, are ``und`` with score 0. Repeated rows are
    scored each; only the id and the text are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[id_col].dataType.simpleString()

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = CodeLengths(shared.value) if shared.value else None
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if lengths is None or not text or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                bits = lengths.score(text)
                best = int(bits.argmin())
                names.append(lengths.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[id_col, "lang_pred", "score"])

    return documents.select(id_col, F.col("text").cast("string")).mapInArrow(
        identified, f"`{id_col}` {kind}, lang_pred string, score double")
