"""Log-likelihood of whole documents under a gated recurrent language model.

All words of the documents to learn from are counted. The most frequent ones get a
rank, and every document becomes a list of ranks; the others are looked up in the
table of counts by a join. The network of ``gated_network`` is trained on every
document to learn from, once: tasks train copies on their own documents and the
copies are averaged, in rounds of growing size. Then every document is scored.

What the driver and the tasks hold depends on ``listed`` and the network's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.gated_network import Classes, Network, frequency_classes
from rivulet.llm.staging import temporary_tables, written

_HASH = xxhash.xxh64_intdigest
_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
#: No word is empty, so this stands for the end of a text.
_END = _HASH(b"")
#: Shares of the documents, in sixteenths, that the training rounds take.
_ROUNDS = (1, 3, 4, 8)
_PIECES = 32


def text_words(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words, and of the end."""
    words = (text or "").encode().translate(_LOWER).split()
    return np.append(np.fromiter(map(_HASH, words), np.uint64, len(words)), np.uint64(_END))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; words are hashes."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                words, n = np.unique(np.concatenate([text_words(t.as_py()) for t in batch.column(0).slice(first, 2000)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def ranked_words(documents: DataFrame, words: np.ndarray) -> DataFrame:
    """(row, id, learned, n_tokens, ranks, unlisted): two bytes a word, and the hashes of words without a rank."""
    order = np.argsort(words)
    known = words[order]

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                ranks, others, sizes = [], [], []
                for text in part.column(3):
                    own = text_words(text.as_py())
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    listed = known[at] == own
                    ranks.append(np.where(listed, order[at], len(known)).astype(np.uint16).tobytes())
                    others.append(own[~listed].view(np.int64))
                    sizes.append(len(own))
                ends = np.cumsum([0, *map(len, others)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(sizes, pa.int64()), pa.array(ranks, pa.binary()),
                     pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate(others))).cast(pa.list_(pa.int64()))],
                    names=["row", "id", "learned", "n_tokens", "ranks", "unlisted"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(ranked, f"row bigint, id {kind}, learned boolean, n_tokens bigint, ranks binary, unlisted array<bigint>")


def _averaged(pieces: DataFrame) -> DataFrame:
    """The weighted mean of each piece of the networks' states, first in groups of tasks and then of all."""
    def mean(rows: pa.Table) -> pa.Table:
        total, tokens = 0.0, 0
        for part, n in zip(rows.column("state"), rows.column("tokens").to_pylist()):
            total, tokens = total + n * np.frombuffer(part.as_py(), np.float32).astype(np.float64), tokens + n
        return pa.table({"piece": rows.column("piece")[:1], "task": pa.array([0], pa.int32()), "tokens": pa.array([tokens], pa.int64()),
                         "state": pa.array([(total / tokens).astype(np.float32).tobytes()], pa.binary())})

    groups = pieces.groupBy("piece", F.col("task") % 64).applyInArrow(lambda rows: mean(rows), pieces.schema)
    return groups.groupBy("piece").applyInArrow(lambda rows: mean(rows), pieces.schema)


def trained_network(ranked: DataFrame, classes: Classes, hidden: int) -> np.ndarray:
    """The state of a network that has seen every document to learn from once."""
    state, done = Network(classes, hidden).state, 0
    for share in _ROUNDS:
        shared = ranked.sparkSession.sparkContext.broadcast(state)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, tokens = Network(classes, hidden, shared.value), 0
            for batch in batches:
                documents = [np.frombuffer(r.as_py(), np.uint16) for r in batch.column(1)]
                network.train(documents)
                tokens += sum(map(len, documents))
                task = batch.column(0)[0].as_py()
            if tokens:
                parts = np.array_split(network.state, _PIECES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(_PIECES), pa.int32()), pa.array([task] * _PIECES, pa.int32()), pa.array([tokens] * _PIECES, pa.int64()),
                     pa.array([p.tobytes() for p in parts], pa.binary())], names=["piece", "task", "tokens", "state"])

        turn = F.pmod(F.xxhash64("row"), F.lit(16))
        texts = ranked.where(F.col("learned") & (turn >= done) & (turn < done + share)).select(F.spark_partition_id(), "ranks")
        pieces = _averaged(texts.mapInArrow(learn, "piece int, task int, tokens bigint, state binary")).orderBy("piece").collect()
        if pieces:
            state = np.concatenate([np.frombuffer(p["state"], np.float32) for p in pieces])
        shared.unpersist()
        done += share
    return state


def likelihoods(documents: DataFrame, learn: Column, *, listed: int = 60_000, learned_words: int = 2048, hidden: int = 24,
                id_col: str = "doc_id") -> DataFrame:
    """Every document's id, ``learned``, n_tokens, n_known, train_tokens, base_score and score.

    The scores are log10 probabilities of the words and the end of the text:
    ``base_score`` from smoothed counts alone, ``score`` from the network. Where
    ``learn`` is true the document is learned from; null counts as false. Null and
    blank texts consist of their end. A word never seen has the probability that
    all unknown words share. If there is nothing to learn from, that is everything.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                            F.coalesce(learn, F.lit(False)).alias("learned"), F.col("text").cast("string").alias("text"))
    with temporary_tables(documents.sparkSession) as lasting:
        counts = written(count_words(rows.where("learned").select("text")), "counts")
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        end = F.col("word") == int(np.uint64(_END).view(np.int64))
        top = counts.orderBy(end.desc(), F.desc("n"), "word").limit(min(listed, (1 << 16) - 1)).collect() or [(int(np.uint64(_END).view(np.int64)), 0)]
        words, n = np.array([r[0] for r in top]).view(np.uint64), np.array([r[1] for r in top])
        # One more for the unknown words, and without any text one for the end, which is unknown too.
        everything = tokens + max(distinct, 1) + 1
        unlisted = int(everything - n.sum() - len(n))
        classes = frequency_classes(n, unlisted, learned_words)
        ranked = written(ranked_words(rows, words), "ranked")

        others = ranked.select("row", F.explode("unlisted").alias("of")).join(counts, F.col("of") == F.col("word"), "left")
        others = written(others.groupBy(F.col("row").alias("in")).agg(
            F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"), F.count(F.lit(1)).alias("n_others")), "others")
        state = documents.sparkSession.sparkContext.broadcast(trained_network(ranked, classes, hidden))
        logs = np.append(np.log10((n + 1) / everything), 0)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network = Network(classes, hidden, state.value)
            for batch in batches:
                ranks = [np.frombuffer(r.as_py(), np.uint16) for r in batch.column(4)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array([float(logs[r].sum()) for r in ranks]), pa.array(network.scores(ranks) / np.log(10))],
                    names=["row", "id", "learned", "n_tokens", "base", "net"])

        kind = ranked.schema["id"].dataType.simpleString()
        own = ranked.select("row", "id", "learned", "n_tokens", "ranks")
        scores = own.mapInArrow(scored, f"row bigint, id {kind}, learned boolean, n_tokens bigint, base double, net double")
        joined = written(scores, "scores").join(others, F.col("row") == F.col("in"), "left")
        n_others, log_sum = F.coalesce("n_others", F.lit(0)), F.coalesce("logs", F.lit(0.0))
        known = F.col("n_tokens") - n_others + F.coalesce("found", F.lit(0)) if tokens else F.lit(0).cast("bigint")
        return lasting(joined.select(
            F.col("id").alias(id_col), "learned", "n_tokens", known.alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
            (F.col("base") + log_sum - n_others * float(np.log10(everything))).alias("base_score"),
            (F.col("net") + log_sum - n_others * float(np.log10(unlisted))).alias("score")), "likelihoods")
