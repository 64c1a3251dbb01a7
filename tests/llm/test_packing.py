"""Packing and token totals as round trips on small rows made up for the tests."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm.mixture_packing import pack_mixture, round_robin, sequence_lengths
from rivulet.llm.tokens import RankTokenizer
from rivulet.llm.token_totals import TokenTotals, count_tokens, signed_totals

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = [(1, "Some words, and more.", "a"), (2, None, "b"), (3, "", None), (4, "xyzzy " * 900, "a"), (5, "é\n\n  two  spaces <|endoftext|> ", "b"),
         (5, "the same id", "b"), *((10 + n, f"text number {n} " * n, "ab"[n % 2]) for n in range(40))]


def test_every_token_lies_in_one_piece(spark):
    documents = spark.createDataFrame([(*t, "clash") for t in TEXTS], "doc_id BIGINT, text STRING, source STRING, ids STRING")
    pieces = pack_mixture(documents, RANKS, window=64, min_turn=16, part_tokens=2000, special={"<|endoftext|>": 50256}).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = defaultdict(list)
    for doc_id, text, _ in TEXTS:
        want[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    got = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_tokens"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        if p["start"] == 0:
            got[p["doc_id"]].append([])
        assert len(got[p["doc_id"]][-1]) == p["start"]
        got[p["doc_id"]][-1] += ids
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for own in sequences.values():
        filled = 0
        for offset, length in sorted(own):
            assert offset == filled
            filled += length
        assert filled <= 64 and filled & (filled - 1) == 0
    assert pack_mixture(documents.limit(0), RANKS).count() == 0


def test_windows_hold_the_target_proportions():
    queued = {"large": 60_000, "middle": 30_000, "small": 10_000}
    served = dict.fromkeys(queued, 0)
    for n, turns in enumerate(round_robin(queued, 1000, 100), 1):
        assert sum(t for _, t in turns) == 1000
        for source, tokens in turns:
            served[source] += tokens
        assert all(abs(served[s] - n * 1000 * queued[s] / 100_000) <= 200 for s in queued)
    assert served == queued
    assert list(sequence_lengths(1024 * 2 + 37, 1024)) == [1024, 1024, 32, 4, 1]


def test_totals_follow_signed_changes(spark, tmp_path):
    documents = spark.createDataFrame([(1, "one two", "a", "en"), (2, "three", "a", "en"), (3, None, None, "de"), (4, "four five six", "b", None)],
                                      "doc_id BIGINT, text STRING, source STRING, lang STRING")
    counts = count_tokens(documents, RANKS).cache()
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    read = lambda: {(r["source"], r["lang"]): (r["n_documents"], r["n_tokens"]) for r in totals.totals().collect()}
    assert read() == {}
    assert totals.apply("load", signed_totals(now=counts))
    assert read() == {("a", "en"): (2, 3), (None, "de"): (1, 0), ("b", None): (1, 3)}
    revised = count_tokens(spark.createDataFrame([(2, "three and four", "b", None)], documents.select("doc_id", "text", "source", "lang").schema), RANKS)
    assert totals.apply("revise", signed_totals(now=revised, before=counts.where("doc_id = 2")))
    for first in (True, False):  # the same batch is delivered twice
        assert totals.apply("delete", signed_totals(before=counts.where("doc_id = 1"))) == first
    assert read() == {(None, "de"): (1, 0), ("b", None): (2, 6)}
    with pytest.raises(ValueError):
        signed_totals()


def test_long_white_space_has_the_ids_of_the_named_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ours = RankTokenizer(RANKS)
    for text in (f"a{' ' * 2_000_000}b", f"end {chr(10) * 300_000}", f"{' ' * 150_000}{chr(10)}x {chr(9) * 120_000} y"):
        assert np.frombuffer(ours.encode(text), ours.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
