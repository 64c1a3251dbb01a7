"""The recurrent language model against a plain computation, on rows made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.gated_network import Network, frequency_classes
from rivulet.llm.recurrent_lm import likelihoods


def network(hidden=5):
    rng = np.random.default_rng(1)
    found = Network(frequency_classes(rng.integers(1, 50, 200), 30, 70), hidden)
    for weights in (found.to_class, found.to_word, found.class_bias):
        weights += rng.normal(0, 0.5, weights.shape)
    return found


def plain_score(net, ranks):
    """One word after the other, with a sum over all classes and all words of a class."""
    n, h, before, total = net.hidden, np.zeros(net.hidden), 0, 0.0
    logistic = lambda x: 1 / (1 + np.exp(-x))
    for rank in ranks:
        given, turned = net.inputs[net._input_of[before]] + net.bias, h @ net.turn
        reset, keep = logistic(given[:n] + turned[:n]), logistic(given[n:2 * n] + turned[n:2 * n])
        h = (1 - keep) * np.tanh(given[2 * n:] + reset * turned[2 * n:]) + keep * h
        owner = net.classes.of_rank[rank]
        shares = np.exp(h @ net.to_class + net.class_bias)
        total += math.log(shares[owner] / shares.sum())
        if owner < net.classes.n_learned:
            shares = np.exp(h @ net.to_word[owner] + net.word_bias[owner])
            total += math.log(shares[rank % 64] / shares.sum())
        elif rank < 200:
            total += math.log(net.classes.counts[rank] / net.classes.mass[owner])
        before = rank
    return total


def test_documents_are_scored_whole_and_apart():
    net, rng = network(), np.random.default_rng(2)
    documents = [np.append(rng.integers(1, 201, size), 0) for size in (0, 1, 31, 32, 33, 200, 5, 90, 64, 3)]
    assert net.scores(documents) == pytest.approx([plain_score(net, d) for d in documents], rel=1e-4)
    assert len(net.scores([])) == 0


def test_next_words_have_probability_one_together():
    net = network()
    start = [7, 150, 200, 3]
    scores = net.scores([np.array(start)] + [np.array([*start, word]) for word in range(201)])
    assert np.exp(scores[1:] - scores[0]).sum() == pytest.approx(1, abs=1e-4)


def test_training_follows_the_gradient():
    net, rng = network(), np.random.default_rng(3)
    documents = [np.append(np.tile(rng.permutation(np.arange(1, 9)), 5), 0)] * 40
    before = net.scores(documents).sum()
    for _ in range(30):
        net.train(documents)
    assert net.scores(documents).sum() > 0.3 * before


def test_likelihoods_of_odd_documents(spark):
    rng = random.Random(4)
    phrase = lambda: " ".join(rng.choice(["the cat sat on A mat", "one two three four", "red green blue"]) for _ in range(30))
    rows = [(n, phrase()) for n in range(300)] + [(300, None), (301, ""), (302, " \t\n"), (303, "unseen words here"), (303, "unseen words here"),
                                                 (None, "the cat"), (304, "the " * 50_000)]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id BIGINT, text STRING, word STRING")
    got = likelihoods(documents, F.col("doc_id") % 7 != 2, listed=8).collect()
    counts = Counter()
    for doc_id, text in rows:
        if doc_id is not None and doc_id % 7 != 2:
            counts.update([*(text or "").lower().split(), ""])
    total = sum(counts.values())
    by_id = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        words = [*(by_id[r["doc_id"]] or "").lower().split(), ""]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r["learned"] == (r["doc_id"] is not None and r["doc_id"] % 7 != 2) and r["score"] < 0
    unseen = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 300 and not r["learned"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert [r["n_known"] for r in likelihoods(documents.limit(3), F.lit(False)).collect()] == [0, 0, 0]
    assert likelihoods(documents.limit(0), F.lit(True)).count() == 0
