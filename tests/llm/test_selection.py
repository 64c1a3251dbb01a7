"""Importance resampling and the filter audit against plain computations, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

from pyspark.sql import functions as F

from rivulet.llm.filter_audit import audit_filters, mask_counts, text_failures
from rivulet.llm.importance_sampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_drawn_documents_equal_a_plain_computation(spark):
    rng = random.Random(1)
    words = ["Aa", "b", "c1", "é", "ß", "dd", "x_y", "Z"]
    texts = [rng.choice([" ", ",  ", "\n"]).join(rng.choices(words[:rng.randint(2, 8)], k=rng.randrange(0, 40))) for _ in range(200)]
    rows = list(enumerate(texts)) + [(200, None), (201, ""), (202, "..."), (7, texts[7]), (203, "b " * 100_000)]
    target = [(0, "b b dd c1"), (1, None), (2, "dd é b")]
    documents = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id BIGINT, text STRING, score DOUBLE")
    for longest in (1, 2):
        corpus, wanted = Counter(), Counter()
        for count, own in ((corpus, rows), (wanted, target)):
            for _, text in own:
                count.update(crc32(g.encode()) % 50 for g in ngrams(text, longest)[1])
        s, t = sum(corpus.values()), sum(wanted.values())
        expected = []
        for doc_id, text in rows:
            n_words, found = ngrams(text, longest)
            gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in (crc32(g.encode()) % 50 for g in found)]
            weight = sum(gains) // len(gains) if gains else 0
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            expected.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], e[0]))
        for rank, e in enumerate(able[:len(able) * 25 // 100], 1):
            e[5] = rank
        got = resample(documents, spark.createDataFrame(target, "item_id INT, text STRING"), percent=25, longest=longest, buckets=50).collect()
        assert sorted(map(str, map(list, got))) == sorted(map(str, expected))


def test_nothing_to_draw(spark):
    documents = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id BIGINT, text STRING")
    assert [r["rank"] for r in resample(documents, documents.limit(0)).collect()] == [None, None]
    assert resample(documents.limit(0), documents).count() == 0


def plain_audit(rows, labels):
    """Apply the filters to every document in every order."""
    counts = defaultdict(lambda: [0] * 6)
    smallest = {}
    for doc_id, text, _ in rows:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, bad in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), smallest[text] < doc_id)) if bad}
        quality, toxic = labels.get(doc_id, (None, None))
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                before = fails & set(order[:step - 1])
                own = counts[source or "", order, step]
                removed = f in fails and not before
                for n, hit in enumerate((not before and f not in fails, removed, f in fails and before, fails == {f},
                                         removed and quality == 1, removed and toxic == 1)):
                    own[n] += bool(hit)
    total = Counter()
    for (part, order, step), own in counts.items():
        total[part, order[step - 1]] += own[1]
    return sorted((*key, *own, total[key[0], key[1][key[2] - 1]]) for key, own in counts.items())


def test_audit_equals_every_order_applied(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["word", "Other", "é", f"w{rng.randrange(900)}", f"v{rng.randrange(900)}"]) for _ in range(rng.randrange(30, 90)))
             + rng.choice(["", "", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2]) for _ in range(60)]
    rows = [(n, rng.choice(texts), rng.choice(["a", "b", None, ""])) for n in range(150)] + [(150, None, "c"), (151, "", "c"), (152, " \n", "d")]
    labels = {n: (rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 150, 2)}
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id BIGINT, text STRING, source STRING, mask INT")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id BIGINT, quality INT, toxic INT")

    def audit(documents):
        measured, failures = text_failures(documents)
        return audit_filters(mask_counts(measured, known, failures, F.coalesce("source", F.lit(""))), "ABCDE")

    assert sorted(map(tuple, audit(documents).collect())) == plain_audit(rows, labels)
    assert audit(documents.limit(0)).count() == 0
    # Of repeated rows one counts as the first.
    repeated = spark.createDataFrame([(None, "same", "a", 1)] * 3, documents.schema)
    assert {r["removed"] for r in audit(repeated).where("filter_order = 'EABCD' AND step = 1").collect()} == {2}
