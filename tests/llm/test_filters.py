"""URL lists, benchmark passages, quality votes and language identification on small rows made up for the tests."""

import random
import re

import pytest

from rivulet.llm import decontamination, language_id, quality_voting, url_filter
from rivulet.llm.url_filter import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "a.example.org", "/en/12"), Rule("block", "com", ""), Rule("allow", "com", "")]
URLS = ["https://x.example.org/en/123?q", "http://example.org/en/2", "http://EXAMPLE.org/es/", "http://a.example.org/en/12/3#x",
        "http://myexample.org/en/1", "http://b.com", "http://b.com?x=/en/", "no scheme", "", None, "://", "http://org", "http://ÄB.net/é"]


def plain_verdict(url):
    """Compare every rule with the URL and take the most specific one."""
    rest = (url or "").partition("://")[2]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host), len(r.path), r.verdict == "block"), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_urls_match_a_rule_by_rule_search(spark):
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(URLS + URLS[:1])], "page_id INT, url STRING, verdict STRING")
    got = url_filter.judge_urls(pages, RULES)
    assert sorted(map(tuple, got.collect())) == [(n, *plain_verdict(u)) for n, u in enumerate(URLS + URLS[:1])]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    with pytest.raises(ValueError):
        url_filter.judge_urls(pages, [Rule("maybe", "x", "/")])


def plain_hits(text, items, window):
    """Hit words and found items by comparing every window of every item everywhere."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [10**6, 40])
def test_passages_match_a_search_at_every_place(spark, block_chars):
    rng = random.Random(3)
    words = ["Aa", "b", "c1", "é", "ß ß", "dd"]
    texts = [" ,".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(60)] + [None, "", "...", "Aa\nB c1"] * 2
    items = [(n, "-".join(rng.choices(words, k=k))) for n, k in enumerate([2, 4, 5, 9, 12, 0])] + [(6, None), (1, "b b b b b")]
    documents = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id INT, text STRING, items STRING")
    benchmark = spark.createDataFrame(items, "item_id INT, text STRING")
    got = decontamination.find_passages(documents, benchmark, window=4, block_chars=block_chars).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in got] == [plain_hits(t, items, 4) for t in texts]
    for r, text in zip(got, texts):
        for s in r["spans"]:
            assert len(decontamination.words(text[s["start"]:s["stop"]])) == s["end"] - s["first"]
    assert decontamination.find_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_quality_of_unseen_texts(spark):
    rng = random.Random(5)
    good = lambda: " ".join("".join(rng.choices(["la", "ri", "to", "ne", "su"], k=3)) for _ in range(30))
    rows = [(n, good() if n % 2 else "BUY%%% NOW!!! " * rng.randrange(3, 20)) for n in range(120)]
    documents = spark.createDataFrame(rows + [(998, None), (999, "")], "doc_id INT, text STRING")
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)] + [(998, None), (None, 1)], "doc_id INT, quality INT")

    def scores(model):
        return {r[0]: r[1] for r in documents.select("doc_id", quality_voting.quality_score(spark, model)("text")).collect()}

    got = scores(quality_voting.fit_neighbours(documents, labels, per_label=30))
    assert all((got[n] >= 0.5) == n % 2 for n in range(80, 120)) and all(0 <= s <= 1 for s in got.values())
    assert set(scores(quality_voting.fit_neighbours(documents, labels.limit(0))).values()) == {0.5}


def plain_code_length(text, learned):
    """Bits of a text, byte by byte, from counts of what followed every context."""
    counts = {}
    for known in learned:
        data = b"\0\0\0" + known.encode()
        for i in range(3, len(data)):
            for k in range(4):
                follow = counts.setdefault(data[i - k:i], {})
                follow[data[i]] = follow.get(data[i], 0) + 1
    import math
    data, bits = b"\0\0\0" + text.encode(), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            follow = counts.get(data[i - k:i])
            if follow is None:
                continue
            total = sum(follow.values()) + len(follow)
            if data[i] in follow:
                bits -= math.log2(follow[data[i]] / total)
                break
            bits -= math.log2(len(follow) / total)
        else:
            bits += 8
    return bits


def test_languages_by_exact_code_length(spark):
    learned = {"xx": ["abab abba é", "baab ab"], "yy": ["cdcd dccd", "c d c"]}
    rows = [(n, t, lang) for n, (lang, t) in enumerate((lang, t) for lang, ts in learned.items() for t in ts)]
    rows += [(10, "abba baba", None), (11, "ccdd cd", None), (12, None, "xx"), (13, "123 !", "yy"), (14, "", "xx"), (15, "ab" * 200_000, None)]
    documents = spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING")
    model = language_id.fit_languages(documents.where("doc_id < 10"))
    lengths = language_id.CodeLengths(model)
    for text in ("abba cd é", "zz", "c", "aab" * 9):
        assert lengths.score(text) == pytest.approx([plain_code_length(text, ts) for ts in learned.values()], rel=1e-5)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(documents, model).collect()}
    assert [got[n] for n in range(10, 16)] == ["xx", "yy", "und", "und", "und", "xx"]
    nothing = language_id.fit_languages(documents.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_languages(documents, nothing).collect()} == {"und"}
