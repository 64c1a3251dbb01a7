"""Duplicate search and removal against brute force on small rows made up for the tests."""

import random

import numpy as np

from rivulet.llm import embedding_dedup, simhash_dedup, unit_dedup
from rivulet.llm.components import components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, n) for n in range(101, 160)] + [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(500, 500)]
    rows = spark.createDataFrame(links + links[:9] + [(None, 3)], "a BIGINT, b BIGINT")
    want = smallest_reachable({n for pair in links for n in pair}, links)
    got = {r[0]: r[1] for r in components(rows).collect()}
    assert got == {n: c for n, c in want.items() if n != 500 and any(n in p and p[0] != p[1] for p in links)}
    assert components(rows.limit(0)).count() == 0


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 12, np.uint64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for c in np.repeat(centres, 25)]
    found = simhash_dedup.close_links(spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "simhash BIGINT"), 4, prefix_rows=20)
    pairs = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 4]
    linked = [tuple(int(np.int64(x).view(np.uint64)) for x in r) for r in found.collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in linked)
    assert smallest_reachable(set(prints), linked) == smallest_reachable(set(prints), pairs)


def test_crowded_fingerprints_are_divided_into_small_groups(spark):
    rng = np.random.default_rng(3)
    # All have the same first 20 bits.
    prints = sorted({0xABCDE << 44 | sum(1 << int(b) for b in rng.choice(44, rng.integers(0, 7), replace=False)) for _ in range(300)})
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "simhash BIGINT")
    found = simhash_dedup.close_links(rows, 4, prefix_rows=5)
    linked = [tuple(int(np.int64(x).view(np.uint64)) for x in r) for r in found.collect()]
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert smallest_reachable(prints, linked) == smallest_reachable(prints, pairs)
    assert found._jdf.queryExecution().analyzed().toString().count("FlatMapGroupsInArrow") > 1


def test_simhash_of_odd_documents(spark):
    rows = [(5, "One two  three four five"), (4, "one TWO three\nfour five"), (9, None), (8, " \n"), (7, ""), (7, ""), (6, "one"),
            (3, "word " * 100_000)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id BIGINT, text STRING, simhash INT")
    got = simhash_dedup.simhash_groups(documents).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(3, 3), (4, 4), (5, 4), (6, 6), (7, 7), (7, 7), (8, 7), (9, 7)]
    assert {r["simhash"] for r in got if r["doc_id"] > 6} == {0}
    assert simhash_dedup.simhash_groups(documents.limit(0)).count() == 0


PASSAGE = "A passage that was pasted into many texts. It has a second sentence of some length. Short one."


def test_repeated_lines_and_sentences_go_and_their_places_stay(spark):
    rows = [(2, "Same line HERE\nown words of two\nsame, line here"), (1, "x\nsame line here!\r\n\nx"), (3, None), (4, "Same line here"),
            (None, "own words of two"), (5, ""), (2, "Same line HERE\nown words of two\nsame, line here"),
            (6, "Own start. " + PASSAGE), (7, "Other words. " + PASSAGE + " And an end."), (8, "Last. " + PASSAGE + "\nx")]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id BIGINT, text STRING, removed STRING")
    got = unit_dedup.without_repeated_units(documents).collect()
    kept = {r["document"]["doc_id"]: r["kept_text"] for r in got}
    assert len(got) == len(rows)
    assert kept == {2: "", 1: "x\nsame line here!\r", 3: None, 4: "", None: "own words of two", 5: "", 6: "Own start. " + PASSAGE,
                    7: "Other words. Short one. And an end.", 8: "Last. Short one."}
    for r in got:
        text, left, at = r["document"]["text"], "", 0
        assert r["document"]["removed"] == "clash"
        for span in r["removed"]:
            left, at = left + text[at:span["start"]], span["stop"]
        assert (left + (text or "")[at:]).split() == (r["kept_text"] or "").split()
    assert unit_dedup.without_repeated_units(documents.limit(0)).count() == 0


def test_short_lines_and_scripts_without_spaces(spark):
    rows = [(1, "Menu\n今日は天気がとても良いです\nHome page"), (2, "menu\n今日は天気がとても良いです\nHome page\nown"),
            (3, "猫が庭で眠っています。彼は毎朝公園を走ります。"), (4, "別の文がここにあります。彼は毎朝公園を走ります。")]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = {r["document"]["doc_id"]: r["kept_text"] for r in unit_dedup.without_repeated_units(documents).collect()}
    assert kept == {1: rows[0][1], 2: "own", 3: rows[2][1], 4: "別の文がここにあります。"}


def test_paragraphs(spark):
    documents = spark.createDataFrame([(1, "a b c\nd\n\ne f g"), (2, "A B C\nD\n\nother words now")], "doc_id BIGINT, text STRING")
    got = {r["document"]["doc_id"]: r["kept_text"] for r in unit_dedup.without_repeated_units(documents, "\n\n").collect()}
    assert got == {1: "a b c\nd\n\ne f g", 2: "other words now"}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((6, 24))
    rows = [(n, (c + rng.standard_normal(24) * rng.choice([0, 0.04, 0.12])).astype(float).tolist(), n % 2) for n, c in enumerate(np.repeat(centres, 20, 0))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] + [1.0] * 23, 1), (903, rows[0][1], None), (904, [1.0, None], 0), (905, [], 0), (906, [1e30] * 24, 0)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, node STRING")
    got = {r["vec_id"]: r for r in embedding_dedup.near_vectors(vectors).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a in range(120) for b in range(a) if (a - b) % 2 == 0 and unit[a] @ unit[b] >= 0.98]
    roots = smallest_reachable(range(120), links)
    found = sum(got[n]["n_links"] for n in range(120))
    assert 0.97 * 2 * len(links) <= found <= 2 * len(links)
    assert np.mean([got[n]["component_id"] == roots[n] for n in range(120)]) > 0.97
    assert all((got[n[0]]["n_links"], got[n[0]]["component_id"], got[n[0]]["kept"]) == (0, n[0], True) for n in odd)
    assert embedding_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_nearest_lattice_points():
    points = np.random.default_rng(8).standard_normal((50, 8)) * 2
    found = embedding_dedup.nearest_lattice_point(points)
    around = np.concatenate([np.zeros((1, 8), int), embedding_dedup._minimal_vectors()])
    assert ((found % 2).sum(1) % 8 == 0).all() and (found.sum(1) % 4 == 0).all()
    distances = ((points[:, None] - (found[:, None] + around) / 2) ** 2).sum(2)
    assert (distances.argmin(1) == 0).all()
