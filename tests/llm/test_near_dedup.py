"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from viewtally.llm import components
from viewtally.llm.components import connected_components, with_more_links
from viewtally.llm.near_dedup import near_duplicate_groups


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one  TWO", "É", "é", "a b c d e", "a b c d e f"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 200, 3000]))]
        for _ in range(rng.choice([1, 2, 9])):
            words = list(words)
            for _ in range(rng.choice([0, 1, len(words) // 80])):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = [(3 * i + 1, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(table).collect()}
    assert got == brute_force(docs)


def test_heavily_edited_copies_of_copies(spark):
    rng = random.Random(8)
    copies = [[f"w{i}" for i in range(90)]]
    for _ in range(150):
        words = list(rng.choice(copies[-40:] + copies[:1] * 20))
        for _ in range(rng.choice([0, 1, 2, 4])):
            # Few places and words to put there, so that copies share edits.
            words[5 * rng.randrange(16)] = rng.choice("xyz")
        copies.append(words[:rng.choice([90, 90, 84])])
    docs = [(i, " ".join(words)) for i, words in enumerate(copies)]
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    expected = brute_force(sorted(docs))
    assert len({r[1] for r in expected.values()}) > 3
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_groups(table).collect()} == expected


def test_revisions_that_are_no_ones_middle(spark):
    docs = []
    # In each of these chains, one revision has the most company in all its bands, yet its neighbours choose others.
    for seed in (143, 174, 185, 310):
        rng = random.Random(seed)
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        for revision in range(31):
            for i in rng.sample(range(100), 3 if revision else 0):
                words[i] = f"w{rng.randrange(10**6)}"
            docs.append((len(docs), " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_groups(table).collect()} == brute_force(docs)


def test_odd_rows(spark):
    text = "a b c d e f g"
    table = spark.createDataFrame([(None, text, 0), (1, text, 1), (1, text, 2), (2, text, 3), (5, None, 4)],
                                  "doc_id int, text string, band int")
    got = sorted(map(tuple, near_duplicate_groups(table).collect()), key=str)
    assert got == [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (5, 0, 5, True), (None, 3, None, True)]
    assert near_duplicate_groups(table.limit(0)).count() == 0


def test_components_of_chain_star_and_ring(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(201, 202), (202, 203), (203, 201)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), **dict.fromkeys(range(201, 204), 201)}


def test_components_after_more_links(spark):
    table = lambda rows, names: spark.createDataFrame(rows, f"{names[0]} long, {names[1]} long")
    groups = table([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], ["node", "component"])
    more = table([(2, 6), (0, 9), (20, 21)], ["a", "b"])
    assert dict(map(tuple, with_more_links(groups, more).collect())) == {
        1: 1, 2: 1, 5: 1, 6: 1, 8: 0, 9: 0, 0: 0, 20: 20, 21: 20}


def test_a_star_of_any_size_is_contracted_in_one_step(spark, monkeypatch):
    steps, written = [], components.written
    monkeypatch.setattr(components, "written", lambda table, purpose: steps.append(purpose) or written(table, purpose))
    found = connected_components(spark.range(1, 3000).selectExpr("id AS a", "5000 AS b"))
    assert found.groupBy("component").count().collect() == [(1, 3000)]
    assert steps.count("component-step") == 1
