"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random

from viewtally.llm.line_dedup import remove_repeated_lines


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(docs):
    seen, out = [], {}
    for i, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip(" "):
                kept.append(line)
                continue
            if not any(line == x or min(len(line), len(x)) >= 20 and within_one_edit(line, x) for x in seen):
                kept.append(line)
            seen.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(2)
    bases = ["".join(rng.choices("abcdé 🙂", k=n)) + "x" for n in (3, 18, 19, 20, 21, 22, 40, 41, 90, 300) for _ in range(3)]

    def line():
        text = rng.choice(bases)
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "z", "y"]) + text[at + rng.choice([0, 1]):]
        return text

    docs = [(i, "\n".join(rng.choice([line(), line(), "", "  "]) for _ in range(rng.randint(0, 9)))) for i in range(90)]
    docs += [(100, None), (101, ""), (102, "\n\n")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.text for r in remove_repeated_lines(table).collect()} == brute_force(docs)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a\nb", 1), (1, "b\nc", 2), (1, "b\nc", 2), (1, "c\nd", 3)],
                                 "doc_id int, text string, lines_after int")
    got = remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "lines_before", "lines_after"]
    rows = sorted(map(tuple, got.collect()), key=str)
    assert (None, "a\nb", 2, 2) in rows and len(rows) == 4
    assert sum(t.count("c") for _, t, _, _ in rows) in (1, 2)
    long = spark.createDataFrame([(1, "\n".join(f"{i} lines" for i in range(30_000)))], "doc_id int, text string")
    assert remove_repeated_lines(long).first().lines_after == 30_000
    assert remove_repeated_lines(docs.limit(0)).count() == 0
