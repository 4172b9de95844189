import random

import numpy as np

from sensorwatch.llm import near_duplicates as module
from sensorwatch.llm.components import components
from sensorwatch.llm.near_duplicates import aligned, drop_near_duplicates, near_duplicates


def common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_alignment_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        a = [rng.randint(0, 8) for _ in range(rng.randint(0, 40))]
        b = [x for x in a if rng.random() < 0.95] + [9] * rng.randint(0, 3)
        n = common(a, b)
        got = aligned(np.array(a, np.uint32), np.array(b, np.uint32), 0.8)
        assert got <= n
        if n >= 0.8 / 1.8 * (len(a) + len(b)):
            assert got == n


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(50)] + [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(150)]
    up = {}
    find = lambda x: x if up.setdefault(x, x) == x else find(up[x])
    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    got = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint").repartition(7)).collect()))
    assert got == {x: find(x) for a, b in links if a != b for x in (a, b)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "w%d" % rng.randint(0, 5000)
    texts = []
    for size in [1] * 20 + [2] * 20 + [5, 9, 60]:
        base = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, None, "", "", "two words", "Two, words!", "other pair", "a " * 500, "a " * 499, "a " * 100]
    shingles = lambda t: [tuple(w[i : i + 5]) for w in [(t or "").lower().replace(",", "").replace("!", "").split()] for i in range(len(w) - 4)]
    s = [shingles(t) for t in texts]
    up = list(range(len(texts)))
    find = lambda x: x if up[x] == x else find(up[x])
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] and texts[i] or min(len(s[i]), len(s[j])) >= 0.8 * max(len(s[i]), len(s[j])) > 0 and len({*s[i]} & {*s[j]}) and (m := common(s[i], s[j])) >= 0.8 * (len(s[i]) + len(s[j]) - m):
                a, b = find(i), find(j)
                up[max(a, b)] = min(a, b)
    up[find(texts.index("Two, words!"))] = texts.index("two words")
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)] + [(None, texts[0], "c"), (3, texts[3], "c")], "doc_id bigint, text string, `component.x` string")
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: r.group_id for r in rows if r.doc_id is not None} == {i: find(i) for i in range(len(texts))}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({find(i) for i in range(len(texts))})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_copies_are_found_among_many_documents_that_share_a_passage(spark):
    rng = random.Random(4)
    words = lambda n: ["w%d" % rng.randint(0, 10**6) for _ in range(n)]
    passage, texts = words(160), []
    for _ in range(1500):
        own = words(60)
        edited = own[:20] + words(1) + own[21:]
        texts += [" ".join(passage + own), " ".join(passage + edited)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_edited_copies_are_found_that_are_alike_only_to_their_original(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "w%d" % rng.randint(0, 10**6)
    original, texts = [word() for _ in range(400)], []
    for _ in range(300):
        copy = list(original)
        for at in rng.sample(range(2, 79), 8):
            copy[at * 5] = word()
        texts.append(" ".join(copy))
    texts.append(" ".join(original))
    monkeypatch.setattr(module, "BLOCK", 70)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.group_id for r in near_duplicates(docs).collect()} == {0}


def test_unlike_documents_that_share_an_id_all_stay(spark):
    rows = [(1, "one two three four five six"), (1, "some other text of seven plain words"), (1, "one two three four five six"), (0, "one two three four five six"),
            (2, None), (2, ""), (3, "a text that only this row holds"), (None, "x"), (None, "x")]
    kept = drop_near_duplicates(spark.createDataFrame([(*r, "e") for r in rows], "doc_id bigint, text string, `row` string"))
    assert kept.columns == ["doc_id", "text", "row"]
    texts = sorted((r.text or "") for r in kept.collect())
    assert texts == sorted(["one two three four five six", rows[1][1], "", "", rows[6][1], "x", "x"])
