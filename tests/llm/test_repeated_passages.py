import random
import re

import numpy as np
import pyarrow as pa

from sensorwatch.llm.repeated_passages import ANCHOR, WINDOW, remove_repeated_passages
from sensorwatch.llm.words import grams, words_of


def brute(rows, k):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    late = float("inf")
    first = {}
    for (i, _), w in zip(rows, split):
        for a in range(len(w) - k + 1):
            g = tuple(w[a : a + k])
            first[g] = min(first.get(g, late), late if i is None else i)
    out = []
    for (i, _), w in zip(rows, split):
        gone = set()
        for a in range(len(w) - k + 1):
            if first[tuple(w[a : a + k])] < (late if i is None else i):
                gone.update(range(a, a + k))
        out.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b", "é", "日本", "x y", "c,"])
    shared = [[word() for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, " ".join(shared[0])), (None, " ".join(shared[0]))]
    for i in range(4, 260):
        parts = [rng.choice(shared) if rng.random() < 0.4 else [word() for _ in range(rng.randint(0, 30))] for _ in range(rng.randint(1, 5))]
        rows.append((rng.choice([i, i, i // 2]), rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    rows += rows[50:60]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, shard string")
    for k in (6, 13):
        got = [tuple(r) for r in remove_repeated_passages(docs, k).collect()]
        assert sorted(got, key=repr) == sorted(brute(rows, k), key=repr)


def test_empty_table_and_long_text(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    text = " ".join(str(i) for i in range(200_000))
    rows = [(r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string")).collect()]
    assert sorted(rows) == [(1, 200_000, 0), (2, 200_000, 200_000)]


def test_different_windows_around_one_phrase_stay_apart(spark):
    numbers = " ".join(map(str, range(2_000_000)))
    least = int(np.argmin(grams(words_of(pa.array([numbers])).hash, ANCHOR)))
    phrase = " ".join(map(str, range(least, least + ANCHOR)))
    texts = [f"{phrase} " + " ".join(f"w{i}x{j}" for j in range(WINDOW - ANCHOR)) for i in range(300_000)]
    half = grams(words_of(pa.array(texts)).hash, WINDOW)[::WINDOW] & np.uint64(0xFFFFFFFF)
    order = np.argsort(half, kind="stable")
    same = np.flatnonzero(np.diff(half[order]) == 0)
    assert len(same)
    pairs = [texts[i] for at in same for i in order[at : at + 2]]
    docs = spark.createDataFrame(list(enumerate(pairs)), "doc_id bigint, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0] * len(pairs)
