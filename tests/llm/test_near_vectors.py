import numpy as np

from sensorwatch.llm import near_vectors as module
from sensorwatch.llm.near_vectors import near_vectors


def brute(ids, rows, similarity):
    x = np.array(rows, float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= similarity
    least, links = list(ids), near.sum(1) - 1
    while True:
        new = [min(least[j] for j in np.flatnonzero(near[i])) for i in range(len(ids))]
        if new == least:
            return {i: (int(n), c, i == c) for i, n, c in zip(ids, links, least)}
        least = new


def test_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = []
    for size, noise in [(1, 0)] * 300 + [(2, 0.02), (9, 0.03), (150, 0.005), (120, 0.03), (60, 0.045), (40, 0)]:
        base = rng.standard_normal(24)
        base /= np.linalg.norm(base)
        rows += [base * 3 + 3 * noise * rng.standard_normal(24) for _ in range(size)]
    rows = [np.float32(r).tolist() for r in rows]
    ids = rng.permutation(len(rows)).tolist()
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [float("inf"), 1.0]), (5005, [None, 1.0]), (None, rows[0])]
    data = [(i, r, 1) for i, r in zip(ids, rows)] + [(i, r, 1) for i, r in odd] + [(ids[0], rows[0], 1)]
    vectors = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, component int")
    monkeypatch.setattr(module, "BLOCK", 50)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors).collect()}
    want = brute(ids, rows, 0.95) | {i: (0, i, True) for i in range(5000, 5006)} | {None: (0, None, True)}
    assert got == want
    assert near_vectors(vectors.limit(0)).count() == 0


def test_links_are_found_among_many_vectors_that_lie_close_together(spark, monkeypatch):
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    centre = unit(rng.standard_normal(64))
    rows = unit(2 * centre + unit(rng.standard_normal((6000, 64))))
    rows = np.concatenate((rows, unit(rows[:1500] + 0.3 * unit(rng.standard_normal((1500, 64))))))
    monkeypatch.setattr(module, "CELL", 900, raising=False)
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors, passes=4, window=20).collect()}
    assert got == brute(range(len(rows)), rows, 0.95)
