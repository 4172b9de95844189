import numpy as np
from pyspark.sql import functions as F

from sensorwatch.llm.nearest_vectors import Index, learn_codes, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def exact(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q]
        out[q] = [i for _, i in sorted(scores)[:k]]
    return out


def test_probing_finds_every_code_within_the_radius():
    random = np.random.default_rng(3)
    codes, queries = (random.integers(0, 1 << 16, (n, 4)).astype(np.uint16) for n in (400, 30))
    queries[:10] = codes[:10] ^ np.uint16(5)
    distance = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    for radius in (0, 1, 3, 7, 8, 21, 30, 64):
        found = set(zip(*(x.tolist() for x in Index(codes).within(queries, radius))))
        assert found == set(zip(*(x.tolist() for x in np.nonzero(distance <= radius)))), radius


def test_recall_and_scores_on_vectors_of_unlike_lengths(spark):
    random = np.random.default_rng(5)
    x = random.standard_normal((3000, 32)) * random.uniform(0.5, 1.5, (3000, 1))
    x[1000:1400] = x[999]
    vectors = dict(enumerate(x))
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA)
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert len(found[r.query_id]) == r.rank
        assert abs(r.score - float((x[r.query_id] * x[r.vec_id]).sum())) < 1e-9
    wanted = exact(vectors, range(0, 3000, 20), 20)
    assert {len(v) for v in found.values()} == {20} and found.keys() == wanted.keys()
    assert found[1000] == wanted[1000]  # four hundred equal vectors: the least ids come first
    hits = [len(set(found[q]) & set(wanted[q])) / 20 for q in wanted]
    assert np.mean(hits) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0]), (2, [0.5, 3.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]),
            (8, []), (20, [2.0, 0.0]), (20, [2.0, 0.0]), (40, None), (None, [9.0, 9.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 20, 2.0), (0, 2, 1, 1.0), (0, 3, 2, 0.5), (20, 1, 0, 2.0), (20, 2, 1, 2.0), (20, 3, 2, 1.0)]
    assert nearest_vectors(df.limit(0), F.lit(True)).collect() == []


def test_radius_holds_most_neighbours_of_the_sample():
    x = np.random.default_rng(1).standard_normal((1000, 16))
    codes = learn_codes(x, float(np.linalg.norm(x, axis=1).max()), 5, 64)
    assert codes.of(x).shape == (1000, 4) and 0 < codes.radius < 40
