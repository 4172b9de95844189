import numpy as np
import pandas as pd
import pytest

from sensorwatch.operators.forest import average_path_length, collect_forest, fit_forest, forest_from_nodes
from sensorwatch.plans.forest import score_with


def _vectors(spark, x):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, "reading_id long, features array<double>")


def _score(spark, nodes, psi, x):
    forest = collect_forest(nodes, psi)
    return forest.score(np.asarray(x, dtype=float))[1]


def test_average_path_length():
    assert average_path_length(256) == pytest.approx(10.244770, abs=1e-5)
    assert average_path_length(2) == 1.0 and average_path_length(1) == 0.0


def test_equal_rows_give_single_leaves(spark):
    x = np.ones((256, 3))
    nodes, psi = fit_forest(_vectors(spark, x), n_trees=20)
    pdf = nodes.toPandas()
    assert (pdf["node_id"] == 1).all() and (pdf["n_rows"] == 256).all()
    assert np.allclose(_score(spark, nodes, psi, x[:5]), 0.5)


def test_two_rows(spark):
    x = np.array([[0.0, 1.0], [1.0, 0.0]])
    nodes, psi = fit_forest(_vectors(spark, x), n_trees=10)
    pdf = nodes.toPandas()
    leaves = pdf[pdf["feature_index"].isna()]
    assert (leaves["depth"] == 1).all() and psi == 2
    assert np.allclose(_score(spark, nodes, psi, x), 0.5)


def test_outliers_are_flagged_and_laws_hold(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(size=(1000, 4)), rng.normal(size=(10, 4)) + 8.0])
    vectors = _vectors(spark, x)
    nodes, psi = fit_forest(vectors, n_trees=100, seed=42)
    pdf = nodes.toPandas()
    roots = pdf[pdf["node_id"] == 1]
    assert len(roots) == 100 and (roots["n_rows"] == 256).all()
    assert (pdf["depth"] == np.floor(np.log2(pdf["node_id"]))).all() and pdf["depth"].max() <= 8
    by_id = pdf.set_index(["tree_id", "node_id"])["n_rows"]
    for r in pdf[pdf["feature_index"].notna()].itertuples():
        assert by_id[(r.tree_id, 2 * r.node_id)] + by_id[(r.tree_id, 2 * r.node_id + 1)] == r.n_rows
    s = _score(spark, nodes, psi, x)
    cut = np.percentile(s, 95)
    assert (s[-10:] > cut).all()
    again, _ = fit_forest(vectors.repartition(5), n_trees=100, seed=42)
    pd.testing.assert_frame_equal(pdf.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
                                  again.toPandas().sort_values(["tree_id", "node_id"]).reset_index(drop=True))


def _walk(nodes: pd.DataFrame, z: np.ndarray, sample_size: int) -> float:
    """Plain per-row tree walk, as a brute-force check of the vectorised kernel."""
    table = {(r.tree_id, r.node_id): r for r in nodes.itertuples()}
    hs = []
    for tree in sorted(nodes["tree_id"].unique()):
        k = 1
        while True:
            r = table[(tree, k)]
            if pd.isna(r.feature_index):
                hs.append(r.depth + float(average_path_length(r.n_rows)))
                break
            k = 2 * k if z[int(r.feature_index)] <= r.split else 2 * k + 1
    return 2.0 ** (-np.mean(hs) / float(average_path_length(sample_size)))


def test_kernel_matches_plain_walk(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    nodes, psi = fit_forest(_vectors(spark, x), n_trees=15)
    pdf = nodes.toPandas()
    forest = forest_from_nodes(pdf, psi)
    z = rng.normal(size=(20, 3)) * 2
    fast = forest.score(z)[1]
    slow = [_walk(pdf, row, psi) for row in z]
    np.testing.assert_allclose(fast, slow, rtol=1e-12)
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in z], "a double, b double, c double")
    via_udf = score_with(df, forest, ["a", "b", "c"], [0.0] * 3, [1.0] * 3).toPandas()["score"].to_numpy()
    np.testing.assert_allclose(np.sort(via_udf), np.sort(fast), rtol=1e-12)


def test_neighbouring_values_split_into_two_filled_children(spark):
    from sensorwatch.operators.forest import fit_forest

    rows = [(1, [1.0]), (2, [float(np.nextafter(1.0, 2.0))])]
    nodes, _ = fit_forest(spark.createDataFrame(rows, "reading_id bigint, features array<double>"), n_trees=30)
    assert sorted({(r.node_id, r.n_rows) for r in nodes.collect()}) == [(1, 2), (2, 1), (3, 1)]


def test_each_tree_draws_its_full_sample_at_any_size(spark):
    from sensorwatch.operators.forest import sample_for_trees

    for n in (5, 300, 40_000):
        vectors = spark.range(n).selectExpr("id AS reading_id", "array(CAST(id AS DOUBLE)) AS features")
        sizes = sample_for_trees(vectors, "reading_id", n, 20, 100, 42).groupBy("tree_id").agg({"reading_id": "count"}).collect()
        assert [r[1] for r in sizes] == [min(n, 100)] * 20


def test_rows_walk_all_trees_the_same_way_in_any_batch(spark):
    rng = np.random.default_rng(8)
    nodes, psi = fit_forest(_vectors(spark, rng.normal(size=(60, 3)).round(1)), n_trees=7, seed=3)
    pdf = nodes.toPandas()
    cut = pdf.index[pdf["feature_index"].notna()][2]
    pdf.loc[cut, "split"] = np.nan
    forest = forest_from_nodes(pdf, psi)
    by_id = {(r.tree_id, r.node_id): r for r in pdf.itertuples()}

    def length(tree, row):
        r = by_id[tree, 1]
        while not pd.isna(r.feature_index):
            r = by_id[tree, 2 * r.node_id + (not row[int(r.feature_index)] <= r.split)]
        return r.depth + average_path_length(r.n_rows)

    x = rng.normal(size=(50, 3)).round(1)
    want = [np.mean([length(t, row) for t in range(7)]) for row in x]
    whole = forest.mean_path_length(x)
    np.testing.assert_allclose(whole, want, rtol=1e-12)
    for chunk in (1, 3, 20):
        np.testing.assert_array_equal(forest.mean_path_length(x, chunk), whole)


def test_many_rows_find_the_same_leaves_as_few(spark):
    rng = np.random.default_rng(9)
    nodes, psi = fit_forest(_vectors(spark, rng.normal(size=(900, 4)).round(2)), n_trees=9, seed=4)
    pdf = nodes.toPandas()
    pdf.loc[pdf.index[pdf["feature_index"].notna()][[0, 5, 40]], "split"] = np.nan
    pdf.loc[len(pdf)] = [9, 1, 0, None, None, psi]  # a tree that is one leaf
    forest = forest_from_nodes(pdf, psi)
    x = rng.normal(size=(5000, 4)).round(2)
    x[:3] = [[np.inf, -np.inf, 0, 0], [-np.inf] * 4, [np.nan, 1, np.nan, 0]]
    few, many = np.empty((10, len(x))), np.empty((10, len(x)))
    forest._walked_lengths(x, few, 500)
    forest._compared_lengths(x, many)
    np.testing.assert_array_equal(many, few)
    np.testing.assert_array_equal(forest.mean_path_length(x), np.concatenate([forest.mean_path_length(part) for part in np.array_split(x, 7)]))
