"""Isolation Forest: growing trees on a Spark-drawn sample and scoring rows in Arrow batches.

Fitting: every tree's sample is drawn by hashes of (seed, tree, key), so the model does not
depend on how the data is partitioned, and the whole table is never multiplied by the number of
trees. Trees are grown by ``groupBy(tree_id).applyInPandas`` from a generator seeded by
(seed, tree). A node with one row, only equal rows or at the depth cap is a leaf;
otherwise it splits a feature that varies among its rows at a uniform point between
that feature's minimum and maximum, rows ``<= split`` going to child ``2k``.

Scoring: the node table of a forest is small (trees x 2^(cap+1) nodes) and is broadcast
once; a pandas UDF finds the leaves of a batch of rows in all trees with NumPy. Path length is
``depth + c(leaf rows)``; the score is ``2^(-mean path / c(sample size))``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch import constants as K
from sensorwatch.session import reliable_checkpoint

MAX_FOREST_NODES = 5_000_000
#: Rows from which comparing all of them with each split takes less time than walking the trees, and the deepest trees that it is done for.
COMPARED_ROWS, COMPARED_DEPTH = 4096, 8


def average_path_length(m):
    """c(m): expected path length of an unsuccessful search in a binary tree of m rows."""
    m = np.asarray(m, dtype=np.float64)
    safe = np.maximum(m, 3.0)
    full = 2.0 * (np.log(safe - 1.0) + K.EULER_GAMMA) - 2.0 * (safe - 1.0) / safe
    return np.where(m > 2, full, np.where(m == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Dense node arrays of a forest, indexed [tree, node_id].

    A node whose feature is -1 (a NULL ``feature_index``) is a leaf; a NaN split sends
    every row to the right child.
    """

    feature: np.ndarray
    split: np.ndarray
    n_rows: np.ndarray
    depth: np.ndarray
    sample_size: int
    max_depth: int

    @property
    def n_trees(self) -> int:
        return self.feature.shape[0]

    def _levels(self):
        """Features and splits of the nodes of each level, and the path lengths at the last one.

        Below a leaf its values are repeated, so that all walks end at the last level. Node ``i`` of a level, counted over
        all trees, has the children ``2i`` and ``2i + 1`` of the next.
        """
        if getattr(self, "_levels_cache", None) is None:
            feature, split = self.feature.copy(), self.split.copy()
            length = self.depth + average_path_length(self.n_rows)
            levels = []
            for d in range(self.max_depth):
                k = np.arange(2**d, 2 ** (d + 1))
                leaf = feature[:, k] < 0
                for child in (2 * k, 2 * k + 1):
                    feature[:, child] = np.where(leaf, -1, feature[:, child])
                    length[:, child] = np.where(leaf, length[:, k], length[:, child])
                levels.append((np.where(leaf, 0, feature[:, k]).ravel(), np.where(leaf, 0.0, split[:, k]).ravel()))
            self._levels_cache = levels, length[:, 2**self.max_depth:].ravel()
        return self._levels_cache

    def _comparisons(self):
        """Sorted splits of each feature; and each tree's splits by feature, the steps that find a leaf from them, and the leaves' path lengths.

        Leaves are numbered from right to left, so every leaf on the left of a split has a higher number than those on its right.
        The leaf under a node is then the higher of the right side's leaf and, for rows that go left, the left side's. A step
        names its split, where the left leaf (None if it is the one next to the right leaf) and the right leaf are found, and where
        the result goes: places up to ``max_depth`` are for results, later ones hold the leaf numbers.
        """
        if getattr(self, "_comparisons_cache", None) is None:
            inner, split = self.feature[:, :2**self.max_depth], self.split[:, :2**self.max_depth]
            splits = [np.unique(split[(inner == f) & ~np.isnan(split)]) for f in range(inner.max(initial=-1) + 1)]
            rank_type = np.min_scalar_type(max(map(len, splits), default=0))
            length = self.depth + average_path_length(self.n_rows)
            trees = []
            for t in range(self.n_trees):
                steps, lengths = [], []

                def leaf_under(k: int, free: int) -> int:
                    if k >= 2**self.max_depth or self.feature[t, k] < 0:
                        lengths.append(length[t, k])
                        return self.max_depth + len(lengths)
                    right = leaf_under(2 * k + 1, free)
                    if np.isnan(self.split[t, k]):
                        return right
                    left = leaf_under(2 * k, free + (right == free))
                    steps.append((k, None if left - 1 == right > self.max_depth else left, right, free))
                    return free

                found = leaf_under(1, 0)
                nodes = sorted((int(self.feature[t, k]), k) for k, *_ in steps)
                at = {k: i for i, (_, k) in enumerate(nodes)}
                ranks = [(f, np.searchsorted(s, [self.split[t, k] for g, k in nodes if g == f]).astype(rank_type)[:, None]) for f, s in enumerate(splits)]
                trees.append((ranks, [(at[k], *places) for k, *places in steps], found, np.array(lengths)))
            self._comparisons_cache = splits, rank_type, trees
        return self._comparisons_cache

    def _compared_lengths(self, z: np.ndarray, out: np.ndarray) -> None:
        """Path lengths of the rows of ``z`` in each tree (trees, rows), from comparisons of all rows with each split."""
        splits, rank_type, trees = self._comparisons()
        ranks = [np.searchsorted(s, z[:, f]).astype(rank_type) for f, s in enumerate(splits)]
        leaves = max(len(lengths) for *_, lengths in trees)
        places = np.empty((self.max_depth + 1 + leaves, len(z)), np.uint8)
        places[self.max_depth + 1:] = np.arange(leaves)[:, None]
        places, chosen = list(places), np.empty_like(places[0])
        below = np.empty((max(len(steps) for _, steps, *_ in trees), len(z)), bool)
        goes_left = list(below.view(np.uint8))
        for (limits, steps, found, lengths), row in zip(trees, out):
            n = 0
            for f, limit in limits:
                np.less_equal(ranks[f], limit, out=below[n:n + len(limit)])
                n += len(limit)
            for i, left, right, to in steps:
                if left is None:
                    np.add(goes_left[i], places[right], out=places[to])
                else:
                    np.multiply(goes_left[i], places[left], out=chosen)
                    np.maximum(chosen, places[right], out=places[to])
            np.take(lengths, places[found], out=row, mode="clip")

    def _walked_lengths(self, z: np.ndarray, out: np.ndarray, steps: int) -> None:
        """Path lengths of the rows of ``z`` in each tree (trees, rows), walking about ``steps`` rows of several trees at once."""
        levels, length = self._levels()
        n, values = len(z), np.ascontiguousarray(z.T).ravel()
        together = min(self.n_trees, -(-steps // n))
        for t in range(0, self.n_trees, together):
            m = min(together, self.n_trees - t)
            at = np.repeat(np.arange(t, t + m), n).reshape(m, n)
            place, value, split, left = np.empty_like(at), np.empty(at.shape), np.empty(at.shape), np.empty(at.shape, bool)
            for features, splits in levels:
                # Every index is in range; "clip" only spares numpy a copy.
                np.take(features, at, out=place, mode="clip")
                place *= n
                place += np.arange(n)
                np.take(values, place, out=value, mode="clip")
                np.take(splits, at, out=split, mode="clip")
                np.less_equal(value, split, out=left)
                at += at
                at += np.logical_not(left, out=left)
            np.take(length, at, out=out[t:t + m], mode="clip")

    def mean_path_length(self, z: np.ndarray, chunk: int = 10_000) -> np.ndarray:
        """Mean path length over all trees for each row of the standardised matrix ``z``.

        Many rows are compared with one split after the other, as long as trees have few; few rows walk the trees.
        """
        out = np.empty(z.shape[0], dtype=np.float64)
        found = np.empty(self.n_trees * min(chunk, len(z)))
        for lo in range(0, len(z), chunk):
            zz = np.asarray(z[lo:lo + chunk], dtype=np.float64)
            lengths = found[:self.n_trees * len(zz)].reshape(-1, len(zz))
            if len(zz) >= COMPARED_ROWS and self.max_depth <= COMPARED_DEPTH:
                self._compared_lengths(zz, lengths)
            else:
                self._walked_lengths(zz, lengths, chunk)
            out[lo:lo + len(zz)] = np.ascontiguousarray(lengths.T).mean(axis=1)
        return out

    def score(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = self.mean_path_length(z)
        return h, np.power(2.0, -h / float(average_path_length(self.sample_size)))


def forest_from_nodes(nodes: pd.DataFrame, sample_size: int) -> Forest:
    """Build dense arrays from node rows (tree_id, node_id, depth, feature_index, split, n_rows)."""
    nodes = nodes.drop_duplicates(subset=["tree_id", "node_id"])
    tree_ids = np.sort(nodes["tree_id"].unique())
    tree_pos = {t: i for i, t in enumerate(tree_ids)}
    max_depth = int(nodes["depth"].max())
    width = 2 ** (max_depth + 1)
    feature = np.full((len(tree_ids), width), -1, dtype=np.int64)
    split = np.zeros((len(tree_ids), width), dtype=np.float64)
    n_rows = np.zeros((len(tree_ids), width), dtype=np.float64)
    depth = np.zeros((len(tree_ids), width), dtype=np.float64)
    t = nodes["tree_id"].map(tree_pos).to_numpy()
    k = nodes["node_id"].to_numpy(dtype=np.int64)
    fi = nodes["feature_index"]
    feature[t, k] = np.where(fi.isna(), -1, fi.fillna(-1)).astype(np.int64)
    # A NULL split never satisfies "<= split", so such a node sends every row right.
    split[t, k] = nodes["split"].astype("float64").fillna(np.nan).to_numpy(dtype=np.float64)
    n_rows[t, k] = nodes["n_rows"].to_numpy(dtype=np.float64)
    depth[t, k] = nodes["depth"].to_numpy(dtype=np.float64)
    return Forest(feature, split, n_rows, depth, int(sample_size), max_depth)


def collect_forest(nodes: DataFrame, sample_size: int) -> Forest:
    """Collect a node table (a bounded model artifact) after checking its size."""
    n = nodes.count()
    if n > MAX_FOREST_NODES:
        raise ValueError(f"forest has {n} nodes, more than {MAX_FOREST_NODES}")
    pdf = nodes.select("tree_id", "node_id", "depth", "feature_index", "split", "n_rows").toPandas()
    return forest_from_nodes(pdf, sample_size)


SCORE_TYPE = T.StructType([
    T.StructField("mean_path_length", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])


def forest_scores(
    forest: Forest, means: Sequence[float], scales: Sequence[float], spark_context
) -> "callable":
    """A pandas UDF (raw feature columns in model order) -> struct(mean_path_length, score).

    The forest and the scaler are broadcast once. Rows with a NULL or NaN feature
    get NULLs.
    """
    shared = spark_context.broadcast((forest, np.asarray(means, dtype=np.float64), np.asarray(scales, dtype=np.float64)))

    @F.pandas_udf(SCORE_TYPE)
    def score(*cols: pd.Series) -> pd.DataFrame:
        f, mu, sd = shared.value
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        ok = ~np.isnan(x).any(axis=1)
        h = np.full(x.shape[0], np.nan)
        s = np.full(x.shape[0], np.nan)
        if ok.any():
            h[ok], s[ok] = f.score((x[ok] - mu) / sd)
        return pd.DataFrame({"mean_path_length": pd.Series(h).where(ok, None),
                             "score": pd.Series(s).where(ok, None)})

    return score


# Fitting -------------------------------------------------------------------------------

NODE_SCHEMA = "tree_id int, node_id bigint, depth int, feature_index int, split double, n_rows int"


def sample_for_trees(vectors: DataFrame, key: str, n_rows: int, n_trees: int, sample_size: int, seed: int) -> DataFrame:
    """Rows (tree_id, key, features) with each tree's ``min(sample_size, n)`` distinct rows.

    Each tree draws about three times its sample and keeps the rows with the least hashes. Whether a row is drawn is independent from tree
    to tree, so the first tree that draws it follows from a single hash (the gap between draws is
    geometric). Most rows of a large table skip all trees that way; only the others are hashed for each later tree.
    """
    psi = min(sample_size, n_rows)
    share = (3 * psi + 60) / max(n_rows, 1)
    uniform = lambda *cols: (F.xxhash64(F.lit(seed), *cols) / F.lit(2.0**64) + 0.5)
    all_trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    if share < 1:
        gap = F.log(F.greatest(uniform(F.lit("first"), key), F.lit(2.0**-64))) / math.log1p(-share)
        rows = vectors.withColumn("_first", F.floor(F.least(gap, F.lit(float(n_trees))))).where(F.col("_first") < n_trees)
        trees = F.filter(all_trees, lambda t: (t == F.col("_first")) | ((t > F.col("_first")) & (uniform(F.lit("later"), t, key) < share)))
    else:
        rows, trees = vectors, all_trees
    drawn = rows.select(key, F.explode(trees).alias("tree_id")).withColumn("_h", F.xxhash64(F.lit(seed), "tree_id", key))
    w = Window.partitionBy("tree_id").orderBy("_h", key)
    kept = drawn.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= psi).select("tree_id", key)
    return reliable_checkpoint(kept.join(vectors.select(key, "features"), on=key))


def grow_trees(sample: DataFrame, key: str, n_features: int, seed: int, depth_cap: int) -> DataFrame:
    """Grow one isolation tree per ``tree_id`` group of the sample."""

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values(key, kind="stable")
        x = np.asarray(np.stack(pdf["features"].to_numpy()), dtype=np.float64).reshape(len(pdf), n_features)
        rng = np.random.default_rng([seed, tree])
        out = []
        stack = [(1, 0, np.arange(len(x)))]
        while stack:
            node, depth, idx = stack.pop()
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if len(idx) <= 1 or depth >= depth_cap or len(varying) == 0:
                out.append((tree, node, depth, None, None, len(idx)))
                continue
            f = int(rng.choice(varying))
            s = float(rng.uniform(lo[f], hi[f]))
            if s >= hi[f]:
                s = float(lo[f])
            left = sub[:, f] <= s
            out.append((tree, node, depth, f, s, len(idx)))
            stack.append((2 * node + 1, depth + 1, idx[~left]))
            stack.append((2 * node, depth + 1, idx[left]))
        df = pd.DataFrame(out, columns=["tree_id", "node_id", "depth", "feature_index", "split", "n_rows"])
        df["feature_index"] = df["feature_index"].astype("Int32")
        df["split"] = df["split"].astype("float64")
        return df

    return sample.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


def fit_forest(
    vectors: DataFrame,
    key: str = "reading_id",
    n_trees: int = K.FOREST_TREES,
    sample_size: int = K.FOREST_SAMPLE_SIZE,
    seed: int = K.FOREST_SEED,
    n_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Fit an isolation forest on ``vectors`` (``key``, ``features`` array of standardised values).

    Returns the node table and the sample size ψ actually used.
    """
    n = vectors.count() if n_rows is None else n_rows
    if n == 0:
        raise ValueError("cannot fit a forest on no rows")
    psi = min(sample_size, n)
    depth_cap = int(math.ceil(math.log2(max(psi, 2))))
    n_features = len(vectors.select("features").first()["features"])
    sample = sample_for_trees(vectors, key, n, n_trees, sample_size, seed)
    return grow_trees(sample, key, n_features, seed, depth_cap), psi
