"""A distributed Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

Several forests can be fitted at once: rows carry a ``forest`` id, and every
forest is fitted and scored on its own rows only.

* Sampling: each tree takes ``min(max_samples, n)`` rows without replacement,
  the rows with the lowest hash of ``(seed, forest, tree, ship_id)``.  A row is
  copied only for trees where its hash is low enough to be among them, about
  twice ``max_samples`` rows a tree, and a window picks the lowest of those.
* Growing: each ``(forest, tree)`` sample (at most ``max_samples`` rows) is
  grown into an isolation tree in ``applyInPandas``, with draws seeded from
  ``(seed, forest, tree)``.  Samples are sorted by id first, so a fixed seed
  gives the same trees whatever the partitioning.
* Scoring: the trees (at most ``trees * (2 * max_samples - 1)`` nodes per
  forest) are collected and broadcast; ``mapInPandas`` walks every row down
  every tree of its forest with vectorised NumPy.
* Decision value: the score minus its ``contamination`` quantile (linear
  interpolation) over the forest's rows; negative means among the most
  isolated.  Scores are stored, so rows walk the trees once.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.sources.tables import stored

# The tree growing and scoring functions run in Python workers.  Pickling this
# module's functions by value ships them with the task, so executors need only
# NumPy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
SCORE_BINS = 1 << 16

NODE_SCHEMA = T.StructType([
    T.StructField("forest", T.LongType()), T.StructField("tree", T.LongType()),
    T.StructField("node", T.LongType()), T.StructField("feature", T.LongType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("left", T.LongType()),
    T.StructField("right", T.LongType()), T.StructField("path", T.DoubleType()),
    T.StructField("sample_size", T.LongType()),
])


def average_path_length(n: float) -> float:
    """c(n): average path length of an unsuccessful binary-search-tree lookup among n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on sample ``x`` (rows by features).

    Returns nodes as ``(node, feature, threshold, left, right, path)``; a
    leaf has feature -1 and ``path = depth + c(leaf size)``.
    """
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, node_id = stack.pop()
        sub = x[idx]
        if depth < max_depth and len(idx) > 1:
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
        else:
            candidates = np.array([], dtype=int)
        if len(candidates) == 0:
            nodes[node_id] = [node_id, -1, 0.0, -1, -1, depth + average_path_length(len(idx))]
            continue
        f = int(candidates[rng.integers(len(candidates))])
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        if go_left.all() or not go_left.any():
            t = float(np.nextafter(lo[f], hi[f]))
            go_left = sub[:, f] < t
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [node_id, f, t, left_id, right_id, 0.0]
        stack.append((idx[go_left], depth + 1, left_id))
        stack.append((idx[~go_left], depth + 1, right_id))
    return [tuple(n) for n in nodes]


def _grower(features: list[str], seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ship_id", kind="mergesort")
        forest, tree = int(pdf["forest"].iloc[0]), int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        m = len(x)
        rng = np.random.default_rng([seed & 0xFFFFFFFF, forest, tree])
        max_depth = int(math.ceil(math.log2(max(m, 2))))
        rows = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "path"])
        out.insert(0, "tree", tree)
        out.insert(0, "forest", forest)
        out["sample_size"] = m
        return out
    return grow


def fit(df: DataFrame, features: list[str], trees: int = 100, max_samples: int = 256,
        seed: int = 0) -> pd.DataFrame:
    """Fit one forest per ``forest`` id of ``df`` (columns forest, ship_id, *features).

    Returns the node table, collected: its size is bounded by the number of
    forests times ``trees * (2 * max_samples - 1)``, whatever the row count.
    """
    draw = lambda tree: F.xxhash64(F.lit(seed), F.col("forest"), tree, F.col("ship_id"))
    # Hashes are uniform: below this limit lie 2 * max_samples + 100 rows of a forest on average,
    # and fewer than max_samples practically never.
    share = F.least(F.lit(1.0), F.lit(2.0 * max_samples + 100) / F.count(F.lit(1)))
    limits = df.groupBy("forest").agg((share * 2.0 ** 64 - 2.0 ** 63).alias("_limit"))
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1)).cast("array<long>")
    sampled = df.join(F.broadcast(limits), "forest").select("forest", "ship_id", *features, F.explode(
        F.filter(tree_ids, lambda tree: draw(tree) <= F.col("_limit"))).alias("tree"))
    h = draw(F.col("tree"))
    w = Window.partitionBy("forest", "tree").orderBy(h, F.col("ship_id"))
    sample = sampled.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_samples).drop("_rn")
    nodes = sample.groupBy("forest", "tree").applyInPandas(_grower(features, seed), NODE_SCHEMA)
    return nodes.toArrow().to_pandas()


def _model_arrays(nodes: pd.DataFrame) -> dict[int, dict]:
    model = {}
    for forest, fdf in nodes.groupby("forest"):
        per_tree = []
        for _, tdf in fdf.groupby("tree"):
            tdf = tdf.sort_values("node")
            per_tree.append((tdf["feature"].to_numpy(np.int64), tdf["threshold"].to_numpy(float),
                             tdf["left"].to_numpy(np.int64), tdf["right"].to_numpy(np.int64),
                             tdf["path"].to_numpy(float)))
        m = int(fdf["sample_size"].iloc[0])
        model[int(forest)] = {"trees": per_tree, "c": average_path_length(m)}
    return model


def _path_lengths(x: np.ndarray, tree) -> np.ndarray:
    feature, threshold, left, right, path = tree
    node = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    while True:
        f = feature[node]
        internal = f >= 0
        if not internal.any():
            return path[node]
        fi = np.where(internal, f, 0)
        go_left = x[rows, fi] < threshold[node]
        node = np.where(internal, np.where(go_left, left[node], right[node]), node)


def score(df: DataFrame, nodes: pd.DataFrame, features: list[str]) -> DataFrame:
    """Adds ``score`` = -2^(-E[h] / c(m)) to each row of ``df`` for its forest."""
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(_model_arrays(nodes))
    out_schema = T.StructType(df.schema.fields + [T.StructField("score", T.DoubleType())])

    def run(batches):
        forests = model.value
        for pdf in batches:
            result = np.full(len(pdf), np.nan)
            for forest, idx in pdf.groupby("forest").indices.items():
                spec = forests.get(int(forest))
                if spec is None:
                    continue
                x = pdf[features].to_numpy(dtype=float)[idx]
                depth = np.mean([_path_lengths(x, t) for t in spec["trees"]], axis=0)
                if spec["c"] > 0:
                    result[idx] = -np.power(2.0, -depth / spec["c"])
                else:
                    result[idx] = -0.5
            pdf = pdf.copy()
            pdf["score"] = result
            yield pdf

    return df.mapInPandas(run, out_schema)


def quantiles(scored: DataFrame, share: float) -> DataFrame:
    """``forest, _offset``: the ``share`` quantile of each forest's scores, linearly interpolated.

    Counts of scores per bin tell which bins hold the two ranks around the
    quantile; only the distinct scores of those bins are ranked.
    """
    up_to = lambda *keys: Window.partitionBy("forest").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    binned = scored.select("forest", "score", F.floor(F.col("score") * SCORE_BINS).alias("bin"))
    bins = (binned.groupBy("forest", "bin").agg(F.count(F.lit(1)).alias("n"))
            .select("forest", "bin", (F.sum("n").over(up_to("bin")) - F.col("n")).alias("before"), "n",
                    ((F.sum("n").over(Window.partitionBy("forest")) - 1) * share).alias("place")))
    low, high = F.floor("place"), F.ceil("place")
    near = bins.where((F.col("before") + F.col("n") > low) & (F.col("before") <= high)).drop("n")
    ranked = (binned.join(F.broadcast(near), ["forest", "bin"]).groupBy("forest", "place", "score")
              .agg(F.count(F.lit(1)).alias("n"), F.min("before").alias("before"))
              .withColumn("before", F.min("before").over(Window.partitionBy("forest"))
                          + F.sum("n").over(up_to("score")) - F.col("n")))
    around = ranked.where((F.col("before") + F.col("n") > low) & (F.col("before") <= high))
    return around.groupBy("forest", "place").agg(F.min("score").alias("a"), F.max("score").alias("b")).select(
        "forest", F.when(low == high, F.col("a")).otherwise(
            (high - F.col("place")) * F.col("a") + (F.col("place") - low) * F.col("b")).alias("_offset"))


def decision(scored: DataFrame, contamination: float = 0.1) -> DataFrame:
    """Adds ``anomaly``: score minus the forest's ``contamination`` quantile of scores.

    The quantiles are one row per forest, broadcast back to the rows.
    """
    scored = stored(scored, "forest_scores")
    return (scored.join(F.broadcast(quantiles(scored, contamination)), "forest", "inner")
            .withColumn("anomaly", F.col("score") - F.col("_offset")).drop("_offset"))
