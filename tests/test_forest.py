"""Isolation forest: exact path lengths, flagging laws and seed determinism."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import anomaly, forest


def test_average_path_length():
    assert forest.average_path_length(1) == 0.0
    assert forest.average_path_length(2) == 1.0
    n = 256
    assert math.isclose(forest.average_path_length(n), 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n)


def test_hand_built_tree_path_lengths():
    # One split on feature 0 at 0.5: left leaf holds 1 point, right leaf 3 points (depth limit reached).
    tree = (np.array([0, -1, -1]), np.array([0.5, 0.0, 0.0]), np.array([1, -1, -1]), np.array([2, -1, -1]),
            np.array([0.0, 1.0, 1.0 + forest.average_path_length(3)]))
    x = np.array([[0.1], [0.9], [0.7]])
    got = forest._path_lengths(x, tree)
    assert list(got) == [1.0, 1.0 + forest.average_path_length(3), 1.0 + forest.average_path_length(3)]


def test_grow_tree_isolates_every_point():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(16, 2))
    nodes = forest.grow_tree(x, rng, max_depth=50)
    leaves = [n for n in nodes if n[1] == -1]
    assert len(leaves) == 16


@pytest.fixture(scope="module")
def ships(spark):
    rnd = random.Random(11)
    rows = [(1000 + i, float(rnd.randint(20, 30)), float(rnd.randint(1, 3)), float(rnd.randint(1, 4)),
             float(rnd.randint(50, 80))) for i in range(120)]
    rows.append((1, 200.0, 2.0, 2.0, 60.0))   # planted outlier on total_hours_avail
    return spark.createDataFrame(rows, "ship_id bigint, total_hours_avail double, max_time_gap double, "
                                       "destination_count double, true_heading_is511_count double")


def test_scores_laws(ships):
    z = anomaly.standardize(ships, anomaly.FEATURES)
    scored = anomaly.scores(z, anomaly.FEATURES, seed=5).collect()
    n = len(scored)
    neg = [r for r in scored if r.anomaly < 0]
    assert len(neg) <= math.ceil(0.1 * n)
    assert all(-1 <= r.score <= 0 and -1 <= r.anomaly <= 1 for r in scored)
    assert 1 in {r.ship_id for r in neg}


def test_detect_names_planted_feature_and_is_deterministic(spark, ships):
    z = anomaly.standardize(ships, anomaly.FEATURES)
    flagged, per = anomaly.detect(z, anomaly.FEATURES, seed=5)
    got = {r.ship_id: (r.anomaly, r.anomaly_prob_reason) for r in flagged.collect()}
    assert got[1][1] == "a_total_hours_avail"
    assert all(a <= -0.001 for a, _ in got.values())
    again, _ = anomaly.detect(z.repartition(7), anomaly.FEATURES, seed=5)
    assert {r.ship_id: (r.anomaly, r.anomaly_prob_reason) for r in again.collect()} == got


def test_single_flagged_ship_and_empty(spark):
    one = spark.createDataFrame([(1, 0.3)], "ship_id bigint, x double")
    per = anomaly.feature_decisions(one.withColumn("y", F.lit(0.0)), ["x", "y"], seed=1).collect()[0]
    assert per.a_x == per.a_y == 0.0
    const = spark.createDataFrame([(i, 1.0) for i in range(20)], "ship_id bigint, x double")
    z = anomaly.standardize(const, ["x"])
    assert {r.x for r in z.collect()} == {0.0}
    flagged, _ = anomaly.detect(z, ["x"], seed=1)
    assert flagged.count() == 0


def test_quantiles_equal_exact_percentiles(spark):
    rnd = random.Random(3)
    rows = [(f, -rnd.choice([0.4, 0.5, rnd.random()])) for f, n in ((0, 1), (1, 11), (2, 500), (3, 2)) for _ in range(n)]
    scored = spark.createDataFrame(rows, "forest bigint, score double")
    for share in (0.1, 0.5, 0.0, 1.0):
        expected = dict(scored.groupBy("forest").agg(F.percentile("score", share)).collect())
        assert dict(forest.quantiles(scored, share).collect()) == pytest.approx(expected, abs=1e-15)


def test_every_tree_takes_its_whole_sample(spark):
    big = spark.range(5000).select(F.lit(0).cast("long").alias("forest"), F.col("id").alias("ship_id"),
                                   F.rand(1).alias("x"))
    nodes = forest.fit(big, ["x"], trees=20)
    assert nodes["tree"].nunique() == 20 and set(nodes["sample_size"]) == {256}
