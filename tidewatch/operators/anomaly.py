"""Anomaly detection over the ship summary: scaling, scoring, flagging and explaining.

The main forest scores every ship on its standardised features; ships whose
rounded decision value is negative are flagged.  Each flagged ship is then
explained by one single-feature forest per feature, fitted on the flagged
ships only: the feature with the lowest decision value names the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import round3
from tidewatch.operators import forest
from tidewatch.sources.tables import stored

FEATURES = ["total_hours_avail", "max_time_gap", "destination_count", "true_heading_is511_count"]

# Indicator blocks of the optional categorical inputs: tanker type codes 80..89
# and position fix type codes 0..15.
TYPE_CODES = list(range(80, 90))
FIX_TYPE_CODES = list(range(0, 16))
INDICATOR_NAMES = [f"type_{c}" for c in TYPE_CODES] + [f"fix_type_{c}" for c in FIX_TYPE_CODES]


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Z-scores with the population deviation; a constant column becomes 0.

    The means and deviations are one row, brought to the driver as literals.
    """
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c).cast("double")
        if mean is None or sd is None or sd == 0:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(mean)) / F.lit(sd)).alias(c))
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, *out)


def one_hot(summary: DataFrame) -> DataFrame:
    """``features``: 26 indicators, type 80..89 then fix_type 0..15; NULL or other codes give zeros."""
    ind = ([F.when(F.col("type") == c, 1).otherwise(0).cast("long") for c in TYPE_CODES]
           + [F.when(F.col("fix_type") == c, 1).otherwise(0).cast("long") for c in FIX_TYPE_CODES])
    return summary.select("ship_id", F.array(*ind).alias("features"))


def indicator_columns(summary: DataFrame) -> list[Column]:
    return ([F.when(F.col("type") == c, 1.0).otherwise(0.0).alias(f"type_{c}") for c in TYPE_CODES]
            + [F.when(F.col("fix_type") == c, 1.0).otherwise(0.0).alias(f"fix_type_{c}")
               for c in FIX_TYPE_CODES])


def scores(features: DataFrame, cols: list[str], seed: int, trees: int = 100,
           contamination: float = 0.1) -> DataFrame:
    """Unrounded decision value ``anomaly`` of every row, from one forest over ``cols``."""
    df = features.select(F.lit(0).cast("long").alias("forest"), "ship_id", *cols)
    nodes = forest.fit(df, cols, trees=trees, seed=seed)
    return forest.decision(forest.score(df, nodes, cols), contamination).select("ship_id", *cols, "anomaly", "score")


def feature_decisions(flagged: DataFrame, cols: list[str], seed: int, trees: int = 100,
                      contamination: float = 0.1) -> DataFrame:
    """Per flagged ship, the decision value of one single-feature forest per column.

    All the single-feature forests are fitted together: each row is unpivoted
    in one pass into ``(forest = column index, ship_id, x)`` rows, and every
    forest sees only its own column.  Returns ``ship_id`` plus ``a_<column>`` per column.
    """
    stacked = flagged.select("ship_id", F.inline(F.array(*[
        F.struct(F.lit(i).cast("long").alias("forest"), F.col(c).cast("double").alias("x"))
        for i, c in enumerate(cols)]))).select("forest", "ship_id", "x")
    nodes = forest.fit(stacked, ["x"], trees=trees, seed=seed + 1)
    dec = forest.decision(forest.score(stacked, nodes, ["x"]), contamination)
    return dec.groupBy("ship_id").agg(*[
        F.max(F.when(F.col("forest") == i, F.col("anomaly"))).alias(f"a_{c}") for i, c in enumerate(cols)])


def reason(cols: list[str]) -> Column:
    """``a_<feature>`` with the lowest decision value, ties to the earlier feature."""
    cands = F.array(*[F.struct(F.col(f"a_{c}").alias("v"), F.lit(i).alias("i"), F.lit(f"a_{c}").alias("n"))
                      for i, c in enumerate(cols)])
    return F.array_min(cands).getField("n")


def detect(features: DataFrame, cols: list[str], seed: int, trees: int = 100,
           contamination: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Flag and explain: returns ``(flagged, per_feature)``.

    ``flagged`` has ship_id, anomaly (rounded, < 0) and anomaly_prob_reason;
    ``per_feature`` the unrounded single-feature decision values behind the
    reasons.  Both are empty when no ship is flagged.
    """
    scored = scores(features, cols, seed, trees, contamination)
    flagged = stored(scored.withColumn("anomaly", round3(F.col("anomaly"))).where(F.col("anomaly") < 0), "flagged_ships")
    if flagged.isEmpty():
        spark = features.sparkSession
        empty = spark.createDataFrame([], "ship_id bigint, anomaly double, anomaly_prob_reason string")
        per = spark.createDataFrame([], "ship_id bigint, " + ", ".join(f"a_{c} double" for c in cols))
        return empty, per
    per_feature = stored(feature_decisions(flagged, cols, seed, trees, contamination), "feature_decisions")
    out = (flagged.select("ship_id", "anomaly").join(per_feature, "ship_id", "inner")
           .select("ship_id", "anomaly", reason(cols).alias("anomaly_prob_reason")))
    return out, per_feature
