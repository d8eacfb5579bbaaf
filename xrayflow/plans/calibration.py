"""Calibration of class scores: one confidence scale per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.columns import has_logits, softmax_cross_entropy
from xrayflow.plans.common import output_folder, stage
from xrayflow.tables import read_table

NUM_CLASSES = 14
LARGEST_SCALE = 100.0
# A scale is good enough when its mean loss is provably this close to the smallest one.
TOLERANCE = 5e-7
# Scales tried per pass over the scores; each pass narrows the search to the gap between two of them.
TRIED = 15
MAX_PASSES = 60


def _slope(z: Column, label: Column, b: Column) -> Column:
    """Derivative of the softmax loss of logits ``b * z`` with respect to ``b``: the mean logit under their
    softmax minus the true one."""
    top = F.array_max(z)
    # ``b`` is not negative, so the largest logit stays the largest.
    sums = F.aggregate(F.zip_with(z, F.array_repeat(F.struct(top.alias("top"), b.alias("b")), F.size(z)),
                                  lambda x, r: F.struct((x - r["top"]).alias("d"), F.exp(r["b"] * (x - r["top"])).alias("e"))),
                       F.struct(F.lit(0.0).alias("d"), F.lit(0.0).alias("e")),
                       lambda acc, x: F.struct((acc["d"] + x["d"] * x["e"]).alias("d"), (acc["e"] + x["e"]).alias("e")))
    return sums["d"] / sums["e"] + top - F.element_at(z, (label + 1).cast("int"))


def confidence_scales(scores: DataFrame, folder: str) -> DataFrame:
    """``(run_id, scale, loss)``: the factor between 0 and 100 on the logits of ``scores (run_id, label_id, z)``
    that minimises the mean softmax loss of each run.

    The mean loss is convex in the factor, so the sign of its slope tells on which side the minimum lies,
    and slope times distance bounds what is left to gain. All runs are searched in the same passes, which
    end when every run's bound is below the tolerance; only one small row per run is kept between them."""
    grid = F.transform(F.sequence(F.lit(0), F.lit(TRIED + 1)), lambda k: k / F.lit(TRIED + 1.0))
    # The first pass looks closest at small factors, which logits in the thousands need.
    tried = F.when(F.col("first"), F.transform(grid, lambda s: F.when(s == 1, F.col("high")).otherwise(F.pow(s, F.lit(6.0)) * F.col("high")))
                   ).otherwise(F.transform(grid, lambda s: F.col("low") + s * (F.col("high") - F.col("low"))))
    # 1 is always tried, so no run ends up worse than it was.
    tried = F.when(F.col("first"), F.array_append(tried, F.lit(1.0))).otherwise(tried)
    state = scores.select("run_id").distinct().select(
        "run_id", F.lit(0.0).alias("low"), F.lit(LARGEST_SCALE).alias("high"), F.lit(True).alias("first"),
        F.lit(None).cast("struct<loss:double,scale:double>").alias("best"), F.lit(False).alias("done"))
    for step in range(MAX_PASSES):
        state = stage(state, f"{folder}/pass-{step:02d}")
        if not state.where("not done").limit(1).count():
            break
        asked = state.where("not done").select("run_id", F.explode(tried).alias("b"))
        scaled = F.zip_with("z", F.array_repeat("b", F.size("z")), lambda x, b: x * b)
        points = (scores.join(asked, "run_id")
                  .select("run_id", "b", softmax_cross_entropy(scaled, F.col("label_id")).alias("loss"), _slope(F.col("z"), F.col("label_id"), F.col("b")).alias("slope"))
                  .groupBy("run_id", "b").agg(F.avg("loss").alias("loss"), F.avg("slope").alias("slope")))
        found = points.groupBy("run_id").agg(
            F.min(F.struct("loss", F.col("b").alias("scale"))).alias("seen"),
            F.max(F.when(F.col("slope") <= 0, F.struct("b", "slope"))).alias("left"),
            F.min(F.when(F.col("slope") > 0, F.struct("b", "slope"))).alias("right"))
        low, high = F.coalesce("left.b", "low"), F.coalesce("right.b", "high")
        width = high - low
        # The minimum lies between the two: neither end is higher above it than its slope times the width.
        gain = F.least(F.coalesce(-F.col("left.slope") * width, F.lit(0.0)), F.coalesce(F.col("right.slope") * width, F.lit(0.0)))
        best = F.when(F.col("best").isNull() | (F.col("seen.loss") < F.col("best.loss")), F.col("seen")).otherwise(F.col("best"))
        state = state.join(found, "run_id", "left").select(
            "run_id", F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"), F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"),
            F.lit(False).alias("first"), F.when(F.col("done"), F.col("best")).otherwise(best).alias("best"),
            (F.col("done") | (gain <= TOLERANCE) | (width <= F.lit(1e-15) * high)).alias("done"))
    return state.select("run_id", "best.scale", "best.loss")


def calibrate_scores(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per run, the factor on its evaluation logits that makes their probabilities fit best, with the mean
    softmax loss before and after. Redelivered copies of a score count once."""
    out = output_folder(spark, output, "calibration")
    usable = (F.col("split") == "eval") & F.col("label_id").between(0, NUM_CLASSES - 1) & has_logits(F.col("logits"), NUM_CLASSES)
    scores = stage(read_table(spark, tables, "class_logits").where(usable & F.forall("logits", lambda x: x.isNotNull()))
                   .select("score_id", "run_id", "label_id", F.col("logits").cast("array<double>").alias("z")).distinct(), f"{out}/scores")
    before = scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(softmax_cross_entropy(F.col("z"), F.col("label_id"))).alias("loss_before"))
    return before.join(confidence_scales(scores, out), "run_id").select("run_id", "n", "scale", "loss_before", F.col("loss").alias("loss_after"))
