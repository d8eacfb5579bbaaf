"""Operators over the chest label manifest and 15-finding scores.

The manifest may repeat rows and may give one image differing rows. An image has usable
truth when all its rows are identical and its ``finding_labels`` splits on ``|`` into
known finding names only (untrimmed, case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrayflow.functions.columns import safe_ratio, sigmoid, sigmoid_cross_entropy
from xrayflow.operators import labels as L


def manifest_versions(manifest: DataFrame) -> DataFrame:
    """Per image: ``n_rows``, ``n_versions`` (distinct rows, nulls equal) and one version's columns.

    Repeated rows are combined on the map side before the first shuffle and the distinct
    versions again before the second, so an image repeated very often reaches one task as
    a handful of versions, not as all of its copies.
    """
    others = [c for c in manifest.columns if c != "image_index"]
    counted = manifest.groupBy(*manifest.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (counted.groupBy("image_index")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 *[F.first(c).alias(c) for c in others],
                 F.min(F.col("finding_labels").isNotNull() & (F.col("finding_labels") != "")).alias("_all_filled"),
                 F.collect_set(F.col("finding_labels")).alias("_label_texts")))


def labels_ok(label_texts: Column, all_filled: Column, names: list[str]) -> Column:
    """Every row's label text is non-null, non-empty and names known findings only."""
    return F.coalesce(all_filled, F.lit(False)) & F.forall(
        label_texts, lambda t: L.labels_known(L.split_labels(t), names))


def finding_truth(manifest: DataFrame, names: list[str]) -> DataFrame:
    """Images with usable truth: ``image_index``, ``view_position``, ``patient_id``, ``follow_up`` and ``y``, one
    float per finding."""
    v = manifest_versions(manifest)
    ok = (F.col("n_versions") == 1) & labels_ok(F.col("_label_texts"), F.col("_all_filled"), names)
    return v.where(ok).select("image_index", "view_position", "patient_id", "follow_up",
                              L.multi_hot(L.split_labels(F.col("finding_labels")), names).alias("y"))


def finding_cells(scores_with_truth: DataFrame, n_findings: int) -> DataFrame:
    """One row per score and finding: ``run_id``, finding id ``i``, logit ``z`` and whether it is true, ``pos``."""
    return (scores_with_truth
            .select("run_id", F.posexplode(F.arrays_zip(F.col("logits").alias("z"), F.col("y").alias("t"))).alias("i", "c"))
            .where(F.col("i") < n_findings)
            .select("run_id", "i", F.col("c.z").cast("double").alias("z"), (F.col("c.t") == 1.0).alias("pos")))


def multilabel_counts(scores_with_truth: DataFrame) -> DataFrame:
    """Pooled cell counts per run: n_cells, correct, tp, fp, fn and summed sigmoid loss."""
    cells = scores_with_truth.select(
        "run_id", F.explode(F.arrays_zip(F.col("logits").alias("z"), F.col("y").alias("t"))).alias("c"))
    z = F.col("c.z").cast("double")
    t = F.col("c.t").cast("double")
    pred = sigmoid(z) >= 0.5
    truth = t == 1.0
    return (cells.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.count_if(pred == truth).alias("correct"),
                 F.count_if(pred & truth).alias("tp"),
                 F.count_if(pred & ~truth).alias("fp"),
                 F.count_if(~pred & truth).alias("fn"),
                 F.sum(sigmoid_cross_entropy(z, t)).alias("loss_sum")))


def multilabel_metrics(counts: DataFrame) -> DataFrame:
    return counts.select("run_id", "n_cells",
                         safe_ratio(F.col("correct"), F.col("n_cells")).alias("accuracy"),
                         safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                         safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))
