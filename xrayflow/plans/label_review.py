"""Finding labels that the scores of trained classifiers speak against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.columns import has_logits, softmax
from xrayflow.operators.scores import NUM_CLASSES, distinct_scores
from xrayflow.plans.common import output_folder, stage
from xrayflow.tables import read_table

# Probabilities closer than this are equal.
TIE = 1e-9


def find_label_errors(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Bone images whose evaluation scores clearly favour another class than their label.

    A class is clearly favoured if its mean probability over the image's scores reaches what images of that
    class get on average, and exceeds that of the label. Images scored under different labels are left
    out. Scores are averaged before they meet in one task, so an image with very many does no harm."""
    usable = ((F.col("split") == "eval") & F.col("label_id").between(0, NUM_CLASSES - 1) & has_logits(F.col("logits"), NUM_CLASSES)
              & F.forall("logits", lambda x: x.isNotNull()))
    scores = distinct_scores(read_table(spark, tables, "class_logits").where(usable).select("score_id", "image_path", "label_id", "logits"))
    means = F.array(*[F.avg(F.get("p", F.lit(c))) for c in range(NUM_CLASSES)])
    images = stage(scores.select("image_path", "label_id", softmax(F.col("logits")).alias("p")).groupBy("image_path")
                   .agg(F.count(F.lit(1)).alias("n_scores"), F.min("label_id").alias("label_id"), F.max("label_id").alias("_last"), means.alias("p"))
                   .where("label_id = _last").select("image_path", "n_scores", "label_id", "p", F.get("p", F.col("label_id").cast("int")).alias("label_prob")),
                   f"{output_folder(spark, output, 'label_errors')}/images")
    # At most one row per class.
    usual = {r.label_id: r.usual for r in images.groupBy("label_id").agg(F.avg("label_prob").alias("usual")).collect()}
    reached = F.zip_with("p", F.array(*[F.lit(usual.get(c)).cast("double") for c in range(NUM_CLASSES)]), lambda p, t: F.when(p >= t - TIE, p))
    favoured = images.withColumn("_over", F.transform(reached, lambda p: F.when(p > F.col("label_prob") + TIE, p))).withColumn("_best", F.array_max("_over"))
    suggested = F.array_position(F.transform("_over", lambda p: F.coalesce(p >= F.col("_best") - TIE, F.lit(False))), True) - 1
    return (favoured.where("_best is not null").withColumn("suggested_id", suggested.cast("bigint"))
            .select("image_path", "n_scores", "label_id", "suggested_id", "label_prob", F.get("p", F.col("suggested_id").cast("int")).alias("suggested_prob")))


FIND_LABEL_ERRORS_SQL = """
WITH s AS (SELECT * FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
e AS (SELECT image_path, label_id, list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE)) AS e
      FROM s WHERE split = 'eval' AND label_id BETWEEN 0 AND 13 AND len(logits) = 14 AND len(list_filter(logits, lambda x: x IS NULL)) = 0),
c AS (SELECT image_path, label_id, unnest(range(14)) AS c, unnest(e) / list_sum(e) AS p FROM e),
i AS (SELECT image_path, c, min(label_id) AS label_id, count(*) AS n, avg(p) AS p FROM c GROUP BY image_path, c HAVING min(label_id) = max(label_id)),
o AS (SELECT image_path, label_id, p AS own FROM i WHERE c = label_id),
t AS (SELECT label_id AS c, avg(own) AS usual FROM o GROUP BY label_id),
f AS (SELECT i.*, own, max(p) OVER (PARTITION BY image_path) AS best FROM i JOIN t USING (c) JOIN o USING (image_path)
      WHERE p >= usual - 1e-9 AND p > own + 1e-9)
SELECT image_path, n::BIGINT AS n_scores, label_id, c::BIGINT AS suggested_id, own AS label_prob, p AS suggested_prob
FROM f WHERE p >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY image_path ORDER BY c) = 1
"""
