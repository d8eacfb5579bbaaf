"""Comparing how well two scoring runs rank the same chest images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.operators.ordering import earlier_rows
from xrayflow.plans.chest import TRUTH_SQL, finding_names, image_truth
from xrayflow.plans.common import output_folder, stage
from xrayflow.tables import read_table


def _shared_scores(spark: SparkSession, tables: str) -> DataFrame:
    """``run_a``, ``run_b``, finding ``i``, both logits and ``pos`` for every image that two runs scored."""
    scores = read_table(spark, tables, "finding_scores").groupBy("run_id", "image_index").agg(
        F.max(F.struct("scored_at", "score_id", "logits")).alias("s")).select("image_index", "run_id", "s.logits")
    first = scores.join(image_truth(spark, tables).select("image_index", "y"), "image_index").select(
        "image_index", "y", F.col("run_id").alias("run_a"), F.col("logits").alias("a"))
    second = scores.select("image_index", F.col("run_id").alias("run_b"), F.col("logits").alias("b"))
    return (first.join(second, "image_index").where("run_a < run_b")
            .select("run_a", "run_b", F.posexplode(F.arrays_zip("a", "b", "y")).alias("i", "c"))
            .select("run_a", "run_b", "i", F.col("c.a").cast("double").alias("a"), F.col("c.b").cast("double").alias("b"), (F.col("c.y") == 1.0).alias("pos")))


def compare_chest_runs(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per pair of runs and finding: the area under the ROC curve of each run on the images both scored, and
    the standard error of the difference.

    The error follows from how much each image's share of won comparisons differs between the runs. These
    shares come from running counts over ranges of logits, so no two images are compared one by one and no
    task holds all images of a run."""
    names = finding_names(spark, tables)
    keys = ["run_a", "run_b", "i"]
    # Images with equal logits under both runs count together.
    cells = stage(_shared_scores(spark, tables).groupBy(*keys, "a", "b").agg(F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("q")),
                  f"{output_folder(spark, output, 'run_comparison')}/cells")
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("z")) for s in ("a", "b")])).alias("s")
    values = cells.select(*keys, sides, "p", "q").groupBy(*keys, "s.side", "s.z").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    ranked = earlier_rows(values, [*keys, "side"], ["z"], totals={"p_below": F.col("p"), "q_below": F.col("q")})
    # Negatives that a positive with this logit beats, and positives at or below a negative with it.
    ranked = ranked.select(*keys, "side", "z", "p", "q", (F.col("q_below") + F.col("q") / 2).alias("beats"), (F.col("p_below") + F.col("p") / 2).alias("under"))
    wins = lambda side: F.sum(F.when(F.col("side") == side, F.col("p") * F.col("beats")))
    one_side = F.col("side") == "a"
    groups = ranked.groupBy(*keys).agg(F.sum(F.when(one_side, F.col("p"))).alias("n_pos"), F.sum(F.when(one_side, F.col("q"))).alias("n_neg"),
                                       wins("a").alias("wins_a"), wins("b").alias("wins_b"))
    pairs = F.col("n_pos").cast("double") * F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("n_neg"))
    groups = groups.select(*keys, "n_pos", "n_neg", (F.col("wins_a") / pairs).alias("auc_a"), (F.col("wins_b") / pairs).alias("auc_b"))
    joined = cells
    for side in ("a", "b"):
        joined = joined.join(ranked.where(F.col("side") == side).select(*keys, F.col("z").alias(side), F.col("beats").alias(f"beats_{side}"),
                                                                       F.col("under").alias(f"under_{side}")), [*keys, side])
    # Over positives as over negatives, the mean difference is that of the areas.
    gap = F.col("auc_b") - F.col("auc_a")
    d = (F.col("beats_b") - F.col("beats_a")) / F.col("n_neg") - gap
    e = (F.col("under_a") - F.col("under_b")) / F.col("n_pos") - gap
    usable = groups.where("n_pos > 1 and n_neg > 1")
    errors = joined.join(usable, keys).groupBy(*keys).agg(
        F.sqrt(F.sum(F.col("p") * d * d / (F.col("n_pos") - 1) / F.col("n_pos") + F.col("q") * e * e / (F.col("n_neg") - 1) / F.col("n_neg"))).alias("diff_se"))
    return groups.join(errors, keys, "left").select(
        "run_a", "run_b", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1).alias("finding"), "n_pos", "n_neg", "auc_a", "auc_b", "diff_se")


COMPARE_CHEST_RUNS_SQL = f"""
WITH t AS ({TRUTH_SQL}),
s AS (SELECT run_id, image_index, logits, y FROM finding_scores JOIN t USING (image_index)
      QUALIFY row_number() OVER (PARTITION BY run_id, image_index ORDER BY scored_at DESC, score_id DESC) = 1),
c AS (SELECT a.run_id AS run_a, b.run_id AS run_b, image_index, unnest(range(15)) AS i, unnest(a.logits) AS a, unnest(b.logits) AS b, unnest(a.y) = 1 AS pos
      FROM s a JOIN s b USING (image_index) WHERE a.run_id < b.run_id),
w AS (SELECT p.run_a, p.run_b, p.i, p.image_index AS p, q.image_index AS q,
             (p.a > q.a)::INT + (p.a = q.a)::INT / 2 AS a, (p.b > q.b)::INT + (p.b = q.b)::INT / 2 AS b
      FROM c p JOIN c q ON p.run_a = q.run_a AND p.run_b = q.run_b AND p.i = q.i AND p.pos AND NOT q.pos),
d AS (SELECT run_a, run_b, i, var_samp(d) / count(*) AS v FROM (SELECT run_a, run_b, i, avg(b - a) AS d FROM w GROUP BY run_a, run_b, i, p) GROUP BY ALL HAVING count(*) > 1),
e AS (SELECT run_a, run_b, i, var_samp(e) / count(*) AS v FROM (SELECT run_a, run_b, i, avg(b - a) AS e FROM w GROUP BY run_a, run_b, i, q) GROUP BY ALL HAVING count(*) > 1),
u AS (SELECT run_a, run_b, i, avg(a) AS auc_a, avg(b) AS auc_b FROM w GROUP BY ALL),
n AS (SELECT run_a, run_b, i, count(*) FILTER (WHERE pos)::BIGINT AS n_pos, count(*) FILTER (WHERE NOT pos)::BIGINT AS n_neg FROM c GROUP BY ALL)
SELECT run_a, run_b, label_name AS finding, n_pos, n_neg, auc_a, auc_b, sqrt(d.v + e.v) AS diff_se
FROM n JOIN label_dictionary l ON scheme = 'findings' AND label_id = i LEFT JOIN u USING (run_a, run_b, i)
LEFT JOIN d USING (run_a, run_b, i) LEFT JOIN e USING (run_a, run_b, i)
"""
