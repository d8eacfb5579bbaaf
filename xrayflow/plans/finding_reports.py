"""Reports per chest finding: accuracy, best thresholds, and changes from image to image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.columns import safe_ratio, sigmoid
from xrayflow.operators import findings as FD
from xrayflow.operators.ordering import earlier_rows
from xrayflow.plans.chest import TRUTH_SQL, finding_names, image_truth, scores_with_truth
from xrayflow.plans.common import output_folder, stage
from xrayflow.tables import read_table


def _named(names: list[str], i: str = "i") -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.col(i) + 1).alias("finding")


def finding_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and finding: scores, true ones, and accuracy, precision and recall at probability 0.5.

    Only scores of images with usable truth count. The mean accuracy of a run's findings is the
    accuracy pooled over all of them."""
    names = finding_names(spark, tables)
    pred, pos = sigmoid(F.col("z")) >= 0.5, F.col("pos")
    counts = (FD.finding_cells(scores_with_truth(spark, tables), len(names)).groupBy("run_id", "i")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(pos).alias("n_pos"), F.count_if(pred == pos).alias("hits"),
                   F.count_if(pred & pos).alias("tp"), F.count_if(pred).alias("chosen")))
    return counts.select("run_id", _named(names), "n", "n_pos", safe_ratio(F.col("hits"), F.col("n")).alias("accuracy"),
                         safe_ratio(F.col("tp"), F.col("chosen")).alias("precision"),
                         safe_ratio(F.col("tp"), F.col("n_pos")).alias("recall"))


_CELLS_SQL = f"""
WITH t AS ({TRUTH_SQL}),
d AS (SELECT label_id, label_name FROM label_dictionary WHERE scheme = 'findings'),
c AS (SELECT s.run_id, unnest(range(15)) AS i, unnest(s.logits)::DOUBLE AS z, unnest(t.y) = 1 AS pos
      FROM finding_scores s JOIN t USING (image_index))
"""

FINDING_ACCURACY_SQL = _CELLS_SQL + """
SELECT run_id, label_name AS finding, count(*)::BIGINT AS n, count(*) FILTER (WHERE pos)::BIGINT AS n_pos,
       avg(((z >= 0) = pos)::INT)::DOUBLE AS accuracy,
       coalesce(count(*) FILTER (WHERE pos AND z >= 0) / nullif(count(*) FILTER (WHERE z >= 0), 0), 0)::DOUBLE AS precision,
       coalesce(count(*) FILTER (WHERE pos AND z >= 0) / nullif(count(*) FILTER (WHERE pos), 0), 0)::DOUBLE AS recall
FROM c JOIN d ON d.label_id = c.i GROUP BY run_id, label_name
"""


def finding_thresholds(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per run and finding: the logit threshold with the best F1, beside the F1 at probability 0.5.

    Scores are reduced to counts per distinct logit. The counts at and above each logit are running
    totals over ranges of logits, so a run that holds most scores is swept by many tasks."""
    names = finding_names(spark, tables)
    pos = F.col("pos")
    values = stage(FD.finding_cells(scores_with_truth(spark, tables), len(names)).groupBy("run_id", "i", (-F.col("z")).alias("fall"))
                   .agg(F.count_if(pos).alias("p"), F.count(F.lit(1)).alias("n")),
                   f"{output_folder(spark, output, 'finding_thresholds')}/values")
    chosen = F.col("fall") <= 0
    totals = values.groupBy("run_id", "i").agg(F.sum("p").alias("n_pos"), F.sum(F.when(chosen, F.col("p")).otherwise(0)).alias("tp0"),
                                               F.sum(F.when(chosen, F.col("n")).otherwise(0)).alias("chosen0"))
    swept = earlier_rows(values, ["run_id", "i"], ["fall"], totals={"p_above": F.col("p"), "n_above": F.col("n")})
    tp, picked = F.col("p_above") + F.col("p"), F.col("n_above") + F.col("n")
    f1 = lambda tp, picked: 2 * tp / (picked + F.col("n_pos"))
    rows = swept.join(totals.select("run_id", "i", "n_pos"), ["run_id", "i"]).where("n_pos > 0")
    best = rows.groupBy("run_id", "i").agg(F.max(F.struct(f1(tp, picked).alias("f1"), (-F.col("fall")).alias("threshold"),
                                                          tp.alias("tp"), picked.alias("picked"))).alias("b"))
    return totals.join(best, ["run_id", "i"], "left").select(
        "run_id", _named(names), "n_pos", "b.threshold", "b.f1", (F.col("b.tp") / F.col("b.picked")).alias("precision"),
        (F.col("b.tp") / F.when(F.col("n_pos") > 0, F.col("n_pos"))).alias("recall"),
        F.when(F.col("n_pos") > 0, f1(F.col("tp0"), F.col("chosen0"))).alias("default_f1"))


FINDING_THRESHOLDS_SQL = _CELLS_SQL + """
, v AS (SELECT run_id, i, z, sum(sum(pos::INT)) OVER w AS tp, sum(count(*)) OVER w AS picked
        FROM c GROUP BY run_id, i, z WINDOW w AS (PARTITION BY run_id, i ORDER BY z DESC)),
n AS (SELECT run_id, i, count(*) FILTER (WHERE pos)::BIGINT AS n_pos, count(*) FILTER (WHERE pos AND z >= 0) AS tp0,
             count(*) FILTER (WHERE z >= 0) AS picked0 FROM c GROUP BY run_id, i),
b AS (SELECT v.*, n.n_pos, 2 * tp / (picked + n_pos) AS f1 FROM v JOIN n USING (run_id, i) WHERE n_pos > 0
      QUALIFY row_number() OVER (PARTITION BY run_id, i ORDER BY f1 DESC, z DESC) = 1)
SELECT n.run_id, d.label_name AS finding, n.n_pos, b.z AS threshold, b.f1::DOUBLE AS f1, (b.tp / b.picked)::DOUBLE AS precision,
       (b.tp / b.n_pos)::DOUBLE AS recall, CASE WHEN n.n_pos > 0 THEN 2 * tp0 / (picked0 + n.n_pos) END::DOUBLE AS default_f1
FROM n JOIN d ON d.label_id = n.i LEFT JOIN b USING (run_id, i)
"""


def image_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Images with usable truth as sequences per patient: ``patient_id``, ``follow_up``, ``image_index``, ``y``.

    Rows without patient or follow-up number belong to no sequence."""
    return (image_truth(spark, tables).where("patient_id is not null and follow_up is not null")
            .select("patient_id", "follow_up", "image_index", "y"))


def finding_progression(spark: SparkSession, tables: str) -> DataFrame:
    """How often each finding appears, persists or resolves between neighbouring images of a patient."""
    names = finding_names(spark, tables)
    pairs = earlier_rows(image_sequences(spark, tables), ["patient_id"], ["follow_up", "image_index"], last=["y"])
    cells = (pairs.where("_previous is not null")
             .select(F.posexplode(F.arrays_zip(F.col("_previous.y").alias("old"), F.col("y").alias("new"))).alias("i", "c")))
    old, new = F.col("c.old") == 1.0, F.col("c.new") == 1.0
    counts = cells.groupBy("i").agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(new & ~old).alias("appeared"),
                                    F.count_if(new & old).alias("persisted"), F.count_if(old & ~new).alias("resolved"))
    every = spark.range(len(names)).select(F.col("id").cast("int").alias("i"))
    return every.join(counts, "i", "left").fillna(0).select(_named(names), "n_pairs", "appeared", "persisted", "resolved")


FINDING_PROGRESSION_SQL = f"""
WITH t AS ({TRUTH_SQL}),
s AS (SELECT patient_id, y, lag(y) OVER (PARTITION BY patient_id ORDER BY follow_up, image_index) AS before
      FROM t WHERE patient_id IS NOT NULL AND follow_up IS NOT NULL),
c AS (SELECT unnest(range(15)) AS i, unnest(y) = 1 AS new, unnest(before) = 1 AS old FROM s WHERE before IS NOT NULL)
SELECT label_name AS finding, count(i)::BIGINT AS n_pairs, count(*) FILTER (WHERE new AND NOT old)::BIGINT AS appeared,
       count(*) FILTER (WHERE new AND old)::BIGINT AS persisted, count(*) FILTER (WHERE old AND NOT new)::BIGINT AS resolved
FROM label_dictionary LEFT JOIN c ON c.i = label_id WHERE scheme = 'findings' GROUP BY label_name
"""
