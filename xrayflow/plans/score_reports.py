"""Reports over the 14-class score log ``class_logits`` written during training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrayflow.functions.columns import argmax, has_logits, max_softmax, softmax
from xrayflow.operators import labels as L
from xrayflow.operators import scores as S
from xrayflow.tables import read_table

_BY_RUN_SPLIT = ["run_id", "split"]

# Distinct scores with a label in 0..13 and 14 logits, with prediction and loss (DuckDB).
LABELLED_SCORES_SQL = """
WITH s AS (
  SELECT * FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1
), v AS (
  SELECT *, list_position(logits, list_max(logits)) - 1 AS pred, list_max(logits)::DOUBLE AS m
  FROM s WHERE logits IS NOT NULL AND len(logits) = 14 AND label_id BETWEEN 0 AND 13
)
SELECT *, m + ln(list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - m))))
          - logits[label_id + 1]::DOUBLE AS loss,
       (pred = label_id) AS correct
FROM v
"""


def _labelled(spark: SparkSession, tables: str, *extra: str) -> DataFrame:
    """Labelled distinct scores carrying only run, split and the ``extra`` columns."""
    return S.labelled_scores(read_table(spark, tables, "class_logits"), columns=("run_id", "split", *extra))


def accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Share of scores whose predicted class equals the label, per run and split."""
    return S.accuracy_by(_labelled(spark, tables), _BY_RUN_SPLIT)


ACCURACY_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL})
SELECT run_id, split, count(*)::BIGINT AS n, avg(correct::INT)::DOUBLE AS accuracy FROM t GROUP BY ALL
"""


def precision_recall_report(spark: SparkSession, tables: str, positive_label: int | None = None) -> DataFrame:
    """Precision and recall per run and split, any non-zero class id counting as positive,
    or only ``positive_label`` when given (one versus rest)."""
    return S.precision_recall_by(_labelled(spark, tables), _BY_RUN_SPLIT, positive_label)


PRECISION_RECALL_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}), c AS (
  SELECT run_id, split,
         count(*) FILTER (WHERE label_id <> 0 AND pred <> 0)::BIGINT AS tp,
         count(*) FILTER (WHERE label_id = 0 AND pred <> 0)::BIGINT AS fp,
         count(*) FILTER (WHERE label_id <> 0 AND pred = 0)::BIGINT AS fn
  FROM t GROUP BY ALL)
SELECT run_id, split, tp, fp, fn,
       coalesce(tp / nullif(tp + fp, 0), 0)::DOUBLE AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0)::DOUBLE AS recall
FROM c
"""

# The same with one class positive; ``$positive_label`` is filled in with string.Template.
PRECISION_RECALL_ONE_VS_REST_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}), c AS (
  SELECT run_id, split,
         count(*) FILTER (WHERE label_id = $positive_label AND pred = $positive_label)::BIGINT AS tp,
         count(*) FILTER (WHERE label_id <> $positive_label AND pred = $positive_label)::BIGINT AS fp,
         count(*) FILTER (WHERE label_id = $positive_label AND pred <> $positive_label)::BIGINT AS fn
  FROM t GROUP BY ALL)
SELECT run_id, split, tp, fp, fn,
       coalesce(tp / nullif(tp + fp, 0), 0)::DOUBLE AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0)::DOUBLE AS recall
FROM c
"""


def per_class_accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy within each true class and its unweighted mean, per run and split."""
    return S.per_class_accuracy_by(_labelled(spark, tables), _BY_RUN_SPLIT)


PER_CLASS_ACCURACY_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}), c AS (
  SELECT run_id, split, label_id, count(*)::BIGINT AS n, avg(correct::INT)::DOUBLE AS class_accuracy
  FROM t GROUP BY ALL)
SELECT *, avg(class_accuracy) OVER (PARTITION BY run_id, split) AS mean_per_class FROM c
"""


def softmax_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Mean softmax cross-entropy of the scores against their labels, per run and split."""
    return S.loss_by(_labelled(spark, tables), _BY_RUN_SPLIT)


SOFTMAX_LOSS_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL})
SELECT run_id, split, count(*)::BIGINT AS n, avg(loss) AS loss FROM t GROUP BY ALL
"""


def confusion_matrix_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of true against predicted class per run and split."""
    return S.confusion_by(_labelled(spark, tables), _BY_RUN_SPLIT)


CONFUSION_MATRIX_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL})
SELECT run_id, split, label_id, pred::BIGINT AS pred, count(*)::BIGINT AS n FROM t GROUP BY ALL
"""


def run_epoch_metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count, accuracy and mean loss per run, split and epoch, for learning curves."""
    return S.epoch_metrics(_labelled(spark, tables, "epoch"))


RUN_EPOCH_METRICS_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL})
SELECT run_id, split, epoch, count(*)::BIGINT AS n, avg(correct::INT)::DOUBLE AS accuracy, avg(loss) AS loss
FROM t GROUP BY ALL
"""


def best_epoch_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per run, the evaluation epoch with the highest accuracy, with its count and loss."""
    metrics = S.epoch_metrics(_labelled(spark, tables, "epoch")).where(F.col("split") == "eval")
    return S.best_epoch(metrics).select("run_id", "epoch", "n", "accuracy", "loss")


BEST_EPOCH_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}), m AS (
  SELECT run_id, epoch, count(*)::BIGINT AS n, avg(correct::INT)::DOUBLE AS accuracy, avg(loss) AS loss
  FROM t WHERE split = 'eval' GROUP BY ALL)
SELECT run_id, epoch, n, accuracy, loss FROM m
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, loss ASC, epoch ASC) = 1
"""


def body_part_report(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy, positive rate and body-part accuracy per run, split and body part."""
    entries = L.scheme_entries(read_table(spark, tables, "label_dictionary"), "body_part")
    label_name = L.name_of(F.col("label_id"), entries)
    pred_name = L.name_of(F.col("pred"), entries)

    def part(name):
        return F.regexp_extract(name, r"^(.*)_[^_]*$", 1)

    scored = _labelled(spark, tables).select(
        "run_id", "split", "correct", part(label_name).alias("body_part"),
        label_name.endswith("_positive").alias("positive"),
        (part(label_name) == part(pred_name)).alias("same_part"))
    return (scored.groupBy("run_id", "split", "body_part")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.col("correct").cast("double")).alias("accuracy"),
                 F.avg(F.col("positive").cast("double")).alias("positive_rate"),
                 F.avg(F.col("same_part").cast("double")).alias("part_accuracy")))


BODY_PART_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}),
d AS (SELECT label_id, label_name, regexp_extract(label_name, '^(.*)_[^_]*$', 1) AS part
      FROM label_dictionary WHERE scheme = 'body_part')
SELECT t.run_id, t.split, dl.part AS body_part, count(*)::BIGINT AS n,
       avg(t.correct::INT)::DOUBLE AS accuracy,
       avg((dl.label_name LIKE '%\\_positive' ESCAPE '\\')::INT)::DOUBLE AS positive_rate,
       avg((dl.part = dp.part)::INT)::DOUBLE AS part_accuracy
FROM t JOIN d dl ON dl.label_id = t.label_id JOIN d dp ON dp.label_id = t.pred
GROUP BY ALL
"""


def running_metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative accuracy, precision and recall of each run's training scores by batch."""
    scored = _labelled(spark, tables, "epoch", "batch_id").where(F.col("split") == "train")
    return S.running_metrics(scored)


RUNNING_METRICS_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}), u AS (
  SELECT run_id, epoch, batch_id, count(*) AS n, count(*) FILTER (WHERE correct) AS hits,
         count(*) FILTER (WHERE label_id <> 0 AND pred <> 0) AS tp,
         count(*) FILTER (WHERE label_id = 0 AND pred <> 0) AS fp,
         count(*) FILTER (WHERE label_id <> 0 AND pred = 0) AS fn
  FROM t WHERE split = 'train' GROUP BY ALL
), c AS (
  SELECT run_id, epoch, batch_id,
         sum(n) OVER w AS n, sum(hits) OVER w AS hits, sum(tp) OVER w AS tp,
         sum(fp) OVER w AS fp, sum(fn) OVER w AS fn
  FROM u WINDOW w AS (PARTITION BY run_id ORDER BY epoch, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, epoch, batch_id, n::BIGINT AS n,
       coalesce(hits / nullif(n, 0), 0)::DOUBLE AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0)::DOUBLE AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0)::DOUBLE AS recall
FROM c
"""


def predict_classes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted class and softmax probabilities of every distinct score."""
    return S.predictions(read_table(spark, tables, "class_logits"))


PREDICT_CLASSES_SQL = """
WITH s AS (SELECT score_id, logits FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
v AS (SELECT *, (logits IS NOT NULL AND len(logits) = 14) AS ok, list_max(logits)::DOUBLE AS m FROM s),
e AS (SELECT *, list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - m))) AS total FROM v)
SELECT score_id,
       CASE WHEN ok THEN (list_position(logits, list_max(logits)) - 1)::BIGINT END AS pred,
       CASE WHEN ok THEN list_transform(logits, lambda x: exp(x::DOUBLE - m) / total) END AS probs
FROM e
"""


def top_k_classes_report(spark: SparkSession, tables: str) -> DataFrame:
    """The two most probable classes of each score with their probabilities."""
    return S.top_k(read_table(spark, tables, "class_logits"), k=2)


TOP_K_CLASSES_SQL = """
WITH s AS (SELECT score_id, logits FROM class_logits WHERE logits IS NOT NULL AND len(logits) = 14
           QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
v AS (SELECT *, list_max(logits)::DOUBLE AS m FROM s),
e AS (SELECT score_id, unnest(range(14)) AS class_id, unnest(logits)::DOUBLE AS z, m FROM v),
p AS (SELECT score_id, class_id, exp(z - m) / sum(exp(z - m)) OVER (PARTITION BY score_id) AS prob FROM e)
SELECT score_id, rank::INT AS rank, class_id::BIGINT AS class_id, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY prob DESC, class_id ASC) AS rank FROM p)
WHERE rank <= 2
"""


def decode_labels_report(spark: SparkSession, tables: str) -> DataFrame:
    """Class names of the stored label ids and the predicted ids; ``UNK`` outside the dictionary."""
    entries = L.scheme_entries(read_table(spark, tables, "label_dictionary"), "body_part")
    z = F.col("logits")
    scores = S.distinct_scores(read_table(spark, tables, "class_logits").select("score_id", "label_id", "logits"))
    out = scores.select("score_id", "label_id", F.when(has_logits(z, S.NUM_CLASSES), argmax(z)).alias("pred"))
    return out.select("score_id", "label_id", L.name_of(F.col("label_id"), entries).alias("label_name"),
                      "pred", L.name_of(F.col("pred"), entries).alias("pred_name"))


DECODE_LABELS_SQL = """
WITH s AS (SELECT score_id, label_id, logits FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
v AS (SELECT score_id, label_id,
             CASE WHEN logits IS NOT NULL AND len(logits) = 14
                  THEN (list_position(logits, list_max(logits)) - 1)::BIGINT END AS pred FROM s),
d AS (SELECT label_id, label_name FROM label_dictionary WHERE scheme = 'body_part')
SELECT v.score_id, v.label_id,
       CASE WHEN v.label_id IS NULL THEN NULL ELSE coalesce(dl.label_name, 'UNK') END AS label_name,
       v.pred,
       CASE WHEN v.pred IS NULL THEN NULL ELSE coalesce(dp.label_name, 'UNK') END AS pred_name
FROM v LEFT JOIN d dl ON dl.label_id = v.label_id LEFT JOIN d dp ON dp.label_id = v.pred
"""


def one_hot_labels_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct score's class id as a 14-entry indicator vector."""
    s = S.distinct_scores(read_table(spark, tables, "class_logits").select("score_id", "label_id"))
    return s.select("score_id", "label_id", L.one_hot(F.col("label_id"), S.NUM_CLASSES).alias("one_hot"))


ONE_HOT_LABELS_SQL = """
WITH s AS (SELECT score_id, label_id FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1)
SELECT score_id, label_id,
       CASE WHEN label_id IS NOT NULL
            THEN list_transform(range(14), lambda i: CASE WHEN i = label_id THEN 1.0 ELSE 0.0 END::FLOAT) END AS one_hot
FROM s
"""


def last_timestep_report(spark: SparkSession, tables: str) -> DataFrame:
    """The final score vector of each image's scoring sequence within a run."""
    return S.last_steps(read_table(spark, tables, "class_logits"))


LAST_TIMESTEP_SQL = """
WITH s AS (SELECT * FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1)
SELECT run_id, image_path, count(*) OVER w AS steps, score_id AS last_score_id, logits
FROM s
WINDOW w AS (PARTITION BY run_id, image_path)
QUALIFY row_number() OVER (PARTITION BY run_id, image_path ORDER BY epoch DESC, batch_id DESC, score_id DESC) = 1
"""


def sequence_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Mean softmax cross-entropy over the labelled steps of each image's sequence in a run."""
    return S.sequence_loss(_labelled(spark, tables, "image_path"))


SEQUENCE_LOSS_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL})
SELECT run_id, image_path, count(*)::BIGINT AS steps, avg(loss) AS loss FROM t GROUP BY ALL
"""


def epoch_time_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring time range per run and epoch, with scores stamped before the previous epoch ended."""
    return S.epoch_times(read_table(spark, tables, "class_logits"))


EPOCH_TIME_SQL = """
WITH s AS (SELECT * FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
st AS (SELECT run_id, epoch, count(*)::BIGINT AS n, min(scored_at) AS first_at, max(scored_at) AS last_at
       FROM s GROUP BY ALL)
SELECT st.run_id, st.epoch, st.n, st.first_at, st.last_at,
       (SELECT count(*) FROM s JOIN st p ON p.run_id = s.run_id AND p.epoch = s.epoch - 1
        WHERE s.run_id = st.run_id AND s.epoch = st.epoch AND s.scored_at < p.last_at)::BIGINT AS n_early
FROM st
"""


def dedup_scores_table(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The score log with redelivered copies removed, written as a table and read back."""
    from xrayflow.session import new_work_dir
    out = output or new_work_dir(spark, "dedup_scores")
    S.deduplicate(read_table(spark, tables, "class_logits")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUP_SCORES_SQL = """
SELECT score_id, any_value(run_id) AS run_id, any_value(split) AS split, any_value(epoch) AS epoch,
       any_value(batch_id) AS batch_id, any_value(image_path) AS image_path, any_value(label_id) AS label_id,
       any_value(logits) AS logits, any_value(scored_at) AS scored_at, count(*)::BIGINT AS copies
FROM class_logits GROUP BY score_id
"""


def confidence_quantiles_report(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the top softmax probability per run and split."""
    return S.confidence_quantiles(read_table(spark, tables, "class_logits"))


CONFIDENCE_QUANTILES_SQL = """
WITH s AS (SELECT score_id, run_id, split, logits FROM class_logits WHERE logits IS NOT NULL AND len(logits) = 14
           QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
c AS (SELECT run_id, split,
             1.0 / list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE))) AS confidence
      FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY confidence) AS rk,
             count(*) OVER (PARTITION BY run_id, split) AS n FROM c),
q AS (SELECT unnest([0.5, 0.9, 0.99]) AS q)
SELECT r.run_id, r.split, q.q::DOUBLE AS q, min(r.confidence) AS value
FROM r, q WHERE r.rk >= q.q * r.n GROUP BY ALL
"""


def score_drift_by_day(spark: SparkSession, tables: str, split: str = "eval") -> DataFrame:
    """Per run and UTC day of scoring: scores of one split, their mean top-class softmax
    confidence and the share of each predicted class, against the run's first day.

    ``confidence_change`` is the day's mean confidence minus the first day's; ``mix_shift``
    is half the L1 distance between the day's and the first day's class shares (0 for the
    same mix, 1 for disjoint predictions). Scores are deduplicated on narrow per-score
    values; the daily table has one row per run and day, so the comparison window is small.
    """
    z = F.col("logits")
    scores = (read_table(spark, tables, "class_logits")
              .where((F.col("split") == split) & has_logits(z, S.NUM_CLASSES))
              .select("score_id", "run_id", F.to_date("scored_at").alias("day"), argmax(z).alias("pred"),
                      max_softmax(z).alias("confidence"))
              .distinct())
    daily = scores.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
        *[F.count_if(F.col("pred") == k).alias(f"_c{k}") for k in range(S.NUM_CLASSES)])
    shares = F.array(*[F.col(f"_c{k}") / F.col("n") for k in range(S.NUM_CLASSES)])
    daily = daily.select("run_id", "day", "n", "mean_confidence", shares.alias("class_shares"))
    first = Window.partitionBy("run_id").orderBy("day")
    first_shares = F.first("class_shares").over(first)
    distance = F.aggregate(F.zip_with("class_shares", first_shares, lambda a, b: F.abs(a - b)),
                           F.lit(0.0), lambda acc, x: acc + x)
    return daily.select("run_id", "day", "n", "mean_confidence",
                        (F.col("mean_confidence") - F.first("mean_confidence").over(first)).alias("confidence_change"),
                        "class_shares", (F.lit(0.5) * distance).alias("mix_shift"))


SCORE_DRIFT_BY_DAY_SQL = """
WITH s AS (
  SELECT DISTINCT score_id, run_id, CAST(scored_at AS DATE) AS day,
         list_position(logits, list_max(logits)) - 1 AS pred,
         1.0 / list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE))) AS confidence
  FROM class_logits WHERE split = 'eval' AND logits IS NOT NULL AND len(logits) = 14),
c AS (SELECT run_id, day, pred, count(*) AS c FROM s GROUP BY ALL),
d AS (SELECT run_id, day, count(*)::BIGINT AS n, avg(confidence) AS mean_confidence FROM s GROUP BY ALL),
m AS (SELECT d.run_id, d.day, d.n, d.mean_confidence,
             list(coalesce(c.c, 0) / d.n ORDER BY k.k) AS class_shares
      FROM d CROSS JOIN range(14) k(k)
      LEFT JOIN c ON c.run_id = d.run_id AND c.day = d.day AND c.pred = k.k
      GROUP BY d.run_id, d.day, d.n, d.mean_confidence),
f AS (SELECT *, first_value(mean_confidence) OVER w AS m0, first_value(class_shares) OVER w AS s0
      FROM m WINDOW w AS (PARTITION BY run_id ORDER BY day))
SELECT run_id, day, n, mean_confidence, mean_confidence - m0 AS confidence_change, class_shares,
       0.5 * list_sum(list_transform(range(1, 15), lambda i: abs(class_shares[i] - s0[i]))) AS mix_shift
FROM f
"""


def study_accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Study-level accuracy per run, split and epoch.

    An image's class probabilities are averaged over its scores in the epoch, then over the
    images of its study (the folder holding the image); the study's prediction is the class
    of the highest mean probability (lowest id on ties), compared with the study's label.
    Both averages are per-class sums with map-side combining, so an image scored very often
    adds one partial row per task.
    """
    z = F.col("logits")
    label = F.col("label_id")
    scores = (read_table(spark, tables, "class_logits")
              .where(label.between(0, S.NUM_CLASSES - 1) & has_logits(z, S.NUM_CLASSES))
              .select("score_id", "run_id", "split", "epoch", "image_path", "label_id", "logits")
              .distinct()
              .select("run_id", "split", "epoch", "image_path", "label_id", softmax(z).alias("p")))
    k = range(S.NUM_CLASSES)
    image_keys = ["run_id", "split", "epoch", "image_path", "label_id"]
    images = scores.groupBy(*image_keys).agg(*[F.avg(F.col("p")[i]).alias(f"_p{i}") for i in k])
    study = F.regexp_extract("image_path", r"^(.*)/[^/]*$", 1)
    studies = (images.groupBy("run_id", "split", "epoch", study.alias("study"), "label_id")
               .agg(F.array(*[F.avg(f"_p{i}") for i in k]).alias("p")))
    judged = studies.select("run_id", "split", "epoch", (argmax(F.col("p")) == F.col("label_id")).alias("correct"))
    return (judged.groupBy("run_id", "split", "epoch")
            .agg(F.count(F.lit(1)).alias("n_studies"), F.avg(F.col("correct").cast("double")).alias("accuracy")))


STUDY_ACCURACY_SQL = """
WITH s AS (
  SELECT DISTINCT score_id, run_id, split, epoch, image_path, label_id, logits FROM class_logits
  WHERE logits IS NOT NULL AND len(logits) = 14 AND label_id BETWEEN 0 AND 13),
p AS (SELECT run_id, split, epoch, image_path, label_id, k,
             exp(logits[k]::DOUBLE - list_max(logits)::DOUBLE)
             / list_sum(list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE))) AS prob
      FROM s, range(1, 15) r(k)),
i AS (SELECT run_id, split, epoch, image_path, label_id, k, avg(prob) AS prob FROM p GROUP BY ALL),
j AS (SELECT run_id, split, epoch, study, label_id, k, avg(prob) AS prob
      FROM (SELECT run_id, split, epoch, regexp_extract(image_path, '^(.*)/[^/]*$', 1) AS study, label_id, k, prob
            FROM i) GROUP BY ALL),
v AS (SELECT run_id, split, epoch, study, label_id, list(prob ORDER BY k) AS probs FROM j GROUP BY ALL)
SELECT run_id, split, epoch, count(*)::BIGINT AS n_studies,
       avg((list_position(probs, list_max(probs)) - 1 = label_id)::INT)::DOUBLE AS accuracy
FROM v GROUP BY ALL
"""
