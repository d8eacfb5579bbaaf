"""Operators over a log of class scores ``(score_id, run_id, split, epoch, batch_id,
image_path, label_id, logits, scored_at)``.

Redelivered copies share a ``score_id`` and are identical, so every operator first keeps
one row per ``score_id``. Per-score values (prediction, loss) are computed before that
deduplication so that the shuffle carries a few scalars instead of the logits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xrayflow.functions.columns import (argmax, has_logits, max_softmax, safe_ratio, softmax,
                                        softmax_cross_entropy)
from xrayflow.operators.ordering import earlier_rows

NUM_CLASSES = 14


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per ``score_id``.

    Copies of a score are identical, so distinct rows of the (already narrowed) projection
    are distinct scores; this keeps the deduplication a hash aggregate with map-side
    combining, with no per-column buffers.
    """
    return scores.distinct()


def labelled_scores(scores: DataFrame, columns=("run_id", "split", "epoch", "batch_id", "image_path", "label_id"),
                    k: int = NUM_CLASSES) -> DataFrame:
    """Distinct scores with a label in ``0..k-1`` and exactly ``k`` logits.

    Adds ``pred`` (lowest index of the maximum), ``correct`` and ``loss`` (softmax
    cross-entropy, computed stably).
    """
    z = F.col("logits")
    label = F.col("label_id")
    keep = [c for c in columns if c != "label_id"]
    return (scores
            .where(label.between(0, k - 1) & has_logits(z, k))
            .select("score_id", *keep, label.alias("label_id"),
                    argmax(z).alias("pred"),
                    softmax_cross_entropy(z, label).alias("loss"))
            .withColumn("correct", F.col("pred") == F.col("label_id"))
            .distinct())


def accuracy_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("correct").cast("double")).alias("accuracy")))


def _positive_counts(positive_label: int | None = None):
    if positive_label is None:
        pos_label, pos_pred = F.col("label_id") != 0, F.col("pred") != 0
    else:
        pos_label, pos_pred = F.col("label_id") == positive_label, F.col("pred") == positive_label
    return [F.count_if(pos_label & pos_pred).alias("tp"),
            F.count_if(~pos_label & pos_pred).alias("fp"),
            F.count_if(pos_label & ~pos_pred).alias("fn")]


def precision_recall_by(scored: DataFrame, keys: list[str], positive_label: int | None = None) -> DataFrame:
    """Precision and recall; 0 for a zero denominator.

    By default every non-zero id is positive (class 0 against the rest); with
    ``positive_label`` that one class is positive and all others negative (one versus rest).
    """
    return (scored.groupBy(*keys).agg(*_positive_counts(positive_label))
            .withColumn("precision", safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")))
            .withColumn("recall", safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))))


def per_class_accuracy_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    per_class = (scored.groupBy(*keys, "label_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.col("correct").cast("double")).alias("class_accuracy")))
    # The window runs over at most k rows per group of the aggregate, never over scores.
    return per_class.withColumn("mean_per_class", F.avg("class_accuracy").over(Window.partitionBy(*keys)))


def loss_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss"))


def confusion_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys, "label_id", "pred").agg(F.count(F.lit(1)).alias("n"))


def epoch_metrics(scored: DataFrame) -> DataFrame:
    """Count, accuracy and mean loss per run, split and epoch."""
    return (scored.groupBy("run_id", "split", "epoch")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.col("correct").cast("double")).alias("accuracy"),
                 F.avg("loss").alias("loss")))


def best_epoch(metrics: DataFrame) -> DataFrame:
    """The epoch of highest accuracy per run; ties to the lower loss, then the lower epoch."""
    order = Window.partitionBy("run_id").orderBy(F.col("accuracy").desc(), F.col("loss").asc(), F.col("epoch").asc())
    return (metrics.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def running_metrics(scored: DataFrame) -> DataFrame:
    """Cumulative accuracy, precision and recall of each run after each (epoch, batch) update.

    Scores are first reduced to counts per update. Running totals go over ranges of updates, so a
    long run is shared by many tasks.
    """
    per_update = (scored.groupBy("run_id", "epoch", "batch_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("correct")).alias("hits"), *_positive_counts()))
    counts = ("n", "hits", "tp", "fp", "fn")
    before = earlier_rows(per_update, ["run_id"], ["epoch", "batch_id"], totals={f"_{c}": F.col(c) for c in counts})
    cum = before.select("run_id", "epoch", "batch_id", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in counts])
    return cum.select("run_id", "epoch", "batch_id", "n",
                      safe_ratio(F.col("hits"), F.col("n")).alias("accuracy"),
                      safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def predictions(scores: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    """Per distinct score: ``pred`` and softmax ``probs``; both null without ``k`` logits."""
    z = F.col("logits")
    ok = has_logits(z, k)
    return (distinct_scores(scores.select("score_id", "logits"))
            .select("score_id",
                    F.when(ok, argmax(z)).alias("pred"),
                    F.when(ok, softmax(z)).alias("probs")))


def top_k(scores: DataFrame, k: int = 2, num_classes: int = NUM_CLASSES) -> DataFrame:
    """The ``k`` most probable classes per score; equal probabilities rank the lower id first."""
    z = F.col("logits")
    probs = (distinct_scores(scores.where(has_logits(z, num_classes)).select("score_id", "logits"))
             .select("score_id", softmax(z).alias("p")))
    ranked = F.slice(F.array_sort(F.transform(F.col("p"), lambda p, i: F.struct((-p).alias("neg"), i.alias("id")))),
                     1, k)
    return (probs.select("score_id", F.posexplode(ranked).alias("pos", "e"))
            .select("score_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.id").cast("bigint").alias("class_id"), (-F.col("e.neg")).alias("prob")))


def confidence_quantiles(scores: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 100_000,
                         k: int = NUM_CLASSES) -> DataFrame:
    """Approximate quantiles of the top softmax probability per run and split.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost is one partial
    aggregate per task and one tiny final merge; its rank error is at most ``n / accuracy``.
    """
    z = F.col("logits")
    conf = (distinct_scores(scores.where(has_logits(z, k)).select("score_id", "run_id", "split", "logits"))
            .select("run_id", "split", max_softmax(z).alias("confidence")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = conf.groupBy("run_id", "split").agg(F.percentile_approx("confidence", qs, accuracy).alias("values"))
    return (agg.select("run_id", "split", F.posexplode("values").alias("i", "value"))
            .select("run_id", "split", F.element_at(qs, F.col("i") + 1).alias("q"), "value"))


def last_steps(scores: DataFrame) -> DataFrame:
    """Per run and image, the number of scores and the logits of the last one by
    ``(epoch, batch_id, score_id)``. ``max_by`` aggregates partially in every task, so an
    image scored very often costs no more than one row per task in the shuffle."""
    s = distinct_scores(scores.select("score_id", "run_id", "image_path", "epoch", "batch_id", "logits"))
    order = F.struct("epoch", "batch_id", "score_id")
    return (s.groupBy("run_id", "image_path")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.max_by(F.struct("score_id", "logits"), order).alias("last"))
            .select("run_id", "image_path", "steps", F.col("last.score_id").alias("last_score_id"),
                    F.col("last.logits").alias("logits")))


def sequence_loss(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("run_id", "image_path")
            .agg(F.count(F.lit(1)).alias("steps"), F.avg("loss").alias("loss")))


def epoch_times(scores: DataFrame) -> DataFrame:
    """Time range per run and epoch and the count of scores stamped before the previous
    epoch's last score. The previous-epoch table has one row per run and epoch."""
    s = distinct_scores(scores.select("score_id", "run_id", "epoch", "scored_at"))
    stats = s.groupBy("run_id", "epoch").agg(F.count(F.lit(1)).alias("n"),
                                             F.min("scored_at").alias("first_at"),
                                             F.max("scored_at").alias("last_at"))
    previous = stats.select("run_id", (F.col("epoch") + 1).alias("epoch"), F.col("last_at").alias("prev_last"))
    early = (s.join(previous, ["run_id", "epoch"])
             .groupBy("run_id", "epoch").agg(F.count_if(F.col("scored_at") < F.col("prev_last")).alias("n_early")))
    return (stats.join(early, ["run_id", "epoch"], "left")
            .select("run_id", "epoch", "n", "first_at", "last_at",
                    F.coalesce(F.col("n_early"), F.lit(0)).cast("bigint").alias("n_early")))


def deduplicate(scores: DataFrame) -> DataFrame:
    """One row per ``score_id`` with all its columns and ``copies``, the stored row count."""
    return scores.groupBy(*scores.columns).agg(F.count(F.lit(1)).alias("copies"))
