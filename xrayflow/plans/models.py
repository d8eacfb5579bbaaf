"""Classifier heads fitted with MLlib on features derived from the stored tables.

The network itself is outside this library; these jobs fit the classification layer on
pooled features (14 softmax classes) or on image intensity features (15 sigmoid outputs),
save the fitted models and report per-split quality.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.columns import argmax, safe_ratio, uniform01
from xrayflow.operators import features as FT
from xrayflow.operators import images as I
from xrayflow.operators import labels as L
from xrayflow.plans.chest_dataset import with_reasons
from xrayflow.plans.common import CHEST_IMAGES, output_folder, stage
from xrayflow.tables import read_table

# Seed of the train/eval holdout; about this share of rows is held out for evaluation.
HOLDOUT_SEED = 21
HOLDOUT_SHARE = 0.15
NUM_CLASSES = 14


def holdout(*keys: str, seed=HOLDOUT_SEED, share: float = HOLDOUT_SHARE):
    return F.when(uniform01(seed, *keys) < share, F.lit("eval")).otherwise(F.lit("train"))


def _nominal(column: str, k: int):
    """A label column carrying the number of classes, so every class gets an output."""
    return F.col(column).cast("double").alias(column, metadata={"ml_attr": {"type": "nominal", "num_vals": k,
                                                                            "name": column}})


def fit_classifier(spark: SparkSession, tables: str, output: str | None = None, reg_param: float = 0.0,
                   max_iter: int = 200) -> DataFrame:
    """14-class softmax head on pooled feature maps with a seeded holdout.

    Saves the model under ``model`` and per-split accuracy and mean loss under ``metrics``;
    returns each used map's split, label, prediction and probabilities.
    """
    out = output_folder(spark, output, "classifier")
    maps = read_table(spark, tables, "feature_maps").where(F.col("class_id").between(0, NUM_CLASSES - 1))
    pooled = FT.global_avg_pool(maps)
    data = (pooled.select("map_id", F.col("class_id").alias("label_id"), array_to_vector("pooled").alias("features"),
                          holdout("map_id").alias("split"))
            .select("map_id", "split", "label_id", "features", _nominal("label_id", NUM_CLASSES).alias("label"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    model = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter,
                               labelCol="label").fit(data.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out}/model")
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(data).select("map_id", "split", F.col("label_id").alias("label"),
                                          argmax(probs).alias("pred"), probs.alias("probs"))
    result = scored.select("map_id", "split", "label", "pred", "probs")
    loss = -F.log(F.greatest(F.element_at("probs", (F.col("label") + 1).cast("int")), F.lit(1e-300)))
    (result.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                 F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
                                 F.avg(loss).alias("loss"))
     .write.mode("overwrite").parquet(f"{out}/metrics"))
    result.write.mode("overwrite").parquet(f"{out}/scores")
    data.unpersist()
    return spark.read.parquet(f"{out}/scores")


def chest_features(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Accepted chest images with their 15 labels and four intensity features.

    Each stored image is decoded once: the statistics table that gives the features also tells which
    files can be decoded."""
    names = L.names_in_order(L.scheme_entries(read_table(spark, tables, "label_dictionary"), "findings"))
    files = read_table(spark, tables, "image_files").where(F.col("path").startswith(CHEST_IMAGES))
    stats = stage(I.image_statistics(files.select("path", "content")).select("path", "gen_mean", "gen_stddev", "height", "width"),
                  f"{output_folder(spark, output, 'chest_features')}/statistics")
    probed = files.select("path").join(stats.select("path", "height", "width"), "path", "left").withColumn("decoded", F.col("height").isNotNull())
    checked = with_reasons(read_table(spark, tables, "finding_manifest"), probed, names)
    accepted = checked.where(F.col("reason").isNull()).select("image_index", "path", "labels")
    return (accepted.join(stats, "path")
            .select("image_index", "labels",
                    F.array("gen_mean", "gen_stddev", F.col("height").cast("double"),
                            F.col("width").cast("double")).alias("x")))


def fit_sigmoid_outputs(data: DataFrame, k: int, folder: str, reg_param: float, max_iter: int, parallel_fits: int) -> DataFrame:
    """``data (labels, features, split, ...)`` with ``probs``: one independent sigmoid output per label.

    One binomial model per label is fitted on the train rows and saved under ``folder/{i}``. Without train
    rows all probabilities are one half."""
    train = data.where(F.col("split") == "train")
    if not train.limit(1).count():
        return data.withColumn("probs", F.array_repeat(F.lit(0.5), k))

    def fit(i: int):
        label = F.element_at("labels", i + 1).cast("double").alias("label")
        model = LogisticRegression(family="binomial", regParam=reg_param, maxIter=max_iter).fit(
            train.select("features", label))
        model.write().overwrite().save(f"{folder}/{i}")
        return model

    # The fits are independent Spark jobs over the cached features; running a few at once
    # keeps the cluster busy while each job's small final stages finish.
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        models = list(pool.map(fit, range(k)))
    scored = data
    for i, model in enumerate(models):
        scored = (model.setProbabilityCol(f"_p{i}").setPredictionCol(f"_y{i}").setRawPredictionCol(f"_r{i}")
                  .transform(scored).withColumn(f"p{i}", vector_to_array(F.col(f"_p{i}"))[1])
                  .drop(f"_p{i}", f"_y{i}", f"_r{i}"))
    return scored.withColumn("probs", F.array(*[F.col(f"p{i}") for i in range(k)])).drop(*[f"p{i}" for i in range(k)])


def log_loss(prob, true):
    """Cross-entropy of a probability, finite for 0 and 1."""
    clipped = F.least(F.greatest(prob, F.lit(1e-15)), F.lit(1 - 1e-15))
    return -F.when(true, F.log(clipped)).otherwise(F.log(1 - clipped))


def fit_multilabel(spark: SparkSession, tables: str, output: str | None = None, reg_param: float = 0.0,
                   max_iter: int = 100, parallel_fits: int = 4) -> DataFrame:
    """15 independent sigmoid outputs on per-image intensity features, with a seeded holdout.

    One binomial model per finding is fitted on the stored training features and saved
    under ``models/{i}``; pooled accuracy, precision, recall and loss per split go to
    ``metrics``. Returns each image's probabilities and 0/1 predictions.
    """
    out = output_folder(spark, output, "multilabel")
    # Features come from decoding every accepted image; they are written once, so the many
    # passes of the fits (and a lost executor) re-read a small table instead of decoding again.
    features = stage(chest_features(spark, tables, out).select("image_index", "labels", "x",
                                                          holdout("image_index").alias("split")),
                     f"{out}/features")
    data = (features.select("image_index", "labels", array_to_vector("x").alias("features"), "split")
            .persist(StorageLevel.MEMORY_AND_DISK))
    scored = fit_sigmoid_outputs(data, 15, f"{out}/models", reg_param, max_iter, parallel_fits)
    result = scored.select("image_index", "split", "labels", "probs").withColumn(
        "pred", F.transform("probs", lambda p: F.when(p >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))))
    result.write.mode("overwrite").parquet(f"{out}/scores")
    result = spark.read.parquet(f"{out}/scores")
    data.unpersist()
    cells = result.select("split", F.explode(F.arrays_zip("labels", "probs", "pred")).alias("c"))
    y, p, yhat = F.col("c.labels") == 1.0, F.col("c.probs"), F.col("c.pred") == 1.0
    (cells.groupBy("split")
     .agg(F.count(F.lit(1)).alias("n_cells"), F.count_if(y == yhat).alias("hits"),
          F.count_if(y & yhat).alias("tp"), F.count_if(~y & yhat).alias("fp"), F.count_if(y & ~yhat).alias("fn"),
          F.avg(log_loss(p, y)).alias("loss"))
     .select("split", "n_cells", safe_ratio(F.col("hits"), F.col("n_cells")).alias("accuracy"),
             safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
             safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"), "loss")
     .write.mode("overwrite").parquet(f"{out}/metrics"))
    return result
