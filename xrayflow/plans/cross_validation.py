"""Choosing the weight decay of the 14-class classifier by cross-validation over patients."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.columns import softmax_cross_entropy
from xrayflow.operators import features as FT
from xrayflow.plans.common import BONE_ROOT, output_folder, stage
from xrayflow.plans.models import NUM_CLASSES, _nominal
from xrayflow.tables import read_table

WEIGHT_DECAYS = (0.00004, 0.0004, 0.004, 0.04, 0.4)
FOLDS = 5
CHANNELS = 8


def mirrored_features(channels: int = CHANNELS) -> list:
    """Stages that turn ``pooled`` into ``features``: the vector with a constant 1 added, mirrored.

    The weight of the constant is a bias that decays like all weights, unlike MLlib's own intercept. MLlib
    ignores features that never change, so the constant is spread over all entries by a reflection. That
    keeps every length, and with it the penalty and the fitted probabilities."""
    spread = f"{2 / (channels + 1)!r}D * (1 + " + " + ".join(f"pooled[{k}]" for k in range(channels)) + ")"
    entries = [*[f"pooled[{k}]" for k in range(channels)], "1"]
    return [SQLTransformer(statement="SELECT *, " + ", ".join(f"{e} - {spread} AS _x{k}" for k, e in enumerate(entries)) + " FROM __THIS__"),
            VectorAssembler(inputCols=[f"_x{k}" for k in range(len(entries))], outputCol="features")]


def cross_validate_classifier(spark: SparkSession, tables: str, output: str | None = None, max_iter: int = 1000,
                              parallel_fits: int = 8) -> DataFrame:
    """Mean held-out softmax loss per weight decay; ``chosen`` marks the one with the lowest.

    All maps of a patient are in one fold, and each fold is scored by a model of the others. The model fitted
    on all maps with the chosen weight decay is saved under ``model``; it takes ``pooled`` vectors. Training
    maps that are all alike leave all classes equally likely."""
    out = output_folder(spark, output, "cross_validation")
    patient = F.regexp_extract("image_path", f"^{BONE_ROOT}[^/]*/[^/]*/patient([0-9]+)/", 1)
    maps = read_table(spark, tables, "feature_maps").where(F.col("class_id").between(0, NUM_CLASSES - 1)).withColumn("patient", patient).where("patient <> ''")
    # The last digit alone decides the remainder of a division by five.
    fold = (F.right("patient", F.lit(1)).cast("int") % FOLDS).alias("fold")
    pooled = stage(FT.global_avg_pool(maps, keep=("map_id", "class_id", fold)), f"{out}/pooled")
    prepare = mirrored_features()
    data = (PipelineModel(prepare).transform(pooled).select("fold", "class_id", "features", _nominal("class_id", NUM_CLASSES).alias("label"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    sizes = {r.fold: r["count"] for r in data.groupBy("fold").count().collect()}
    n = sum(sizes.values())

    def fit(rows: DataFrame, decay: float):
        return LogisticRegression(family="multinomial", regParam=decay, fitIntercept=False, standardization=False,
                                  maxIter=max_iter, tol=1e-10).fit(rows)

    def loss(task: tuple[float, int]) -> float:
        decay, held_out = task
        if sizes[held_out] == n:
            return n * math.log(NUM_CLASSES)
        scored = fit(data.where(F.col("fold") != held_out), decay).transform(data.where(F.col("fold") == held_out))
        return scored.agg(F.sum(softmax_cross_entropy(vector_to_array("rawPrediction"), F.col("class_id")))).first()[0]

    tasks = [(decay, fold) for decay in WEIGHT_DECAYS for fold in sorted(sizes)]
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        losses = list(zip(tasks, pool.map(loss, tasks)))
    means = {decay: sum(x for (d, _), x in losses if d == decay) / n if n else None for decay in WEIGHT_DECAYS}
    chosen = min(WEIGHT_DECAYS, key=lambda d: means[d] or 0.0)
    if n:
        PipelineModel([*prepare, fit(data, chosen)]).write().overwrite().save(f"{out}/model")
    data.unpersist()
    return spark.createDataFrame([(d, n, means[d], d == chosen) for d in WEIGHT_DECAYS], "weight_decay double, n bigint, loss double, chosen boolean")
