"""Forecasts of a patient's next findings from the sequence of earlier images."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.operators.ordering import earlier_rows
from xrayflow.plans.chest import finding_names
from xrayflow.plans.common import output_folder, stage
from xrayflow.plans.finding_reports import image_sequences
from xrayflow.plans.models import fit_sigmoid_outputs, holdout, log_loss


def sequence_states(sequences: DataFrame, n_findings: int) -> DataFrame:
    """Images that have an earlier one, with ``step`` and ``x``: the state of the sequence before them.

    The state is what a reader would carry along: the findings of the last image, the share of all
    earlier images with each finding, and how many there were. It is updated image by image and never
    sees the image to predict."""
    counts = {f"_n{i}": F.get("y", F.lit(i)).cast("double") for i in range(n_findings)}
    rows = earlier_rows(sequences, ["patient_id"], ["follow_up", "image_index"], totals={"step": F.lit(1), **counts}, last=["y"]).where("step > 0")
    state = F.concat(F.col("_previous.y").cast("array<double>"), F.array(*[F.col(n) / F.col("step") for n in counts]),
                     F.array(F.log("step")))
    return rows.select("image_index", "patient_id", F.col("step").cast("int").alias("step"), F.col("y").alias("labels"), state.alias("x"))


def forecast_findings(spark: SparkSession, tables: str, output: str | None = None, reg_param: float = 1e-4,
                      max_iter: int = 50, parallel_fits: int = 4) -> DataFrame:
    """Predict the findings of each image from the same patient's earlier images.

    About 15% of the patients are held out whole. One output per finding is fitted on the others' sequence
    states and saved under ``models``; the mean loss per split goes to ``metrics``. Equal histories get
    equal probabilities."""
    out = output_folder(spark, output, "forecast")
    k = len(finding_names(spark, tables))
    states = stage(sequence_states(image_sequences(spark, tables), k).withColumn("split", holdout("patient_id")), f"{out}/states")
    data = states.withColumn("features", array_to_vector("x")).drop("x").persist(StorageLevel.MEMORY_AND_DISK)
    scored = fit_sigmoid_outputs(data, k, f"{out}/models", reg_param, max_iter, parallel_fits)
    result = stage(scored.select("image_index", "patient_id", "step", "split", "labels", "probs"), f"{out}/scores")
    data.unpersist()
    cells = result.select("split", F.explode(F.arrays_zip("labels", "probs")).alias("c"))
    (cells.groupBy("split").agg(F.avg(log_loss(F.col("c.probs"), F.col("c.labels") == 1.0)).alias("loss"))
     .write.mode("overwrite").parquet(f"{out}/metrics"))
    return result
