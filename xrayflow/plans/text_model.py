"""A classifier of report sentences, trained from the raw text files."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.operators import text as T
from xrayflow.plans.common import output_folder, stage
from xrayflow.plans.models import holdout, log_loss
from xrayflow.plans.reports import labelled_sentences

# The most frequent train tokens that become features; the model holds one weight for each.
VOCABULARY = 1 << 18


def fit_sentence_classifier(spark: SparkSession, tables: str, output: str | None = None, reg_param: float = 1e-3,
                            max_iter: int = 100, vocabulary: int = VOCABULARY) -> DataFrame:
    """Train a logistic model on token counts and score every labelled sentence with it.

    About 15% of the sentences are held out. Vocabulary and weights come from the others and are saved together
    under ``model``; accuracy and mean loss per split go to ``metrics``. Only the sentence decides the
    probability. A sentence without tokens is scored like one without known tokens; without any train
    sentence every probability is one half."""
    out = output_folder(spark, output, "sentence_classifier")
    # An empty token, which no sentence has, stands in each one: a vocabulary is never empty.
    tokens = F.array_append(T.token_array(F.col("sentence")), F.lit(""))
    data = stage(labelled_sentences(spark, tables).select("path", "line_no", holdout("path", "line_no").alias("split"), "label", tokens.alias("tokens")),
                 f"{out}/examples")
    train = data.where("split = 'train'").select("tokens", F.col("label").cast("double").alias("label"))
    if train.limit(1).count():
        model = Pipeline(stages=[CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocabulary),
                                 LogisticRegression(family="binomial", regParam=reg_param, maxIter=max_iter)]).fit(train)
        model.write().overwrite().save(f"{out}/model")
        scored = model.transform(data).withColumn("prob", vector_to_array("probability")[1])
    else:
        scored = data.withColumn("prob", F.lit(0.5))
    result = stage(scored.select("path", "line_no", "split", "label", "prob", (F.col("prob") > 0.5).cast("int").alias("pred")), f"{out}/scores")
    (result.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
                                 F.avg(log_loss(F.col("prob"), F.col("label") == 1)).alias("loss"))
     .write.mode("overwrite").parquet(f"{out}/metrics"))
    return result
