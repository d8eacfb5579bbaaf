"""Incremental ingest of newly arrived bone images into labelled, decoded records.

The input is a stream of file listings (``readStream.format("binaryFile")`` over the
lake, or a stored listing table read as a stream). Each micro-batch is labelled and
decoded, then written to ``records/batch_id={id}`` and ``rejects/batch_id={id}`` with
overwrite, so a batch replayed after a failure replaces its own output instead of adding
to it. The checkpoint records which input was consumed, so a restart neither loses nor
repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.operators import files as FL
from xrayflow.operators import images as I
from xrayflow.operators import labels as L
from xrayflow.plans.common import BONE_ROOT, output_folder
from xrayflow.tables import stream_table, table_path

RECORD_COLUMNS = ["path", "split", "class_id", "height", "width", "modified_at"]


def label_and_decode(batch: DataFrame, entries: list[tuple[int, str]], root: str = BONE_ROOT) -> DataFrame:
    """Label bone files by ``{GROUP}_{label}`` and decode them; adds a rejection ``reason``."""
    parts = FL.bone_parts(root)
    split = FL.eval_split(parts["split_folder"])
    class_id = L.id_of(F.concat(parts["group_name"], F.lit("_"), parts["label_name"]), entries)
    labelled = (batch.where(F.col("path").startswith(root))
                .select("path", "modified_at", "content", split.alias("split"), class_id.alias("class_id")))
    probed = I.probe(labelled, keep=("path", "modified_at", "split", "class_id"),
                     keep_schema="path string, modified_at timestamp, split string, class_id bigint")
    reason = (F.when(F.col("split").isNull(), F.lit("unknown_split"))
              .when(F.col("class_id").isNull(), F.lit("unknown_class"))
              .when(~F.col("decoded"), F.lit("undecodable")))
    return probed.drop("channels", "empty").withColumn("reason", reason)


def start_ingest(listings: DataFrame, dictionary: DataFrame, output: str, trigger_once: bool = True):
    """Start the ingest stream; returns the running query."""
    entries = L.scheme_entries(dictionary, "body_part")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = label_and_decode(batch, entries).persist()
        checked.where(F.col("reason").isNull()).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
            f"{output}/records/batch_id={batch_id}")
        checked.where(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(
            f"{output}/rejects/batch_id={batch_id}")
        checked.unpersist()

    writer = (listings.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{output}/checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_table(spark: SparkSession, tables: str, output: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the stored listing ``image_files`` as a stream until it is exhausted.

    Returns the records table: one row per accepted file however often the stream was
    stopped and restarted on the same output folder.
    """
    out = output_folder(spark, output, "ingest")
    stream = stream_table(spark, tables, "image_files", max_files_per_trigger)
    query = start_ingest(stream, spark.read.parquet(table_path(tables, "label_dictionary")), out)
    query.awaitTermination()
    return read_records(spark, out)


def read_records(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/records").select(*RECORD_COLUMNS)
