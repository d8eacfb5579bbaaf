"""Feeds of stored records to a model: evaluation in stored order, and training with several labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrayflow.functions import imaging
from xrayflow.functions.arrow_stage import map_rows
from xrayflow.functions.png import to_rgb, try_decode_png
from xrayflow.operators import images as I
from xrayflow.operators import ordering as O
from xrayflow.plans.chest_dataset import RECORD_SUFFIX, build_manifest_dataset
from xrayflow.plans.common import TARGET_SHARD_RECORDS, output_folder, stage
from xrayflow.plans.image_jobs import folder_labels
from xrayflow.plans.scoring import INPUT_SIZE, training_feed
from xrayflow.sources.record_source import read_records, write_records
from xrayflow.tables import read_table

BATCH_SIZE = 16
# Records per file of the ordered evaluation set.
FILE_RECORDS = TARGET_SHARD_RECORDS


def write_in_order(rows: DataFrame, folder: str, name: str, file_records: int = FILE_RECORDS) -> None:
    """Write ``rows (path, content, class_id)`` as record files in ascending order of ``path``: the files, sorted
    by name, hold one ordered sequence. Positions are worked out on paths alone."""
    placed = stage(O.running_offsets(rows.select("path"), [F.col("path")]), f"{folder}/positions")
    with_bytes = placed.join(rows, "path").withColumn("_file", F.format_string(f"{name}_%08d{RECORD_SUFFIX}", F.floor(F.col("_offset") / file_records)))
    files = -(-placed.count() // file_records)
    write_records(with_bytes.select("_file", F.col("content").alias("image/encoded"), F.col("class_id").alias("image/class/id"), "path"),
                  f"{folder}/records", expected_files=[f"{name}_{i:08d}{RECORD_SUFFIX}" for i in range(max(1, files))], order_by=["path"])


def evaluation_feed(spark: SparkSession, pattern: str, batch_size: int = BATCH_SIZE, size: int = INPUT_SIZE) -> DataFrame:
    """The records of the files matching ``pattern`` once, in stored order, preprocessed and batched.

    ``pos`` counts records over all files in the order of their names. It comes from an index of record
    counts per file, so it depends neither on partitioning nor on how many records a file holds."""
    sizes = read_records(spark, pattern, "_file string, _index long").groupBy("_file").agg(F.count(F.lit(1)).alias("n"))
    # One row per file.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    records = read_records(spark, pattern, "_file string, _index long, `image/encoded` binary, `image/class/id` long")

    def kernel(row):
        small = imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(try_decode_png(row["content"]))), size, size)
        yield {"pos": row["pos"], "batch_id": row["pos"] // batch_size, "class_id": row["class_id"],
               "data": imaging.normalize_channels(small).reshape(-1).astype(np.float32)}

    placed = records.join(starts, "_file").select((F.col("start") + F.col("_index")).alias("pos"), F.col("`image/class/id`").alias("class_id"),
                                                  F.col("`image/encoded`").alias("content"))
    return map_rows(placed, kernel, "pos long, batch_id long, class_id long, data array<float>")


def evaluation_feed_job(spark: SparkSession, tables: str, output: str | None = None, file_records: int = FILE_RECORDS) -> DataFrame:
    """Store the bone evaluation images as ordered records, then feed them once in that order."""
    out = output_folder(spark, output, "evaluation_feed")
    labelled = folder_labels(read_table(spark, tables, "image_files"), read_table(spark, tables, "label_dictionary"))
    rows = labelled.where("reason is null and split = 'eval'").select("path", "content", F.col("label_id").alias("class_id"))
    # Only paths leave this stage; the bytes are read again where they are written.
    broken = I.probe(rows.select("path", "content")).where("not decoded").select("path")
    write_in_order(rows.join(broken, "path", "left_anti"), out, "bone_eval", file_records)
    return evaluation_feed(spark, f"{out}/records/*{RECORD_SUFFIX}")


def multilabel_training_feed(spark: SparkSession, tables: str, epochs: int = 2, batch_size: int = BATCH_SIZE,
                             output: str | None = None) -> DataFrame:
    """Build the chest records, then feed the train shards for ``epochs`` epochs with all labels of an image."""
    out = output_folder(spark, output, "multilabel_feed")
    build_manifest_dataset(spark, tables, output=out)
    records = read_records(spark, f"{out}/records/xray_train_*{RECORD_SUFFIX}",
                           "`image/filename` string, `image/encoded` binary, `image/class/id` array<float>")
    keyed = records.select(F.col("`image/filename`").alias("key"), F.col("`image/encoded`").alias("encoded"),
                           F.col("`image/class/id`").alias("labels"))
    feed = training_feed(keyed, epochs, batch_size, training=True, label="labels", label_type="array<float>")
    return feed.select(F.col("key").alias("filename"), "epoch", F.col("step").alias("pos"), "batch_id", "labels", "flipped", "data")
