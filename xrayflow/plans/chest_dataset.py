"""The chest manifest build: labelled, split and sharded multi-label records.

The narrow manifest is checked, labelled, split and ranked first; the image bytes are
attached last, so they cross the network once, on the way to their shard's writer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.operators import findings as FD
from xrayflow.operators import images as I
from xrayflow.operators import labels as L
from xrayflow.operators import ordering as O
from xrayflow.plans.common import CHEST_IMAGES, output_folder, stage
from xrayflow.sources.record_source import filesystem, list_files, read_records, write_records
from xrayflow.tables import read_table

# Seed of the train/eval membership and of the order within each split.
SPLIT_SEED = 100
DEFAULT_SHARDS = {"train": 10, "eval": 1}
RECORD_SUFFIX = ".tfrecord"


def shard_file_names(name: str, shards: dict[str, int]) -> list[tuple[str, int, str]]:
    """``(split, shard_id, file name)`` of every shard a build is expected to write."""
    return [(split, i, f"{name}_{split}_{i:05d}-of-{n:05d}{RECORD_SUFFIX}")
            for split, n in shards.items() for i in range(n)]


def accepted_manifest(manifest: DataFrame, files: DataFrame, names: list[str],
                      images_root: str = CHEST_IMAGES) -> DataFrame:
    """Manifest images with ``labels``, decoded ``height`` and ``width``, or a ``reason``."""
    probed = (I.probe(files.where(F.col("path").startswith(images_root)).select("path", "content"))
              .select("path", "decoded", "height", "width"))
    return with_reasons(manifest, probed, names, images_root)


def with_reasons(manifest: DataFrame, probed: DataFrame, names: list[str], images_root: str = CHEST_IMAGES) -> DataFrame:
    """:func:`accepted_manifest` for files that are already ``probed (path, decoded, height, width)``."""
    v = FD.manifest_versions(manifest)
    ok_labels = FD.labels_ok(F.col("_label_texts"), F.col("_all_filled"), names)
    joined = v.join(probed, F.concat(F.lit(images_root), v["image_index"]) == probed["path"], "left")
    reason = (F.when(F.col("n_versions") > 1, F.lit("conflicting_rows"))
              .when(F.col("path").isNull(), F.lit("missing_file"))
              .when(~F.col("decoded"), F.lit("undecodable"))
              .when(~ok_labels, F.lit("bad_labels")))
    return joined.select("image_index", "path", L.multi_hot(L.split_labels(F.col("finding_labels")), names)
                         .alias("labels"), "height", "width", reason.alias("reason"))


def assign_shards(accepted: DataFrame, shards: dict[str, int], seed=SPLIT_SEED,
                  train_fraction: float = 0.85) -> DataFrame:
    """Seeded exact split and contiguous shards within each split."""
    split = O.exact_split(accepted, "image_index", seed, train_fraction)
    count = F.create_map(*[x for s, n in shards.items() for x in (F.lit(s), F.lit(n))])
    return split.withColumn("shard_id", O.shard_of(F.col("split_pos"), F.col("split_size"),
                                                   F.element_at(count, F.col("split"))))


def absent_shards(folder: str, name: str, shards: dict[str, int]) -> list[tuple[str, int, str]]:
    """``(split, shard_id, file name)`` of the expected shard files that are not below ``folder``.

    Only file names are listed (no file is opened), so an empty shard counts as present."""
    try:
        present = {p.rsplit("/", 1)[-1] for p in list_files(f"{folder.rstrip('/')}/records")}
    except (FileNotFoundError, OSError):
        present = set()
    return [s for s in shard_file_names(name, shards) if s[2] not in present]


def _stored(path: str) -> bool:
    """Whether a table was written to its end."""
    from pyarrow import fs as pafs
    filesys, local = filesystem(f"{path}/_SUCCESS")
    return filesys.get_file_info(local).type != pafs.FileType.NotFound


def build_complete(folder: str, name: str, shards: dict[str, int]) -> bool:
    """Every expected shard file and the rows table exist below ``folder``."""
    return _stored(f"{folder}/rows") and not absent_shards(folder, name, shards)


ROW_COLUMNS = ["image_index", "split", "shard_id", "labels", "height", "width", "format"]


def build_manifest_dataset(spark: SparkSession, tables: str, output: str | None = None, name: str = "xray",
                           shards: dict[str, int] | None = None, seed=SPLIT_SEED) -> DataFrame:
    """Seeded 85/15 split of the chest manifest into sharded multi-label records.

    Writes ``records/{name}_{split}_{shard:05d}-of-{n:05d}.tfrecord`` (empty shards too),
    ``rejects`` (whole manifest rows with a reason) and ``rows``. A shard file appears when it is
    finished. Called again on the same folder, inputs and seed, the build goes on where it stopped:
    stored tables and present shard files stay as they are, and only absent shards are written.
    """
    shards = dict(shards or DEFAULT_SHARDS)
    out = output_folder(spark, output, "manifest_dataset")
    absent = absent_shards(out, name, shards)
    if _stored(f"{out}/rows") and not absent:
        return spark.read.parquet(f"{out}/rows")
    files = read_table(spark, tables, "image_files").select("path", "content")
    if not _stored(f"{out}/ranked"):
        names = L.names_in_order(L.scheme_entries(read_table(spark, tables, "label_dictionary"), "findings"))
        manifest = read_table(spark, tables, "finding_manifest")
        checked = stage(accepted_manifest(manifest, files, names), f"{out}/checked")
        rejected = checked.where(F.col("reason").isNotNull()).select("image_index", "reason")
        manifest.join(rejected, "image_index").write.mode("overwrite").parquet(f"{out}/rejects")
        accepted = checked.where(F.col("reason").isNull()).drop("reason")
        stage(assign_shards(accepted, shards, seed).withColumn("format", F.lit("png")), f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    file_name = F.format_string(f"{name}_%s_%05d-of-%05d{RECORD_SUFFIX}", F.col("split"), F.col("shard_id"),
                                F.element_at(F.create_map(*[x for s, n in shards.items()
                                                            for x in (F.lit(s), F.lit(n))]), F.col("split")))
    if absent:
        wanted = ranked.withColumn("_file", file_name).where(F.col("_file").isin([f for _, _, f in absent]))
        write_records(wanted.join(files, "path").select("_file", F.col("content").alias("image/encoded"),
                                                        F.col("image_index").alias("image/filename"),
                                                        F.col("format").alias("image/format"),
                                                        F.col("labels").alias("image/class/id"), "split_pos"),
                      f"{out}/records", expected_files=[f for _, _, f in absent], order_by=["split_pos"], keep_finished=True)
    if not _stored(f"{out}/rows"):
        ranked.select(*ROW_COLUMNS).write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def missing_shards(spark: SparkSession, folder: str, name: str = "xray",
                   shards: dict[str, int] | None = None) -> DataFrame:
    """Expected shard files absent from a build's ``records`` folder; empty when the build is complete."""
    return spark.createDataFrame(absent_shards(folder, name, dict(shards or DEFAULT_SHARDS)),
                                 "split string, shard_id int, file_name string")


def read_shards(spark: SparkSession, folder: str, name: str = "xray") -> DataFrame:
    """``(image_index, split, shard_id, labels, file_name)`` of every record in a build's shard files."""
    records = read_records(spark, f"{folder.rstrip('/')}/records/{name}_*{RECORD_SUFFIX}",
                           "`image/filename` string, `image/class/id` array<float>, _file string")
    part = lambda i: F.regexp_extract("_file", rf"_([a-z]+)_(\d{{5}})-of-\d{{5}}{re.escape(RECORD_SUFFIX)}$", i)
    return records.select(F.col("`image/filename`").alias("image_index"), part(1).alias("split"), part(2).cast("int").alias("shard_id"),
                          F.col("`image/class/id`").alias("labels"), F.col("_file").alias("file_name"))


def scan_multilabel_records(spark: SparkSession, pattern: str, num_labels: int = 15) -> DataFrame:
    """Multi-label records read back; a label vector of another length fails the read."""
    records = read_records(spark, pattern, "`image/filename` string, `image/format` string, "
                                           "`image/class/id` array<float>, `image/encoded` binary")
    labels = F.col("`image/class/id`")
    checked = F.when(F.size(labels) == num_labels, labels).otherwise(
        F.raise_error(F.concat(F.lit("label vector of wrong length for "), F.col("`image/filename`"))))
    return records.select(F.col("`image/filename`").alias("filename"), F.col("`image/format`").alias("format"),
                          checked.alias("labels"), F.octet_length("`image/encoded`").cast("bigint").alias("length"))


def scan_train_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Build the chest dataset, then read its train shards back."""
    out = output_folder(spark, output, "manifest_scan")
    build_manifest_dataset(spark, tables, output=out)
    return scan_multilabel_records(spark, f"{out}/records/xray_train_*{RECORD_SUFFIX}")
