"""A score table kept up to date by merging batches on ``score_id``.

Each merge writes a new complete version ``version={n}``: the previous version without
the batch's ids, plus the batch with one row per id. A version counts only once its
write has committed (``_SUCCESS``), so a merge stopped halfway is simply redone, and
applying the same batch again leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xrayflow.sources.record_source import filesystem


def committed_versions(folder: str) -> list[int]:
    from pyarrow import fs as pafs
    filesys, local = filesystem(folder)
    if filesys.get_file_info(local).type == pafs.FileType.NotFound:
        return []
    out = []
    for info in filesys.get_file_info(pafs.FileSelector(local)):
        name = info.path.rsplit("/", 1)[-1]
        if info.type == pafs.FileType.Directory and name.startswith("version="):
            if filesys.get_file_info(f"{info.path}/_SUCCESS").type != pafs.FileType.NotFound:
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, folder: str, schema) -> DataFrame:
    versions = committed_versions(folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/version={versions[-1]:08d}")


def merge_batch(spark: SparkSession, folder: str, batch: DataFrame, key: str = "score_id") -> int:
    """Merge ``batch`` into the table at ``folder``; returns the new version number."""
    versions = committed_versions(folder)
    current = read_current(spark, folder, batch.schema)
    incoming = batch.dropDuplicates([key])
    kept = current.join(incoming.select(key), key, "left_anti")
    merged = kept.unionByName(incoming)
    version = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{folder}/version={version:08d}")
    return version
