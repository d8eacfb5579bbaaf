"""Chest label manifests kept as CSV files with a header row.

Jobs read the manifest as the ``finding_manifest`` table of a dataset folder. A manifest
delivered as CSV is read with a declared schema (no type inference pass over the file):
columns are taken by position, the header row is skipped, and a field that does not parse
as its type becomes null, so the manifest audit reports the row instead of the read
failing. :func:`store_manifest_csv` writes it as the folder's table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xrayflow.tables import table_path

MANIFEST_SCHEMA = ("image_index string, finding_labels string, follow_up long, patient_id long, patient_age long, "
                   "patient_sex string, view_position string, orig_width long, orig_height long, "
                   "pixel_spacing double")


def read_manifest_csv(spark: SparkSession, path: str, schema: str = MANIFEST_SCHEMA, delimiter: str = ",") -> DataFrame:
    """The manifest rows of one CSV file, a folder or a glob of them, in ``schema``'s columns.

    Several files are read in parallel, and a large file is split across tasks.
    """
    return (spark.read.option("header", True).option("delimiter", delimiter).option("mode", "PERMISSIVE")
            .option("enforceSchema", True).schema(schema).csv(path))


def store_manifest_csv(spark: SparkSession, path: str, tables: str, schema: str = MANIFEST_SCHEMA) -> str:
    """Write the CSV manifest at ``path`` as the ``finding_manifest`` table of ``tables``."""
    target = table_path(tables, "finding_manifest")
    read_manifest_csv(spark, path, schema).write.mode("overwrite").parquet(target)
    return target
