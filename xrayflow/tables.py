"""Reading the stored tables of a dataset folder.

A dataset folder holds one Parquet table per name (``{folder}/{name}.parquet``). Every
job reads through :func:`read_table` so that column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The stored table ``name`` of the dataset folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``name`` as a stream of its files, be it a single file or a folder of part files."""
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern that matches only this path: a plain path would have to be a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
