"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from xrayflow.session import new_work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back: later steps start from the
    stored table, and losing an executor does not repeat what came before."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to clash with no column of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name = "_" + name
    return name
