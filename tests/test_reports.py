import re

import pytest

from pyspark.sql import functions as F
from xrayflow.operators.ordering import running_offsets


def test_offsets_are_complete_with_further_columns(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    got = running_offsets(rows, [F.col("k")]).agg(F.countDistinct("_offset"), F.min("_offset"), F.max("_offset")).first()
    assert tuple(got) == (300_000, 0, 299_999)


def write_reports(spark, folder, lines):
    """A made-up report file."""
    spark.createDataFrame([("a.txt", "sentence\tlabel\n" + "".join(f"{line}\t1\n" for line in lines))], "path string, content string"
                          ).write.parquet(f"{folder}/report_files.parquet")
    return str(folder)
