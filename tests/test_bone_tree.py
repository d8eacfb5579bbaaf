import math

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_offsets_against_cumulative_sums(spark, partitions):
    from xrayflow.operators.ordering import running_offsets
    rows = [(f"k{i:03d}" if i != 7 else None, (i * 37) % 11) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, w long")
    got = {r.key: r._offset for r in running_offsets(df, [F.col("key")], weight="w", partitions=partitions).collect()}
    expected, total = {}, 0
    for key, w in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "")):
        expected[key] = total
        total += w
    assert got == expected
    counted = running_offsets(df, [F.col("w").desc(), F.col("key").asc()], partitions=partitions).collect()
    assert sorted(r._offset for r in counted) == list(range(60))
