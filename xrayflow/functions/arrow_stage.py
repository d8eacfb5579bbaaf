"""Running a per-row Python kernel over Arrow batches with ``mapInArrow``.

Catalyst cannot see into Python, so callers project to the columns the kernel needs
before calling :func:`map_rows`, and fuse consecutive image steps into one kernel. Output
batches are cut at a bounded number of rows so that decoded pixels never pile up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from xrayflow.session import ship_package

OUTPUT_BATCH_ROWS = 256

# Rows go to Python workers in batches of about this size: several copies of a batch exist at once, in
# the JVM and in every worker, and Spark's own limit of 64 MB would fill an executor with them.
BATCH_BYTES = 1 << 20


def bound_batches(df: DataFrame) -> None:
    """Lower the session's limit on the bytes of an Arrow batch to :data:`BATCH_BYTES`."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def arrow_stage(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function that yields columns by name; they are cast to ``schema``."""
    ship_package(df.sparkSession)
    bound_batches(df)
    out = _parse_datatype_string(schema)
    arrow = to_arrow_schema(out)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in run(source):
            arrays = [columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
                      for f in arrow]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow)], schema=arrow)
        # Spark keeps idle workers for later tasks: they must not keep this one's memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(batches, out)


def _column(values: list, field: pa.Field) -> pa.Array:
    kind = field.type
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        item = kind.value_type
        mask = np.fromiter((v is None for v in values), dtype=bool, count=len(values))
        pieces = [np.asarray(v).reshape(-1) if v is not None else np.empty(0) for v in values]
        lengths = np.fromiter((p.size for p in pieces), dtype=np.int64, count=len(pieces))
        offsets = np.zeros(len(pieces) + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        if pa.types.is_string(item) or pa.types.is_binary(item):
            flat = pa.array([x for p in pieces for x in p.tolist()], type=item)
        else:
            flat_np = np.concatenate(pieces) if pieces else np.empty(0)
            flat = pa.array(flat_np.astype(item.to_pandas_dtype(), copy=False), type=item)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat,
                                        mask=pa.array(mask) if mask.any() else None)
    return pa.array(values, type=kind)


def map_partitions(df: DataFrame, fn: Callable[[Iterator[dict]], Iterable[dict]],
                   schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to the rows of each partition inside Spark tasks.

    ``fn`` takes an iterator of input rows (dicts of Python values) and yields output rows
    as dicts keyed by the names of ``schema``; list-typed outputs may be NumPy arrays. It
    may keep state across the rows of its partition, for example a partial aggregate.
    """
    ship_package(df.sparkSession)
    bound_batches(df)
    out_schema = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            columns = batch.to_pydict()
            keys = list(columns)
            for i in range(batch.num_rows):
                yield {k: columns[k][i] for k in keys}

    def emit(buffer):
        return pa.RecordBatch.from_arrays([_column(buffer[n], arrow_schema.field(n)) for n in names],
                                          schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = {n: [] for n in names}
        count = 0
        for out in fn(rows_of(batches)):
            for n in names:
                buffer[n].append(out.get(n))
            count += 1
            if count >= OUTPUT_BATCH_ROWS:
                yield emit(buffer)
                buffer = {n: [] for n in names}
                count = 0
        if count:
            yield emit(buffer)

    return df.mapInArrow(run, out_schema)


def map_rows(df: DataFrame, kernel: Callable[[dict], Iterable[dict]], schema: str | StructType) -> DataFrame:
    """Apply ``kernel`` to every row of ``df`` inside Spark tasks.

    ``kernel`` takes a row as a dict of Python values and yields zero or more output rows
    as dicts keyed by the names of ``schema``.
    """
    def fn(rows):
        for row in rows:
            yield from kernel(row)

    return map_partitions(df, fn, schema)
