"""A Spark data source for record files (format name ``tfrecord``).

Reading: ``spark.read.format("tfrecord").schema(schema).load(pattern)``. Each file is one
input partition; every schema field names a feature, read as a scalar (exactly one value)
or as an array. A truncated frame, a bad checksum or a missing feature fails the task.
The optional columns ``_file`` and ``_index`` (long) carry the source file name and the
record's position in it; if only they are asked for, no record is decoded. A nullable scalar field
with no values reads as null, which is how a null is written.

Writing: ``df.write.format("tfrecord").option("path", folder).save()``. The column
``_file`` names each row's target file below the folder; all other columns become
features. Rows of one file must sit in one partition (range-partition on ``_file``).
Each task writes attempt-specific temporary files; the job commit renames them to their
final names and creates empty files for names listed in the ``expected_files`` option,
so a retried or stopped job never leaves a partial or duplicate file under a final name.
With the ``keep_finished`` option each file gets its final name as soon as it is written, so a
stopped job keeps what it finished; the rows of a file must then come in a fixed order.
"""

from __future__ import annotations

import fnmatch
import json
import posixpath
import uuid
from dataclasses import dataclass, field

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructType)

from xrayflow.sources.records import RecordError, count_frames, decode_example, encode_example, frame, stream_frames

FILE_COLUMN = "_file"
INDEX_COLUMN = "_index"
TEMP_FOLDER = "_temporary"


def filesystem(path: str):
    """A pyarrow filesystem and the path within it, for local paths and URIs."""
    from pyarrow import fs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), local
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def list_files(pattern: str) -> list[str]:
    """Files matching a path or a glob in the last segments, skipping ``_`` and ``.`` names."""
    from pyarrow import fs as pafs
    filesys, local = filesystem(pattern)
    if not any(ch in local for ch in "*?["):
        info = filesys.get_file_info(local)
        if info.type == pafs.FileType.File:
            return [local]
        selector = pafs.FileSelector(local, recursive=True)
        infos = filesys.get_file_info(selector)
        return sorted(i.path for i in infos if i.type == pafs.FileType.File
                      and not posixpath.basename(i.path).startswith(("_", ".")))
    parts = local.split("/")
    first_glob = next(i for i, p in enumerate(parts) if any(ch in p for ch in "*?["))
    base = "/".join(parts[:first_glob]) or "/"
    infos = filesys.get_file_info(pafs.FileSelector(base, recursive=True))
    out = []
    for info in infos:
        if info.type != pafs.FileType.File or posixpath.basename(info.path).startswith(("_", ".")):
            continue
        segs = info.path.split("/")
        if len(segs) == len(parts) and all(fnmatch.fnmatchcase(s, p) for s, p in zip(segs, parts)):
            out.append(info.path)
    return sorted(out)


def _kind(data_type) -> str:
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    if isinstance(data_type, (BinaryType, StringType)):
        return "bytes"
    if isinstance(data_type, (FloatType, DoubleType)):
        return "float"
    if isinstance(data_type, (LongType, IntegerType)):
        return "int64"
    raise TypeError(f"unsupported record field type {data_type}")


def _convert(values: list, data_type, nullable: bool = False):
    element = data_type.elementType if isinstance(data_type, ArrayType) else data_type
    if isinstance(element, StringType):
        values = [v.decode("utf-8") for v in values]
    elif isinstance(element, (LongType, IntegerType)):
        values = [int(v) for v in values]
    elif isinstance(element, (FloatType, DoubleType)):
        values = [float(v) for v in values]
    else:
        values = [bytes(v) for v in values]
    if isinstance(data_type, ArrayType):
        return values
    if not values and nullable:
        return None
    if len(values) != 1:
        raise RecordError(f"expected one value, found {len(values)}")
    return values[0]


@dataclass
class FilePartition(InputPartition):
    path: str


class RecordReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.pattern = options.get("path")
        self.schema = schema

    def partitions(self):
        return [FilePartition(p) for p in list_files(self.pattern)]

    def read(self, partition):
        filesys, _ = filesystem(self.pattern)
        fields = self.schema.fields
        wanted = {f.name for f in fields} - {FILE_COLUMN, INDEX_COLUMN}
        if not wanted:
            with filesys.open_input_file(partition.path) as file:
                count = count_frames(file)
            for index in range(count):
                yield tuple(posixpath.basename(partition.path) if f.name == FILE_COLUMN else index for f in fields)
            return
        with filesys.open_input_stream(partition.path) as stream:
            for index, payload in enumerate(stream_frames(stream)):
                example = decode_example(payload, wanted)
                row = []
                for f in fields:
                    if f.name == FILE_COLUMN:
                        row.append(posixpath.basename(partition.path))
                        continue
                    if f.name == INDEX_COLUMN:
                        row.append(index)
                        continue
                    if f.name not in example:
                        raise RecordError(f"{partition.path}: missing feature {f.name}")
                    row.append(_convert(example[f.name][1], f.dataType, f.nullable))
                yield tuple(row)


@dataclass
class WrittenFiles(WriterCommitMessage):
    files: list = field(default_factory=list)  # (temporary path, final path)


class RecordWriter(DataSourceWriter):
    def __init__(self, options: dict, schema: StructType, overwrite: bool):
        self.folder = options["path"].rstrip("/")
        self.expected = json.loads(options.get("expected_files", "[]"))
        self.schema = schema
        self.job_id = options.get("job_id") or uuid.uuid4().hex
        self.keep_finished = options.get("keep_finished") == "true"

    def write(self, iterator):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId()}-{ctx.taskAttemptId()}" if ctx else uuid.uuid4().hex
        filesys, folder = filesystem(self.folder)
        temp = f"{folder}/{TEMP_FOLDER}/{self.job_id}/{attempt}"
        filesys.create_dir(temp, recursive=True)
        names = [f.name for f in self.schema.fields]
        kinds = {f.name: _kind(f.dataType) for f in self.schema.fields if f.name != FILE_COLUMN}
        is_array = {f.name: isinstance(f.dataType, ArrayType) for f in self.schema.fields}
        written, stream, current = [], None, None

        def finish():
            stream.close()
            if self.keep_finished:
                filesys.move(*written[-1])

        try:
            for row in iterator:
                values = dict(zip(names, row))
                target = values[FILE_COLUMN]
                if target != current:
                    if stream is not None:
                        finish()
                    temp_path = f"{temp}/{len(written):06d}"
                    written.append((temp_path, f"{folder}/{target}"))
                    stream = filesys.open_output_stream(temp_path)
                    current = target
                features = {}
                for name, kind in kinds.items():
                    v = values[name]
                    if v is None:
                        features[name] = (kind, [])
                    else:
                        features[name] = (kind, list(v) if is_array[name] else [v])
                stream.write(frame(encode_example(features)))
            if stream is not None:
                finish()
        finally:
            if stream is not None:
                stream.close()
        return WrittenFiles(written)

    def commit(self, messages):
        filesys, folder = filesystem(self.folder)
        finals = set()
        for message in messages:
            for temp_path, final_path in message.files:
                if final_path in finals:
                    raise RecordError(f"{final_path} was written by two tasks")
                finals.add(final_path)
                if not self.keep_finished:
                    filesys.move(temp_path, final_path)
        for name in self.expected:
            path = f"{folder}/{name}"
            if path not in finals:
                with filesys.open_output_stream(path):
                    pass
        filesys.delete_dir(f"{folder}/{TEMP_FOLDER}/{self.job_id}")

    def abort(self, messages):
        filesys, folder = filesystem(self.folder)
        from pyarrow import fs as pafs
        temp = f"{folder}/{TEMP_FOLDER}/{self.job_id}"
        if filesys.get_file_info(temp).type != pafs.FileType.NotFound:
            filesys.delete_dir(temp)


class RecordDataSource(DataSource):
    @classmethod
    def name(cls):
        return "tfrecord"

    def schema(self):
        raise ValueError("record files need an explicit schema")

    def reader(self, schema: StructType):
        return RecordReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool):
        return RecordWriter(self.options, schema, overwrite)


def register(spark) -> None:
    from xrayflow.session import ship_package
    ship_package(spark)
    spark.dataSource.register(RecordDataSource)


def write_records(df, folder: str, expected_files: list[str] | None = None, order_by: list[str] | None = None,
                  keep_finished: bool = False) -> None:
    """Write ``df`` (with a ``_file`` column) as record files below ``folder``.

    Rows are range-partitioned on the file name, so each file is written by exactly one
    task, then sorted by file name and ``order_by`` within the partition; ``order_by``
    columns are not written. ``keep_finished`` needs an ``order_by`` without ties.
    """
    spark = df.sparkSession
    register(spark)
    order_by = list(order_by or [])
    parted = (df.repartitionByRange(len(expected_files), FILE_COLUMN) if expected_files
              else df.repartitionByRange(FILE_COLUMN))
    ordered = parted.sortWithinPartitions(FILE_COLUMN, *order_by)
    if order_by:
        ordered = ordered.drop(*order_by)
    (ordered.write.format("tfrecord").mode("append")
     .option("path", folder)
     .option("expected_files", json.dumps(sorted(expected_files or [])))
     .option("job_id", uuid.uuid4().hex)
     .option("keep_finished", str(keep_finished).lower())
     .save())


def read_records(spark, pattern: str, schema: StructType | str):
    register(spark)
    return spark.read.format("tfrecord").schema(schema).load(pattern)
