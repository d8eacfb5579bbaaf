"""Operators over file listings ``(path, modified_at, length, content)``.

A listing comes from a stored table or from ``spark.read.format("binaryFile")``; paths
are compared as stored. Paths below a dataset root follow the layouts
``{root}{split}/{x}_{GROUP}/{patient}/{study}_{label}/{file}`` (bone tree) and
``{root}{file}`` (flat image folder).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.columns import after_last, path_segments
from xrayflow.functions.png import PNG_SIGNATURE


def scan_binary_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """A listing of every file under ``root``, recursively, in the listing layout."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def glob_regex(pattern: str) -> str:
    """An anchored regular expression for a glob: ``*`` and ``?`` never cross ``/``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matching(files: DataFrame, pattern: str) -> DataFrame:
    return files.where(F.col("path").rlike(glob_regex(pattern)))


def tree_listing(files: DataFrame, root: str) -> DataFrame:
    """Files under ``root`` with ``rel_path`` and ``depth`` (segments of ``rel_path``)."""
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    return (files.where(F.col("path").startswith(root))
            .select("path", rel.alias("rel_path"), F.size(F.split(rel, "/", -1)).cast("int").alias("depth"),
                    "length", "modified_at"))


def bone_parts(root: str) -> dict[str, Column]:
    """Column expressions for the parts of a bone-tree path below ``root``."""
    segs = path_segments(F.col("path"), root)
    n = F.size(segs)

    def folder(i: int) -> Column:
        return F.when(n > i + 1, F.element_at(segs, i + 1))

    parent = F.when(n >= 2, F.element_at(segs, -2))
    return {
        "split_folder": folder(0),
        "group_folder": folder(1),
        "patient": folder(2),
        "parent": parent,
        "group_name": after_last(folder(1), "_"),
        "label_name": after_last(parent, "_"),
    }


def eval_split(split_folder: Column) -> Column:
    """``train`` stays, ``valid`` is written as ``eval``; any other folder gives null."""
    return F.when(split_folder == "train", F.lit("train")).when(split_folder == "valid", F.lit("eval"))


def byte_format(content: Column) -> Column:
    """The format shown by the leading bytes: "" for no bytes, png, jpeg, html or other.

    png needs the full 8-byte signature (even if the file is cut later); html means the
    first byte that is not ASCII white space is ``<``, however many stand before it.
    """
    html = F.regexp_like(F.decode(content, "ISO-8859-1"), F.lit(r"^[\x20\x09-\x0D]*+<"))
    return (F.when(F.length(content) == 0, F.lit(""))
            .when(F.substring(content, 1, 8) == F.lit(PNG_SIGNATURE), F.lit("png"))
            .when(F.substring(content, 1, 3) == F.unhex(F.lit("FFD8FF")), F.lit("jpeg"))
            .when(html, F.lit("html"))
            .otherwise(F.lit("other")))
