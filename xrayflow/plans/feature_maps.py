"""Jobs over stored last-layer activations: pooled features and class activation maps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import map_rows
from xrayflow.operators import features as FT
from xrayflow.operators import images as I
from xrayflow.operators.neighbours import similar_vectors
from xrayflow.plans.common import BONE_ROOT
from xrayflow.tables import read_table


def global_avg_pool(spark: SparkSession, tables: str) -> DataFrame:
    """The mean of each channel over all positions of each complete feature map."""
    return FT.global_avg_pool(read_table(spark, tables, "feature_maps"))


GLOBAL_AVG_POOL_SQL = """
SELECT map_id, class_id,
       list_transform(range(channels), lambda k:
         list_sum(list_transform(range(height * width), lambda p: activations[p * channels + k + 1]::DOUBLE))
         / (height * width)) AS pooled
FROM feature_maps WHERE len(activations) = height * width * channels
"""


def activation_maps(spark: SparkSession, tables: str) -> DataFrame:
    """Class activation map of each feature map, divided by the map's maximum."""
    cams = FT.activation_maps(read_table(spark, tables, "feature_maps"), read_table(spark, tables, "cam_weights"))
    return cams.select("map_id", "image_path", "class_id", "cam")


ACTIVATION_MAPS_SQL = """
WITH s AS (
  SELECT m.map_id, m.image_path, m.class_id,
         list_transform(range(m.height * m.width), lambda p:
           list_sum(list_transform(range(m.channels), lambda k:
             m.activations[p * m.channels + k + 1]::DOUBLE * w.weights[k + 1]::DOUBLE))) AS s
  FROM feature_maps m JOIN cam_weights w ON w.class_id = m.class_id
  WHERE len(m.activations) = m.height * m.width * m.channels AND len(w.weights) = m.channels)
SELECT map_id, image_path, class_id,
       CASE WHEN list_max(s) <> 0 THEN list_transform(s, lambda v: v / list_max(s)) END AS cam
FROM s
"""


# Positions with at least this share of a map's largest evidence are hot.
HOT_SHARE = 0.2
# Values closer than this share of the largest one are equal.
TIE = 1e-9


def hottest_region(s: np.ndarray) -> np.ndarray | None:
    """``(row, column)`` of the largest value of ``s`` and of all hot ones joined to it through shared sides,
    or None if no value is above 0. Of equal values the first counts."""
    top = s.max()
    if not top > 0:
        return None
    hot = s >= (HOT_SHARE - TIE) * top
    first = np.unravel_index(np.argmax(s >= (1 - TIE) * top), s.shape)
    region, edge = {first}, [first]
    while edge:
        y, x = edge.pop()
        for near in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
            if near not in region and 0 <= near[0] < s.shape[0] and 0 <= near[1] < s.shape[1] and hot[near]:
                region.add(near)
                edge.append(near)
    return np.array(sorted(region))


def locate_findings(spark: SparkSession, tables: str) -> DataFrame:
    """The box, in image pixels, around the region that spoke most for each feature map's class.

    Maps without positive evidence, and those whose image is not stored or can't be decoded, have no box.
    Only images with a map are decoded, each once, and only their sizes leave that step."""
    maps = read_table(spark, tables, "feature_maps")
    files = read_table(spark, tables, "image_files").select("path", "content")
    mapped = files.join(maps.select(F.col("image_path").alias("path")).distinct(), "path", "left_semi")
    sizes = I.probe(mapped).where("decoded").select(F.col("path").alias("image_path"), F.col("height").alias("image_height"),
                                                    F.col("width").alias("image_width"))

    def kernel(row):
        region = hottest_region(np.array(row["s"], dtype=float).reshape(row["height"], row["width"]))
        if region is not None:
            (y0, x0), (y1, x1) = region.min(axis=0), region.max(axis=0) + 1
            yield {**row, "cells": len(region), "y0": int(y0), "x0": int(x0), "y1": int(y1), "x1": int(x1)}

    regions = map_rows(FT.class_evidence(maps, read_table(spark, tables, "cam_weights")), kernel,
                       "map_id long, image_path string, class_id long, height int, width int, cells int, y0 int, x0 int, y1 int, x1 int")
    pixels = lambda edge, side: (F.col(edge) * F.col(f"image_{side}") / F.col(side)).cast("double")
    return regions.join(sizes, "image_path").select(
        "map_id", "image_path", "class_id", "cells", pixels("y0", "height").alias("top"), pixels("x0", "width").alias("left"),
        pixels("y1", "height").alias("bottom"), pixels("x1", "width").alias("right"))


def similar_cases(spark: SparkSession, tables: str) -> DataFrame:
    """The five feature maps of other patients that are most like each map, by the cosine of their pooled vectors.

    Maps whose path names no patient folder, and those with an all-zero vector, neither ask nor answer."""
    patient = F.regexp_extract("image_path", f"^{BONE_ROOT}[^/]*/[^/]*/([^/]+)/", 1).alias("owner")
    pooled = FT.global_avg_pool(read_table(spark, tables, "feature_maps"), keep=(F.col("map_id").alias("id"), patient)).where("owner <> ''")
    length = F.sqrt(F.aggregate("pooled", F.lit(0.0), lambda s, x: s + x * x))
    unit = F.zip_with("pooled", F.array_repeat("length", F.size("pooled")), lambda x, n: x / n)
    vectors = pooled.withColumn("length", length).where("length > 0").select("id", "owner", unit.alias("v"))
    return similar_vectors(vectors).select(F.col("id").alias("map_id"), "rank", "neighbour_id", "similarity")
