"""Operators over feature maps ``(map_id, image_path, class_id, height, width, channels,
activations)``; activations are row-major with channel last, index ``(y * width + x) * channels + c``.

All work is array arithmetic on one row, done with higher-order functions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(maps: DataFrame) -> DataFrame:
    """Maps whose activations hold exactly ``height * width * channels`` values."""
    return maps.where(F.size("activations") == F.col("height") * F.col("width") * F.col("channels"))


def channel_means(act: Column, positions: Column, channels: Column) -> Column:
    """``pooled[k]``: the mean over positions of channel ``k``."""
    return F.transform(
        F.sequence(F.lit(0), channels - 1),
        lambda k: F.aggregate(F.sequence(F.lit(0), positions - 1), F.lit(0.0),
                              lambda acc, p: acc + F.element_at(act, p * channels + k + 1).cast("double"))
        / positions)


def global_avg_pool(maps: DataFrame, keep=("map_id", "class_id")) -> DataFrame:
    """The ``keep`` columns and one vector per map, ``pooled``: the spatial mean of each channel."""
    positions = F.col("height") * F.col("width")
    return complete(maps).select(*keep,
                                 channel_means(F.col("activations"), positions, F.col("channels")).alias("pooled"))


def weighted_channel_sum(act: Column, weights: Column, positions: Column, channels: Column) -> Column:
    """``s[p] = sum_k act[p * channels + k] * weights[k]`` for every position ``p``."""
    return F.transform(
        F.sequence(F.lit(0), positions - 1),
        lambda p: F.aggregate(F.sequence(F.lit(0), channels - 1), F.lit(0.0),
                              lambda acc, k: acc + F.element_at(act, p * channels + k + 1).cast("double")
                              * F.element_at(weights, k + 1).cast("double")))


def class_evidence(maps: DataFrame, weights: DataFrame) -> DataFrame:
    """Per feature map, ``s``: the sum of its channels at each position, weighted for its class.

    The class weight table has one row per class and is joined by ``class_id``.
    """
    joined = complete(maps).join(weights.select("class_id", F.col("weights")), "class_id")
    joined = joined.where(F.size("weights") == F.col("channels"))
    s = weighted_channel_sum(F.col("activations"), F.col("weights"),
                             F.col("height") * F.col("width"), F.col("channels"))
    return joined.select("map_id", "image_path", "class_id", "height", "width", s.alias("s"))


def activation_maps(maps: DataFrame, weights: DataFrame) -> DataFrame:
    """Class activation map per feature map: its :func:`class_evidence` divided by the maximum.

    Negative values are kept; a map whose maximum is 0 gets a null map.
    """
    top = F.array_max("s")
    return class_evidence(maps, weights).select("map_id", "image_path", "class_id", "height", "width",
                           F.when(top != 0, F.transform("s", lambda v: v / top)).alias("cam"))
