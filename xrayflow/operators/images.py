"""Image jobs over a table of encoded files ``(path, content)``.

Every operator decodes inside one ``mapInArrow`` stage and emits only its result, so
decoded pixels never cross a shuffle. Callers filter and project before calling (paths
and bytes only), and chain steps by composing kernels rather than stages. Rows whose
bytes are not a complete 8-bit PNG are left out unless the operator reports them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrayflow.functions import imaging
from xrayflow.functions.arrow_stage import map_partitions, map_rows
from xrayflow.functions.png import to_rgb, try_decode_png


def _decoded(df: DataFrame, kernel, schema: str, keep=("path",)) -> DataFrame:
    """Run ``kernel(row, pixels)`` on each decodable image; pixels are as stored (uint8)."""

    def run(row):
        pixels = try_decode_png(row["content"])
        if pixels is None:
            return
        yield from kernel(row, pixels)

    return map_rows(df.select(*keep, "content"), run, schema)


def decode_rgb(df: DataFrame) -> DataFrame:
    """``(path, height, width, data array<int>)``: RGB values 0..255, channel last."""
    def kernel(row, px):
        rgb = to_rgb(px)
        yield {"path": row["path"], "height": rgb.shape[0], "width": rgb.shape[1],
               "data": rgb.reshape(-1).astype(np.int32)}
    return _decoded(df, kernel, "path string, height int, width int, data array<int>")


def scale_to_unit(df: DataFrame) -> DataFrame:
    """``(path, height, width, data array<float>)`` with values ``v / 255`` in [0, 1]."""
    def kernel(row, px):
        rgb = to_rgb(px)
        yield {"path": row["path"], "height": rgb.shape[0], "width": rgb.shape[1],
               "data": imaging.scale_to_unit(rgb).reshape(-1).astype(np.float32)}
    return _decoded(df, kernel, "path string, height int, width int, data array<float>")


def probe(df: DataFrame, keep=("path",), keep_schema: str = "path string") -> DataFrame:
    """Every row with its stored height, width and channel count, or -1s when it doesn't decode.

    The ``keep`` columns (described by ``keep_schema``) pass through unchanged, so callers
    need no join back to their input.
    """
    def run(row):
        out = {k: row[k] for k in keep}
        px = try_decode_png(row["content"])
        if px is None:
            out.update(height=-1, width=-1, channels=-1, decoded=False, empty=not row["content"])
        else:
            out.update(height=px.shape[0], width=px.shape[1], channels=px.shape[2], decoded=True, empty=False)
        yield out
    return map_rows(df.select(*keep, "content"), run,
                    f"{keep_schema}, height int, width int, channels int, decoded boolean, empty boolean")


def channel_stats(df: DataFrame) -> DataFrame:
    """Mean and population stddev of each stored channel (no conversion), values ``v / 255``."""
    def kernel(row, px):
        flat = imaging.scale_to_unit(px).reshape(-1, px.shape[2])
        means = flat.mean(axis=0)
        stds = np.sqrt(((flat - means) ** 2).mean(axis=0))
        for c in range(px.shape[2]):
            yield {"path": row["path"], "channel": c, "mean": float(means[c]), "stddev": float(stds[c])}
    return _decoded(df, kernel, "path string, channel int, mean double, stddev double")


def mean_mad(df: DataFrame) -> DataFrame:
    """Mean and mean absolute deviation of the RGB values in [0, 1]."""
    def kernel(row, px):
        v = imaging.scale_to_unit(to_rgb(px))
        m = float(v.mean())
        yield {"path": row["path"], "mean": m, "mad": float(np.abs(v - m).mean())}
    return _decoded(df, kernel, "path string, mean double, mad double")


STATS_SCHEMA = ("gen_mean double, gen_var double, gen_stddev double, r_mean double, r_stddev double, "
                "g_mean double, g_stddev double, b_mean double, b_stddev double")


def image_statistics(df: DataFrame, keep=("path",), keep_schema: str = "path string") -> DataFrame:
    """Height, width and the eight statistics of each image's RGB values in [0, 1]."""
    def kernel(row, px):
        rgb = to_rgb(px)
        out = {k: row[k] for k in keep}
        out.update(height=rgb.shape[0], width=rgb.shape[1])
        out.update(imaging.image_statistics(imaging.scale_to_unit(rgb)))
        yield out
    return _decoded(df, kernel, f"{keep_schema}, height int, width int, {STATS_SCHEMA}", keep=keep)


def resize(df: DataFrame, height: int, width: int) -> DataFrame:
    """Bilinear resize to ``height x width`` ignoring aspect ratio (values in [0, 1])."""
    def kernel(row, px):
        out = imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(px)), height, width)
        yield {"path": row["path"], "data": out.reshape(-1).astype(np.float32)}
    return _decoded(df, kernel, "path string, data array<float>")


def resize_shortest_side(df: DataFrame, side: int) -> DataFrame:
    """Aspect-preserving resize so that the shorter side is ``side``."""
    def kernel(row, px):
        rgb = imaging.scale_to_unit(to_rgb(px))
        h, w = imaging.shortest_side_size(rgb.shape[0], rgb.shape[1], side)
        out = imaging.resize_bilinear(rgb, h, w)
        yield {"path": row["path"], "height": h, "width": w, "data": out.reshape(-1).astype(np.float32)}
    return _decoded(df, kernel, "path string, height int, width int, data array<float>")


def crop(df: DataFrame, off_y: int, off_x: int, crop_h: int, crop_w: int) -> DataFrame:
    """A fixed box; an image that does not contain it fails the job."""
    def kernel(row, px):
        box = imaging.crop(to_rgb(px), off_y, off_x, crop_h, crop_w)
        yield {"path": row["path"], "data": box.reshape(-1).astype(np.int32)}
    return _decoded(df, kernel, "path string, data array<int>")


def center_crop(df: DataFrame, crop_h: int, crop_w: int) -> DataFrame:
    """The central box at offset ``((H - h) div 2, (W - w) div 2)``."""
    def kernel(row, px):
        rgb = to_rgb(px)
        oy, ox = (rgb.shape[0] - crop_h) // 2, (rgb.shape[1] - crop_w) // 2
        box = imaging.crop(rgb, oy, ox, crop_h, crop_w)
        yield {"path": row["path"], "off_y": oy, "off_x": ox, "data": box.reshape(-1).astype(np.int32)}
    return _decoded(df, kernel, "path string, off_y int, off_x int, data array<int>")


def random_crop(df: DataFrame, crop_h: int, crop_w: int, seed_cols=("u_y", "u_x")) -> DataFrame:
    """A box at an offset drawn from two uniform [0, 1) columns supplied by the caller.

    The draws are made in Spark from a seed and the key (see :mod:`xrayflow.operators.ordering`),
    so they do not depend on partitioning; ``offset = floor(u * (size - crop + 1))``.
    """
    uy, ux = seed_cols

    def kernel(row, px):
        rgb = to_rgb(px)
        span_y, span_x = rgb.shape[0] - crop_h + 1, rgb.shape[1] - crop_w + 1
        if span_y <= 0 or span_x <= 0:
            raise ValueError(f"{row['path']}: image smaller than the {crop_h}x{crop_w} crop")
        oy, ox = int(row[uy] * span_y), int(row[ux] * span_x)
        box = imaging.crop(rgb, oy, ox, crop_h, crop_w)
        yield {"path": row["path"], "off_y": oy, "off_x": ox, "data": box.reshape(-1).astype(np.int32)}
    return _decoded(df, kernel, "path string, off_y int, off_x int, data array<int>", keep=("path", uy, ux))


def random_flip(df: DataFrame, flip_col: str = "flipped") -> DataFrame:
    """Left-right mirror of the images whose boolean ``flip_col`` is true."""
    def kernel(row, px):
        rgb = to_rgb(px)
        out = imaging.flip_left_right(rgb) if row[flip_col] else rgb
        yield {"path": row["path"], "flipped": bool(row[flip_col]), "data": out.reshape(-1).astype(np.int32)}
    return _decoded(df, kernel, "path string, flipped boolean, data array<int>", keep=("path", flip_col))


def normalize(df: DataFrame) -> DataFrame:
    """Per-channel standardisation of RGB values in [0, 1] with the fixed dataset statistics."""
    def kernel(row, px):
        out = imaging.normalize_channels(imaging.scale_to_unit(to_rgb(px)))
        yield {"path": row["path"], "data": out.reshape(-1).astype(np.float32)}
    return _decoded(df, kernel, "path string, data array<float>")


def preprocess_eval(df: DataFrame, height: int, width: int) -> DataFrame:
    """Evaluation preprocessing: resize to ``height x width``, then standardise channels."""
    def kernel(row, px):
        small = imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(px)), height, width)
        yield {"path": row["path"], "data": imaging.normalize_channels(small).reshape(-1).astype(np.float32)}
    return _decoded(df, kernel, "path string, data array<float>")


def _merge_moments(partials: DataFrame, group: str) -> DataFrame:
    """Merge the ``(n, mean, m2)`` vectors of each ``group`` value within every partition.

    Vectors are read straight from the Arrow list columns and combined with Chan's formula
    one at a time, so a task holds one running vector per group however many it merges.
    """
    import pyarrow as pa

    from xrayflow.session import ship_package
    ship_package(partials.sparkSession)
    schema = partials.schema

    def vectors(column):
        offsets = np.asarray(column.offsets)
        values = column.values.to_numpy(zero_copy_only=False)
        return [values[offsets[i]:offsets[i + 1]] for i in range(len(column))]

    def run(batches):
        acc = {}
        for batch in batches:
            rows = zip(batch.column(group).to_pylist(), batch.column("n").to_pylist(),
                       vectors(batch.column("mean")), vectors(batch.column("m2")))
            for key, n, mean, m2 in rows:
                state = acc.get(key)
                if state is None:
                    acc[key] = [n, mean.astype(np.float64), m2.astype(np.float64)]
                    continue
                total = state[0] + n
                delta = mean - state[1]
                state[1] = state[1] + delta * (n / total)
                state[2] = state[2] + m2 + delta * delta * (state[0] * n / total)
                state[0] = total
        for key, (n, mean, m2) in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.string()), pa.array([n], pa.int64()),
                 pa.array([mean], pa.list_(pa.float64())), pa.array([m2], pa.list_(pa.float64()))],
                names=[group, "n", "mean", "m2"])

    return partials.mapInArrow(run, schema)


# Partials of one group are first merged in this many separate tasks, then in one.
MOMENT_MERGE_FAN_IN = 256


def pixel_moments(df: DataFrame, size: int, group: str) -> DataFrame:
    """Per-pixel count, mean and population stddev of images resized to ``size x size``,
    for each value of the column ``group``.

    Each task folds its images into one running (count, mean, M2) vector per group with
    NumPy (Welford's update), so the shuffle carries one vector per task and group, never
    one row per pixel of every image. The vectors are then merged with Chan's formula in two
    levels: partials spread by their source partition over ``MOMENT_MERGE_FAN_IN`` slots
    per group, then one vector per group, so no task receives every partial of a large
    group and only the final vectors become per-pixel rows. Chan's formula keeps a
    one-image group at exactly zero spread.
    """
    n_values = size * size * 3

    def fold(rows):
        acc = {}
        for row in rows:
            px = try_decode_png(row["content"])
            if px is None:
                continue
            v = imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(px)), size, size).reshape(-1)
            key = row[group]
            state = acc.get(key)
            if state is None:
                acc[key] = [1, v.copy(), np.zeros(n_values)]
                continue
            state[0] += 1
            delta = v - state[1]
            state[1] += delta / state[0]
            state[2] += delta * (v - state[1])
        for key, (n, mean, m2) in acc.items():
            yield {group: key, "n": n, "mean": mean, "m2": m2}

    partials = map_partitions(df.select(group, "content"), fold,
                              f"{group} string, n bigint, mean array<double>, m2 array<double>")
    slot = F.pmod(F.spark_partition_id(), F.lit(MOMENT_MERGE_FAN_IN))
    spread = partials.withColumn("_slot", slot).repartition(group, "_slot").drop("_slot")
    final = _merge_moments(_merge_moments(spread, group).repartition(group), group)
    merged = final.select(group, "n", F.posexplode(F.arrays_zip("mean", "m2")).alias("i", "v")).select(
        group, "i", "n", F.col("v.mean").alias("mean"), F.col("v.m2").alias("m2"))
    return merged.select(
        group,
        (F.col("i") / (size * 3)).cast("int").alias("y"),
        ((F.col("i") / 3).cast("int") % size).cast("int").alias("x"),
        (F.col("i") % 3).cast("int").alias("c"),
        "mean",
        F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / F.col("n")).alias("stddev"),
        F.col("n").cast("bigint").alias("n"))
