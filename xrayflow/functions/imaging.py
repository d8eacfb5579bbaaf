"""NumPy kernels for one decoded image, run inside a Spark task.

Images are ``(height, width, channels)`` arrays, row-major with channel last, so that
``array.reshape(-1)`` gives the stored layout ``(y * width + x) * channels + c``.
"""

from __future__ import annotations

import numpy as np

# Per-channel RGB means and standard deviations of the classifier's training data, on the
# 0..255 scale; normalisation divides both by 255 to work on values in [0, 1].
CHANNEL_MEANS_255 = (123.68, 116.779, 103.939)
CHANNEL_STDS_255 = (58.393, 57.12, 57.375)


def scale_to_unit(img: np.ndarray) -> np.ndarray:
    """uint8 values to float64 in [0, 1] as ``v / 255``."""
    return img.astype(np.float64) / 255.0


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize ignoring aspect ratio.

    Output ``(y, x)`` reads source coordinate ``(y * H / out_h, x * W / out_w)`` with no
    half-pixel offset; the lower neighbour is floored and the upper one clamped to the
    last row or column.
    """
    h, w = img.shape[0], img.shape[1]
    src = img.astype(np.float64)
    sy = np.arange(out_h, dtype=np.float64) * h / out_h
    sx = np.arange(out_w, dtype=np.float64) * w / out_w
    y0 = np.floor(sy).astype(np.int64)
    x0 = np.floor(sx).astype(np.int64)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (sy - y0)[:, None, None]
    fx = (sx - x0)[None, :, None]
    top_left = src[y0][:, x0]
    top_right = src[y0][:, x1]
    bottom_left = src[y1][:, x0]
    bottom_right = src[y1][:, x1]
    top = top_left + (top_right - top_left) * fx
    bottom = bottom_left + (bottom_right - bottom_left) * fx
    return top + (bottom - top) * fy


def shortest_side_size(height: int, width: int, side: int) -> tuple[int, int]:
    """Output size whose shorter side is ``side``, computed in 32-bit float, half to even."""
    scale = np.float32(side) / np.float32(min(height, width))
    new_h = int(np.rint(np.float32(height) * scale))
    new_w = int(np.rint(np.float32(width) * scale))
    return new_h, new_w


def crop(img: np.ndarray, off_y: int, off_x: int, crop_h: int, crop_w: int) -> np.ndarray:
    """The box of ``crop_h`` by ``crop_w`` at ``(off_y, off_x)``; the image must contain it."""
    h, w = img.shape[0], img.shape[1]
    if off_y < 0 or off_x < 0 or off_y + crop_h > h or off_x + crop_w > w:
        raise ValueError(f"crop {crop_h}x{crop_w} at ({off_y}, {off_x}) does not fit a {h}x{w} image")
    return img[off_y:off_y + crop_h, off_x:off_x + crop_w, :]


def flip_left_right(img: np.ndarray) -> np.ndarray:
    return img[:, ::-1, :]


def normalize_channels(img01: np.ndarray) -> np.ndarray:
    """``(v - mean[c]) / std[c]`` with the fixed dataset statistics, for 3-channel input."""
    if img01.shape[-1] != len(CHANNEL_MEANS_255):
        raise ValueError("normalisation needs 3 channels")
    means = np.asarray(CHANNEL_MEANS_255) / 255.0
    stds = np.asarray(CHANNEL_STDS_255) / 255.0
    return (img01 - means) / stds


def image_statistics(rgb01: np.ndarray) -> dict:
    """Overall mean, population variance and stddev, and per-channel mean and stddev."""
    flat = rgb01.reshape(-1, rgb01.shape[2])
    gen_mean = float(flat.mean())
    gen_var = float(((flat - gen_mean) ** 2).mean())
    means = flat.mean(axis=0)
    stds = np.sqrt(((flat - means) ** 2).mean(axis=0))
    out = {"gen_mean": gen_mean, "gen_var": gen_var, "gen_stddev": float(np.sqrt(gen_var))}
    for i, name in enumerate(("r", "g", "b")):
        out[f"{name}_mean"] = float(means[i])
        out[f"{name}_stddev"] = float(stds[i])
    return out
