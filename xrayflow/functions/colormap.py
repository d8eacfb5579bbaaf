"""Colour maps and blending for activation-map overlays (NumPy, inside tasks)."""

from __future__ import annotations

import numpy as np


def jet(values: np.ndarray) -> np.ndarray:
    """The jet colour map of values in [0, 1] as RGB floats in [0, 1].

    Each channel is a clipped triangle: red ``1.5 - |4v - 3|``, green ``1.5 - |4v - 2|``,
    blue ``1.5 - |4v - 1|``.
    """
    v = np.clip(values, 0.0, 1.0)[..., None]
    centres = np.array([3.0, 2.0, 1.0])
    return np.clip(1.5 - np.abs(4.0 * v - centres), 0.0, 1.0)


def resize_half_pixel(grid: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres: source ``(dst + 0.5) * in / out - 0.5``, clamped."""
    h, w = grid.shape
    sy = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    sx = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(sy).astype(int)
    x0 = np.floor(sx).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (sy - y0)[:, None]
    fx = (sx - x0)[None, :]
    top = grid[y0][:, x0] + (grid[y0][:, x1] - grid[y0][:, x0]) * fx
    bottom = grid[y1][:, x0] + (grid[y1][:, x1] - grid[y1][:, x0]) * fx
    return top + (bottom - top) * fy


# Weight of the colour map when it is added to the image, before rescaling to [0, 1].
HEATMAP_WEIGHT = 0.0015


def overlay(rgb01: np.ndarray, cam: np.ndarray, weight: float = HEATMAP_WEIGHT) -> np.ndarray:
    """The image plus ``weight`` times the jet colour of the resized map, divided by its maximum."""
    h, w = rgb01.shape[:2]
    colour = jet(np.clip(resize_half_pixel(cam, h, w), 0.0, 1.0)) * 255.0
    blended = rgb01 + weight * colour
    top = blended.max()
    return blended / top if top > 0 else blended
