"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed, *cols) -> Column:
    """A reproducible 60-bit hash of a seed and key columns.

    The first 15 hex digits of the MD5 of the values joined by ``:``, as a non-negative
    bigint. It depends only on the values, never on partitioning, and is easy to state in
    other engines (``('0x' || substr(md5(s), 1, 15))::BIGINT`` in DuckDB).
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                                               for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform01(seed, *cols) -> Column:
    """A reproducible value in [0, 1) drawn from :func:`seeded_hash`."""
    return seeded_hash(seed, *cols) / F.lit(float(1 << 60))


# ----- scores -------------------------------------------------------------------------

def has_logits(z: Column, k: int) -> Column:
    """Non-null logits of exactly ``k`` values."""
    return z.isNotNull() & (F.size(z) == F.lit(k))


def argmax(z: Column) -> Column:
    """Zero-based index of the maximum; ties go to the lowest index."""
    return (F.array_position(z, F.array_max(z)) - 1).cast("bigint")


def _exp_shifted(z: Column) -> tuple[Column, Column, Column]:
    """``(m, e, total)``: the maximum, ``exp(z - m)`` per element and its sum.

    Row-level values enter element-wise work through ``zip_with`` with a repeated array,
    never as outer references inside a lambda, which would be evaluated once per element.
    """
    zd = z.cast("array<double>")
    m = F.array_max(zd)
    e = F.zip_with(zd, F.array_repeat(m, F.size(zd)), lambda x, top: F.exp(x - top))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return m, e, total


def log_sum_exp(z: Column) -> Column:
    """``log(sum(exp(z)))`` computed stably by subtracting the maximum first (double)."""
    m, _, total = _exp_shifted(z)
    return m + F.log(total)


def softmax(z: Column) -> Column:
    """Softmax probabilities as ``array<double>``, finite for logits of any magnitude."""
    _, e, total = _exp_shifted(z)
    return F.zip_with(e, F.array_repeat(total, F.size(e)), lambda x, s: x / s)


def max_softmax(z: Column) -> Column:
    """The largest softmax probability: ``1 / sum(exp(z - max z))``."""
    _, _, total = _exp_shifted(z)
    return F.lit(1.0) / total


def softmax_cross_entropy(z: Column, label: Column) -> Column:
    """``log(sum(exp(z))) - z[label]`` for a zero-based integer label."""
    zd = z.cast("array<double>")
    return log_sum_exp(z) - F.try_element_at(zd, (label + 1).cast("int"))


def sigmoid(x: Column) -> Column:
    """Logistic function without overflow for large magnitudes."""
    return F.when(x >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-x))).otherwise(F.exp(x) / (F.lit(1.0) + F.exp(x)))


def sigmoid_cross_entropy(z: Column, y: Column) -> Column:
    """``max(z, 0) - z * y + log(1 + exp(-|z|))`` for one logit and a 0/1 target."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, and 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


# ----- paths --------------------------------------------------------------------------

def after_last(text: Column, sep: str) -> Column:
    """Text after the last ``sep``, or the whole text when it has none."""
    return F.substring_index(text, sep, -1)


def path_segments(path: Column, root: str) -> Column:
    """The ``/``-separated segments of a path below ``root`` (``root`` ends with ``/``)."""
    return F.split(F.substring(path, len(root) + 1, 1 << 30), "/", -1)


def under_root(path: Column, root: str) -> Column:
    return path.startswith(root)
