"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance come from repeated products of the centred data with
a thin block of vectors: each pass over the data computes ``X'(XQ)`` in the tasks, and neither the
data nor the covariance matrix is gathered. A Chebyshev polynomial of the covariance, applied to the
block by its three-term recurrence, damps the unwanted part of the spectrum; a QR step and a
Rayleigh-Ritz step then turn the block into estimates, until their residuals certify them.

Vectors are rounded to whole numbers first, so counts, sums and squared deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import arrow_stage
from xrayflow.llm.staging import free_name, store

# An entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
BLOCK_BYTES = 2 << 20
# Partial products are added up in pieces of this many numbers, each piece in one task.
PIECE = 1 << 17
# Vectors carried besides the wanted ones: the wider the block, the faster the filter converges.
GUARD_SHARE = 0.75
LANCZOS_STEPS = 8
# The filter grows the largest eigenvalue this much more than the unwanted ones at most, and so
# leaves enough digits for the others.
MAX_GROWTH = 1e7
MAX_DEGREE = 16
# Largest residual, relative to the largest eigenvalue, of an eigenvector that counts as certified.
CERTIFIED = 1e-12
MAX_SWEEPS = 500


@dataclass
class Whitening:
    """A fitted whitening of ``n`` vectors: the exact ``sums`` of their dimensions, ``vectors``
    (dimension by component) with their ``variances`` by falling size, the ``total`` variance, and
    ``identity_error``, the largest entry of the whitened covariance minus the identity."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def whole_vectors(table: DataFrame, vector: str, name: str) -> DataFrame:
    """``table`` with the vector as whole numbers in column ``name``. Rows whose vector is null or empty,
    or holds a null or non-finite entry, are left out."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform(value, lambda c: F.floor(c * SCALE) + OFFSET)
    return table.where(value.isNotNull() & (F.size(value) > 0) & finite).withColumn(name, whole)


class CentredData:
    """Whole-number vectors, packed in stored blocks for repeated passes."""

    def __init__(self, vectors: DataFrame, column: str, width: int):
        rows = max(1, BLOCK_BYTES // (8 * width))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                for row in range(0, batch.num_rows, rows):
                    x = batch.column(0).slice(row, rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                    yield {"n": [len(x)], "x": [x.astype("<i8").tobytes()], "sums": [x.sum(0)]}

        self.width = width
        self.blocks = store(arrow_stage(vectors.select(column), pack, "n long, x binary, sums array<long>"), "whitening-blocks")
        self.n = int(self.blocks.agg(F.sum("n")).first()[0])
        totals = (self.blocks.select(F.posexplode("sums").alias("i", "s")).groupBy("i")
                  .agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect())
        self.sums = [int(s) for _, s in sorted((r.i, r.s) for r in totals)]
        self.total = 0.0

    def covariance_times(self, q: np.ndarray) -> np.ndarray:
        """The covariance of the vectors times ``q``, in one pass over the blocks."""
        width, whole, rest = self.width, *centre(self.n, self.sums)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            product, squares = np.zeros(q.shape), 0.0
            for batch in batches:
                for blob in batch.column("x"):
                    y = (np.frombuffer(blob.as_buffer(), "<i8").reshape(-1, width) - whole) - rest
                    product += y.T @ (y @ q)
                    squares += float(np.vdot(y, y))
            flat = np.append(product.reshape(-1), squares)
            cuts = range(0, len(flat), PIECE)
            yield {"piece": list(range(len(cuts))), "part": [flat[i:i + PIECE].tobytes() for i in cuts]}

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for piece, part in zip(batch.column("piece").to_pylist(), batch.column("part").to_pylist()):
                    sums[piece] = sums.get(piece, 0.0) + np.frombuffer(part)
            yield {"piece": list(sums), "part": [s.tobytes() for s in sums.values()]}

        schema = "piece int, part binary"
        pieces = -(-(q.size + 1) // PIECE)
        parts = arrow_stage(self.blocks.select("x"), partial, schema)
        parts = parts.repartition(1) if pieces == 1 else parts.repartition(pieces, "piece")
        # As many numbers as ``q`` has, whatever the number of vectors.
        flat = np.concatenate([np.frombuffer(r.part) for r in sorted(arrow_stage(parts, add, schema).collect())])
        self.total = float(flat[-1]) / self.n
        return flat[:-1].reshape(q.shape) / self.n


def centre(n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The mean as whole numbers and what is left of it, each as exact as its type allows."""
    return np.array([s // n for s in sums]), np.array([float(Fraction(s % n, n)) for s in sums])


def _lowest_eigenvalue(data: CentredData, random: np.random.Generator) -> float:
    """A lower bound of the spectrum from a few Lanczos steps."""
    steps = min(LANCZOS_STEPS, data.width)
    basis = np.zeros((data.width, steps))
    alpha, beta = np.zeros(steps), np.zeros(steps)
    v = random.standard_normal(data.width)
    v /= np.linalg.norm(v)
    for i in range(steps):
        basis[:, i] = v
        w = data.covariance_times(v[:, None])[:, 0]
        alpha[i] = v @ w
        for _ in range(2):
            w = w - basis @ (basis.T @ w)
        beta[i] = np.linalg.norm(w)
        if beta[i] <= 1e-12 * abs(alpha).max():
            steps = i + 1
            break
        v = w / beta[i]
    ritz = np.linalg.eigvalsh(np.diag(alpha[:steps]) + np.diag(beta[:steps - 1], 1) + np.diag(beta[:steps - 1], -1))
    return max(0.0, float(ritz[0] - beta[steps - 1]))


def _filtered(data: CentredData, q: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``q``: at most 1 on ``[low, high]``, growing fast
    above. ``product`` is the covariance times ``q``. Values are scaled by the polynomial at ``top``."""
    half, middle = (high - low) / 2, (high + low) / 2
    reach = np.arccosh(max((top - middle) / half, 1 + 1e-12))
    degree = int(np.clip(np.arccosh(MAX_GROWTH) / reach, 1, MAX_DEGREE))
    first = scale = half / (top - middle)
    before, now = q, (product - middle * q) * (first / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (2 * after / half) * (data.covariance_times(now) - middle * now) - scale * after * before
        scale = after
    return now


def leading_eigenvectors(data: CentredData, count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of the covariance, falling, and their unit eigenvectors.

    Sweeps go on until every residual is certified and no longer shrinks, so what error is left is
    that of double precision. Directions without variance are left out."""
    random = np.random.default_rng(seed)
    width = min(data.width, count + max(8, int(count * GUARD_SHARE)))
    low = _lowest_eigenvalue(data, random) if width < data.width else 0.0
    q = np.linalg.qr(random.standard_normal((data.width, width)))[0]
    last = np.inf
    for _ in range(MAX_SWEEPS):
        product = data.covariance_times(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        top = values[0]
        if top <= 0:
            return np.zeros(0), np.zeros((data.width, 0))
        worst = np.linalg.norm(product - q * values, axis=0)[:count].max() / top
        if worst <= CERTIFIED and worst > last / 2 or width == data.width:
            some = values[:count] > 1e-12 * top
            return values[:count][some], q[:, :count][:, some]
        last = worst
        high = max(values[-1], low + 1e-9 * top)
        q = np.linalg.qr(_filtered(data, q, product, low, high, top))[0]
    raise ArithmeticError(f"eigenvectors are not certified after {MAX_SWEEPS} sweeps: residual {worst:.1e}")


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit a whitening of all usable vectors of ``table``; None if there are none.

    Vectors that are null or empty or hold a null or non-finite entry are left out, and so are those
    of another length than most. Repeated rows count as often as they occur. There are fewer than
    ``components`` where the vectors vary in fewer directions."""
    whole = whole_vectors(table.select(vector), vector, "_x")
    sizes = whole.groupBy(F.size("_x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not sizes:
        return None
    data = CentredData(whole.where(F.size("_x") == sizes.width), "_x", sizes.width)
    variances, vectors = leading_eigenvectors(data, min(components, data.width))
    error = 0.0
    if len(variances):
        scaled = vectors / np.sqrt(variances)
        error = float(abs(scaled.T @ data.covariance_times(scaled) - np.eye(len(variances))).max())
    return Whitening(data.n, data.sums, vectors, variances, data.total, error)


def whiten(table: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``table`` with ``whitened`` (one number per component, falling variance) and ``deviation``: the
    squared distance from the mean times ``n * n``, exact. Rows that :func:`fit_whitening` leaves
    out are left out here. Columns of these names are replaced."""
    n, width = model.n, len(model.sums)
    whole, rest = centre(n, model.sums)
    left = [s % n for s in model.sums]
    scaled = model.vectors / np.sqrt(model.variances)
    # Products of whole numbers stay exact in 64 bits up to here; beyond, Python's integers take over.
    safe = (1 << 62) // (width * n)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            y = batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - whole
            kind = np.int64 if not y.size or abs(y).max() < min(safe, 1 << 24) else object
            exact = y.astype(kind)
            squares, mixed = (exact * exact).sum(1).tolist(), (exact @ np.array(left, kind)).tolist()
            rests = sum(r * r for r in left)
            deviation = [Decimal(n * n * s - 2 * n * m + rests) for s, m in zip(squares, mixed)]
            white = (y - rest) @ scaled
            offsets = np.arange(0, white.size + 1, max(1, white.shape[1]), dtype=np.int32) if white.size else np.zeros(len(y) + 1, np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.reshape(-1))), pa.array(deviation, pa.decimal128(38, 0))],
                ["whitened", "deviation"])

    name = free_name(table, "whole")
    found = free_name(table, "found")
    apply = F.arrow_udf(project, "whitened array<double>, deviation decimal(38,0)").asNondeterministic()
    rows = whole_vectors(table, vector, name).where(F.size(name) == width).withColumn(found, apply(F.col(name)))
    kept = [c for c in table.columns if c.lower() not in ("whitened", "deviation")]
    return rows.select(*kept, f"{found}.whitened", f"{found}.deviation")
