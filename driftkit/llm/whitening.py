"""Whitening embeddings from exact cross-products.

Entries become integers, so that sums over any number of rows and tasks are
exact and don't depend on their order.  Each task subtracts every dimension's
smallest value, cuts the rest into bit planes and packs a plane's bits of 64
rows into one word.  The number of rows that have both of two bits is then the
popcount of two words' AND, and weighting these counts by the bits' values
gives the sum of products.  Sums are centred as integers; only the finished
covariance becomes floating point, for its eigenvectors.

Only sums for each pair of dimensions leave the tasks, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
SHIFT = 100_000
LARGEST = 2**40
ROWS_AT_ONCE = 8192


def _whole(values: np.ndarray) -> np.ndarray:
    """Entries as integers; those beyond 2**40 count as 2**40."""
    return np.clip(np.floor(values * SCALE) + SHIFT, -LARGEST, LARGEST).astype(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of (rows, dimensions) non-negative integers as (dimensions, bits, words) of 64 rows each."""
    width = max(int(values.max()).bit_length(), 1)
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[: len(values)] = values
    planes = [np.packbits(((padded >> bit) & 1).astype(np.uint8).T, axis=1) for bit in range(width)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of every product of two dimensions, as Python integers; only for first <= second."""
    n, size = values.shape
    least = values.min(axis=0)
    planes = bit_planes(values - least)
    width = planes.shape[1]
    weights = 1 << np.arange(width, dtype=np.int64)
    products = np.zeros((size, size), object)
    for first in range(size):
        others = planes[first:]
        for bit in range(width):
            both = np.bitwise_count(others & planes[first, bit]).sum(axis=2, dtype=np.int64)
            products[first, first:] += (both @ weights).astype(object) << bit
    least = least.astype(object)
    rest = values.sum(axis=0).astype(object) - n * least
    return products + np.outer(least, rest) + np.outer(rest, least) + n * np.outer(least, least)


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a few thousand rows, with their vectors as integers."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, _whole(part["_vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


@dataclass
class Whitening:
    """Principal axes of some vectors' integers, by falling variance.

    ``n`` vectors of ``sums`` per dimension were fitted.  ``axes`` has one unit
    vector per row and ``variances`` its variance; ``total`` is the variance of
    all dimensions.  An axis without variance can't be scaled to one: its
    whitened values are null.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def size(self) -> int:
        return len(self.sums)

    def _project(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n times each value's distance from its mean, exact, and the whitened rows."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([s % self.n for s in self.sums], np.int64)
        centred = (values - whole) - part / self.n
        scaled = self.axes / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))[:, None]
        return self.n * (values - whole) - part, centred @ scaled.T

    def apply(self, vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
        """(vec_id, deviation, whitened) of every usable vector as long as the fitted ones.

        ``deviation`` is the sum over the dimensions of (n * x - sum)**2, null
        where a long can't hold it; ``whitened`` has one value per axis.
        """

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, values in _matrices(batches, self.size):
                far, white = self._project(values)
                with np.errstate(over="ignore"):
                    squares = (far * far).sum(axis=1)
                fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63
                ends = np.arange(len(part) + 1, dtype=np.int32) * white.shape[1]
                flat = white.ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        part["vec_id"],
                        pa.array(squares, mask=~fits),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, mask=np.isnan(flat))),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

        id_type = vectors.schema["vec_id"].dataType.simpleString()
        return _prepared(vectors, embedding, self.size).mapInArrow(
            project, f"vec_id {id_type}, deviation long, whitened array<double>"
        )

    def identity_error(self, vectors: DataFrame, embedding: str = "embedding") -> float | None:
        """Largest absolute entry of the whitened vectors' covariance minus the identity, measured over all rows."""
        used = np.flatnonzero(self.variances > 0)
        if not len(used):
            return None

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(used), len(used)))
            for _, values in _matrices(batches, self.size):
                white = self._project(values)[1][:, used]
                total += white.T @ white
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "product"]
            )

        sums = _prepared(vectors, embedding, self.size).mapInArrow(products, "place long, product double")
        covariance = np.zeros(len(used) ** 2)
        for row in sums.groupBy("place").agg(F.sum("product").alias("product")).collect():
            covariance[row["place"]] = row["product"] / self.n
        return float(np.abs(covariance.reshape(len(used), -1) - np.eye(len(used))).max())


def _prepared(vectors: DataFrame, embedding: str, size: int) -> DataFrame:
    """vec_id and vector of the usable rows of one length."""
    vector = F.col(embedding).cast("array<double>")
    return vectors.select("vec_id", vector.alias("_vector")).filter(usable(F.col("_vector")) & (F.size("_vector") == size))


def fit_whitening(vectors: DataFrame, embedding: str = "embedding", components: int = 8) -> Whitening | None:
    """Axes of greatest variance over all rows of ``vectors`` (vec_id, embedding); None without a usable vector.

    An entry c counts as floor(1024 * c) + 100000.  Null and empty vectors and those
    with a null or non-finite entry take no part, nor do vectors of another
    length than most have (of two equally common lengths, the longer counts).
    Repeated rows count as often as they occur.
    """
    lengths = (
        vectors.filter(usable(F.col(embedding).cast("array<double>")))
        .groupBy(F.size(embedding).alias("size"))
        .count()
        .orderBy(F.desc("count"), F.desc("size"))
        .first()
    )
    if lengths is None:
        return None
    size = lengths["size"]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for _, values in _matrices(batches, size):
            n += len(values)
            sums += values.sum(axis=0).astype(object)
            products += cross_products(values)
        if n:
            first, second = np.triu_indices(size)
            places = [(-1, -1), *((-1, i) for i in range(size)), *zip(first.tolist(), second.tolist(), strict=True)]
            totals = [Decimal(int(v)) for v in (n, *sums, *products[first, second])]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(p, pa.int32()) for p in zip(*places, strict=True)), pa.array(totals, pa.decimal128(38, 0))],
                ["first", "second", "total"],
            )

    parts = _prepared(vectors, embedding, size).mapInArrow(scatter, "first int, second int, total decimal(38,0)")
    found = {(r[0], r[1]): int(r[2]) for r in parts.groupBy("first", "second").agg(F.sum("total")).collect()}
    n, sums = found[-1, -1], [found[-1, i] for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * found[i, j] - sums[i] * sums[j]) / n**2
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes.T[::-1][:components]
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    noise = size * np.finfo(float).eps * max(variances[0], 0)
    return Whitening(n, sums, axes * signs[:, None], np.where(variances > noise, variances, 0.0), float(np.trace(covariance)))
