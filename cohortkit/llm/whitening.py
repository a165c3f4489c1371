"""Whitening of embeddings with an exact covariance.

Vectors become whole numbers. Each dimension's numbers, less their minimum, are
cut into bit planes: one bit per row, 64 rows to a word. The sum of products of
two dimensions is then the number of rows in which bit a of one and bit b of the
other are set, times 2 ** (a + b), over all pairs of bits. These counts are
whole numbers, so the covariance is exact however the rows are dealt to tasks,
and rounding begins with its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**36  # entries this large count as infinite: sums over a batch must fit 64 bits
LIMB = 30  # bits; sums of products are added up in limbs of this size


def whole_numbers(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and their entries as floor(1024 * entry) + 100000.

    A vector is usable if it is not null, has `size` entries (if given) and all of them are finite numbers.
    """
    lengths = np.array(vectors.value_lengths().fill_null(0), np.int64)
    entries = np.array(vectors.flatten().cast(pa.float64()).fill_null(np.nan), np.float64)
    usable = ~np.array(vectors.is_null(), bool) & (lengths == size if size is not None else lengths > 0)
    bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) < LARGEST))])
    ends = np.cumsum(lengths)
    usable &= bad[ends] == bad[ends - lengths]
    kept = entries[np.repeat(usable, lengths)]
    return np.flatnonzero(usable), np.floor(SCALE * kept).astype(np.int64) + OFFSET


def vector_sums(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray, list[int]]:
    """(n, least, largest, sums) of the usable vectors' whole numbers; the last three have one entry per dimension.

    If vectors differ in length, those of the most frequent length count (the longest of equally frequent ones).
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            for size in np.unique(np.array(column.value_lengths().drop_null(), np.int64)).tolist():
                places, numbers = whole_numbers(column, size)
                if size and len(places):
                    rows = numbers.reshape(-1, size)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.full(size, x)) for x in (size, len(rows))), pa.array(np.arange(size)),
                         *map(pa.array, (rows.min(axis=0), rows.max(axis=0), rows.sum(axis=0)))],
                        names=["size", "n", "dimension", "low", "high", "total"])

    found = (vectors.select(vector).mapInArrow(sums, "size long, n long, dimension long, low long, high long, total long")
             .groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
                                               F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    if not found:
        return 0, np.zeros(0, np.int64), np.zeros(0, np.int64), []
    size = max((r.n, r.size) for r in found)[1]
    rows = sorted((r for r in found if r.size == size), key=lambda r: r.dimension)
    return rows[0].n, np.array([r.low for r in rows]), np.array([r.high for r in rows]), [int(r.total) for r in rows]


def bit_planes(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The lowest `bits` bits of each column as rows of words, a bit for every row of `numbers`."""
    padded = np.zeros((len(bits), -(-len(numbers) // 64) * 64), np.int64)
    padded[:, :len(numbers)] = numbers.T
    planes = [np.packbits((column >> bit & 1).astype(np.uint8)) for column, many in zip(padded, bits) for bit in range(many)]
    return np.stack(planes).view(np.uint64)


def product_sums(vectors: DataFrame, vector: str, low: np.ndarray, high: np.ndarray) -> dict[tuple[int, int], int]:
    """Exact sums of products of every two dimensions' numbers less their minimum; pairs that have none are left out.

    What comes to the driver has the size of the covariance, whatever the number of vectors.
    """
    bits = np.array([int(h - l).bit_length() for l, h in zip(low, high)])
    varied = np.flatnonzero(bits)
    if not len(varied):
        return {}
    bits = bits[varied]
    first = np.cumsum(bits) - bits
    place = np.arange(bits.sum()) - np.repeat(first, bits)  # of each plane's bit

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limbs = np.zeros((2 * int(bits.max()) // LIMB + 1, len(bits), len(bits)), np.int64)
        for batch in batches:
            _, numbers = whole_numbers(batch.column(0), len(low))
            if not len(numbers):
                continue
            planes = bit_planes((numbers.reshape(-1, len(low)) - low)[:, varied], bits)
            for i, many in enumerate(bits):
                for bit in range(many):
                    common = np.bitwise_count(planes[first[i]:] & planes[first[i] + bit]).sum(axis=1, dtype=np.int64)
                    power = place[first[i]:] + bit
                    for limb in range(len(limbs)):
                        weighted = np.where(power // LIMB == limb, common << power % LIMB, 0)
                        limbs[limb, i, i:] += np.add.reduceat(weighted, first[i:] - first[i])
        limb, i, j = np.nonzero(limbs)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (limb, varied[i], varied[j], limbs[limb, i, j]))],
                                         names=["limb", "i", "j", "total"])

    found = (vectors.select(vector).mapInArrow(sums, "limb long, i long, j long, total long")
             .groupBy("limb", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums_ = {}
    for r in found:
        sums_[r.i, r.j] = sums_.get((r.i, r.j), 0) + (int(r.total) << LIMB * r.limb)
    return sums_


class Whitening:
    """A linear map after which the vectors it was fitted on have unit variance in every component, and no covariance.

    Components are numbered by falling variance. Those without any variance
    are left out, so there may be fewer than asked for.
    """

    def __init__(self, n: int, sums: list[int], covariance: np.ndarray, components: int):
        values, vectors = np.linalg.eigh(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
        kept = [i for i in np.argsort(-values, kind="stable") if values[i] > 1e-12 * values.max()][:components]
        axes = vectors[:, kept]
        if len(kept):  # the largest entry of an axis is positive
            axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(kept))])
        self.n, self.sums, self.variances, self.axes = n, sums, values[kept], axes
        self.explained = self.variances / np.trace(covariance) if len(kept) else self.variances
        scaled = axes / np.sqrt(self.variances)
        self.identity_error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0.0))

    @classmethod
    def fit(cls, vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
        n, low, high, sums = vector_sums(vectors, vector)
        products = product_sums(vectors, vector, low, high) if n else {}
        above = [total - n * int(least) for total, least in zip(sums, low)]
        covariance = np.zeros((len(sums), len(sums)))
        for (i, j), total in products.items():
            covariance[i, j] = covariance[j, i] = Fraction(n * total - above[i] * above[j], n * n)
        for i, j in ((i, j) for i in range(len(sums)) for j in range(i, len(sums)) if (i, j) not in products):
            covariance[i, j] = covariance[j, i] = Fraction(-above[i] * above[j], n * n)
        return cls(n, sums, covariance, components)

    def transform(self, vector: Column) -> Column:
        """Struct (deviation, whitened) of a vector; null for one that the fit would not use.

        `deviation` is the sum over dimensions of (n * x - sum of x) ** 2, exact;
        `whitened` has one entry per component.
        """
        n, sums, scaled = self.n, self.sums, self.axes / np.sqrt(self.variances)
        mean = [s // n for s in sums]
        rest = np.array([s - n * m for s, m in zip(sums, mean)], np.int64)  # below n
        mean = np.array(mean, np.int64)

        def map_(vectors: pa.Array) -> pa.Array:
            places, numbers = whole_numbers(vectors, len(sums))
            centred = numbers.reshape(-1, len(sums)) - mean if len(sums) else np.zeros((0, 0), np.int64)
            reach = n * (int(np.abs(centred).max(initial=0)) + 1)
            exact = centred if len(sums) * reach * reach < 2**63 else centred.astype(object)
            deviation = ((n * exact - rest) ** 2).sum(axis=1)
            whitened = (centred - rest / max(n, 1)) @ scaled
            rows = [None] * len(vectors)
            for place, total, row in zip(places.tolist(), deviation.tolist(), whitened.tolist()):
                rows[place] = {"deviation": total, "whitened": row}
            return pa.array(rows, pa.struct([("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))]))

        map_.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
        return F.arrow_udf(map_, "deviation decimal(38,0), whitened array<double>")(vector)
