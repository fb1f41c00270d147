"""Whitening of embedding vectors with exact covariances.

Entries are taken as whole numbers, so every sum over the rows is exact and does not
depend on how Spark splits them. The sums of products, the scatter, come from bits:
within a batch, each binary digit of each dimension is packed over the rows into 64-bit
words. The number of common bits of two such planes, times the worth of the two digits,
is their part of the scatter. Only these sums, whose number depends on the vector length
alone, reach the driver, which centres them as integers and takes the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adscore.sources.storage import stored

#: An entry c counts as the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Rows of one bit-sliced batch; a multiple of 64 fills its words.
BATCH = 8192
#: Eigenvalues below this share of the largest one are rounding errors of zero.
NO_SPREAD = 1e-12
#: Scaled entries of this size no longer fit 64-bit sums.
TOO_LARGE = 2.0 ** 52


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has finite entries only, all of the commonest length."""
    def fits(entry):
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) * SCALE < TOO_LARGE)
    finite = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)
                           & F.forall(column, lambda c: F.coalesce(fits(c.cast("double")), F.lit(False))))
    lengths = finite.groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    return finite.where(F.size(column) == (most["length"] if most else 0))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors (rows of a list column, all of one length) as whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * SCALE).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def bit_sliced_scatter(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for whole numbers of at least 0, as exact Python integers.

    >>> bit_sliced_scatter(np.array([[1, 2], [1, 5]])).tolist()
    [[2, 7], [7, 29]]
    """
    rows, size = x.shape
    digits = [(d, bit) for d, top in enumerate(x.max(axis=0)) for bit in range(int(top).bit_length())]
    scatter = np.zeros((size, size), dtype=object)
    if not digits:
        return scatter
    bits = np.zeros((len(digits), -(-rows // 64) * 64), dtype=np.uint8)
    for plane, (d, bit) in enumerate(digits):
        bits[plane, :rows] = (x[:, d] >> bit) & 1
    planes = np.packbits(bits, axis=1).view(np.uint64)
    of = np.array([d for d, _ in digits])
    first = np.searchsorted(of, np.unique(of))
    worth = np.array([1 << bit for _, bit in digits], dtype=object)
    for plane, (d, bit) in enumerate(digits):
        common = np.bitwise_count(planes & planes[plane]).sum(axis=1, dtype=np.int64)
        scatter[d, of[first]] += np.add.reduceat(common * worth, first) << bit
    return scatter


def scatter_sums(vectors: DataFrame, column: str = "embedding") -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums per dimension and sums of products of all ``vectors``."""
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                x = whole_numbers(batch.column(0).slice(start, BATCH))
                # A leading dimension of ones makes the sums and the row count products too.
                low = np.concatenate([[0], x.min(axis=0)]).astype(object)
                shifted = bit_sliced_scatter(np.column_stack([np.ones(len(x), np.int64), x - x.min(axis=0)]))
                sums = shifted[0]
                total = total + shifted + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                              pa.array([str(v) for v in total[i, j]])], ["i", "j", "part"])

    found = (vectors.select(column).mapInArrow(parts, "i int, j int, part string")
             .groupBy("i", "j").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
    size = max((r["j"] for r in found), default=0) + 1
    scatter = np.zeros((size, size), dtype=object)
    for r in found:
        scatter[r["i"], r["j"]] = scatter[r["j"], r["i"]] = int(r["total"])
    return scatter[0, 0], scatter[0, 1:], scatter[1:, 1:]


def principal_axes(n: int, sums: np.ndarray, scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit vectors (columns) of the principal axes, largest first, without
    those that the rows do not spread along."""
    if n == 0:
        return np.zeros(0), np.zeros((0, 0))
    centred = n * scatter - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((centred / (n * n)).astype(np.float64))
    spread = variances > NO_SPREAD * max(variances[-1], 0)
    return variances[spread][::-1], axes[:, spread][:, ::-1]


def whitened(vectors: DataFrame, components: int = 8, id_column: str = "vec_id",
             column: str = "embedding") -> DataFrame:
    """Whiten the vectors: their projections on the principal axes, each scaled to a
    variance of 1, with how well that worked.

    Returns per row and component: the id, ``component`` (from 1, by falling variance),
    ``n`` (rows that were fitted), ``deviation`` (the row's squared distance from the mean
    times n squared, exact, as decimal), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (the largest difference between the covariance
    of the result and the identity). Other columns of ``vectors`` are not used.

    Left out are vectors that are null, empty, of another length than most, or that hold
    an entry that is null, not finite or too large for whole numbers. Repeated rows count
    each time. Components without variance are left out; so a table of equal vectors, or
    without any, gives no rows.
    """
    usable = usable_vectors(vectors.select(F.col(id_column), F.col(column).alias("_vector")), "_vector")
    n, sums, scatter = scatter_sums(usable, "_vector")
    variances, axes = principal_axes(n, sums, scatter)
    kept = min(components, len(variances))
    scaled = axes[:, :kept] / np.sqrt(variances[:kept])
    # Taken near the mean, the numbers stay small: x - sums / n = (x - near) - rest / n.
    near = np.array([int(s) // max(n, 1) for s in sums], dtype=np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, near)], dtype=object)

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = whole_numbers(batch.column(1)) - near
            z = (x - (rest / n).astype(np.float64)) @ scaled
            fits = np.abs(x).max() < 2 ** 20 and n < 2 ** 32 and x.shape[1] < 2 ** 10  # sums in 64 bits
            x, r = (x, rest.astype(np.int64)) if fits else (x.astype(object), rest)
            squares = (x * x).sum(axis=1).astype(object)
            deviation = n * n * squares - 2 * n * (x @ r).astype(object) + int((rest * rest).sum())
            starts = pa.array(np.arange(len(z) + 1, dtype=np.int32) * kept)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([str(v) for v in deviation]),
                                              pa.ListArray.from_arrays(starts, pa.array(z.ravel()))],
                                             [id_column, "deviation", "z"])

    columns = usable.select(id_column).schema.add("deviation", T.StringType()).add("z", T.ArrayType(T.DoubleType()))
    rows = stored(usable.mapInArrow(projected, columns) if kept else
                  usable.sparkSession.createDataFrame([], columns), "whitened-vectors")
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = rows.agg(F.lit(0.0), *[F.covar_pop(F.col("z")[i], F.col("z")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs)), default=0.0)
    total = variances.sum()
    shares = F.array(*[F.lit(float(v / total)) for v in variances[:kept]]).cast("array<double>")
    return (rows.select(id_column, "deviation", F.posexplode("z").alias("at", "whitened"))
            .select(id_column, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))
