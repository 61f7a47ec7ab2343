"""Whitening embeddings with exact covariances.

Vectors are scaled to whole numbers.  Their cross-products are counted on bit
slices: a block of vectors is shifted to start at zero in every dimension, the
bits of one place value of one dimension are packed across the block's rows
into machine words, and the ones in the AND of two slices, weighted by both
place values, add up to the product of two dimensions.  Nothing is rounded, so
the sums are the same however the vectors are partitioned, and a covariance
loses nothing when a large mean is taken off.

Every block adds one number per pair of dimensions, summed before they are
shuffled.  Only these sums reach the driver, which finds the components; a
second pass over the vectors projects them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agencyledger.llm.vectors import usable_vectors
from agencyledger.session import ship_package

BLOCK_ROWS = 1 << 14
WIDE = pa.decimal128(38, 0)
# Places of the number of vectors and of the sums among those of the products.
COUNT, SUM = -2, -1


def cross_products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns of ``values`` (rows x dims) and of their products (upper half)."""
    rows, dims = values.shape
    least = values.min(axis=0)
    above = np.ascontiguousarray((values - least).T)
    width = max(int(above.max()).bit_length(), 1)
    slices = np.zeros((dims, width, -(-rows // 64) * 8), np.uint8)
    for place in range(width):
        slices[:, place, :-(-rows // 8)] = np.packbits((above >> place & 1).astype(np.uint8), axis=1)
    slices = slices.view(np.uint64)
    weights = np.array([1 << place for place in range(width)], np.int64 if width < 40 else object)

    total = np.bitwise_count(slices).sum(axis=2, dtype=np.int64) @ weights
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        for place in range(width):
            common = np.bitwise_count(slices[i, place] & slices[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (common @ weights).astype(object) << place
    # Undo the shift: (a + s)(b + t) = ab + at + sb + st.
    least, total = least.astype(object), total.astype(object)
    products += np.outer(least, total) + np.outer(total, least) + rows * np.outer(least, least)
    return total + rows * least, np.triu(products)


def _block_sums(scale: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                _, values = usable_vectors(batch.column("vector").slice(at, BLOCK_ROWS), scale)
                if not values.size:
                    yield pa.RecordBatch.from_arrays([pa.array([COUNT], pa.int32()), pa.array([COUNT], pa.int32()),
                                                      pa.array([len(values)], WIDE)], ["i", "j", "total"])
                    continue
                sums, products = cross_products(values)
                i, j = np.triu_indices(len(sums))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([[COUNT], np.full(len(sums), SUM), i]), pa.int32()),
                     pa.array(np.concatenate([[COUNT], np.arange(len(sums)), j]), pa.int32()),
                     pa.array([len(values), *sums, *products[i, j]], WIDE)], ["i", "j", "total"])
    return run


class Whitening:
    """Mean and components of a table of vectors.

    ``count`` vectors have the exact column sums ``sums`` (Python integers);
    ``directions`` has one column per component, already divided by the
    component's deviation, ``explained`` its share of the variance, and
    ``identity_error`` is the largest entry of the whitened vectors'
    covariance minus the identity.
    """

    def __init__(self, count: int, sums: list[int], products: dict[tuple[int, int], int], components: int):
        self.count, self.sums = count, sums
        dims = len(sums)
        covariance = np.zeros((dims, dims))
        for (i, j), total in products.items():
            # Centred as whole numbers; dividing these rounds once.
            covariance[i, j] = covariance[j, i] = (count * total - sums[i] * sums[j]) / count ** 2
        values, vectors = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > np.finfo(float).eps * dims * values.max(initial=0)]
        self.explained = values[order] / np.trace(covariance)
        self.directions = vectors[:, order] / np.sqrt(values[order])
        spread = self.directions.T @ covariance @ self.directions
        self.identity_error = float(np.abs(spread - np.eye(len(order))).max(initial=0))


def fit_whitening(vectors: DataFrame, components: int = 8, scale: int = 1024,
                  vector_col: str = "embedding") -> Whitening:
    """Mean and the ``components`` strongest components of ``floor(scale * vector)`` over all vectors.

    Takes one number per pair of dimensions to the driver.
    """
    ship_package(vectors.sparkSession)
    sums = vectors.select(vectors[vector_col].alias("vector")).mapInArrow(_block_sums(scale), "i int, j int, total decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    found = {(row["i"], row["j"]): int(row["total"]) for row in sums}
    count = found.pop((COUNT, COUNT), 0)
    dims = 1 + max((j for i, j in found if i == SUM), default=-1)
    totals = [found.pop((SUM, j)) for j in range(dims)]
    return Whitening(count, totals, found, components)


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every usable vector along the strongest components, decorrelated and of unit variance.

    Returns one row per vector and component (from 1, strongest first):
    ``vec_id``, ``component``, ``n`` (vectors fitted), ``deviation`` (the sum
    over dimensions of (n * x - sum)^2, exact; null beyond 38 digits),
    ``whitened``, ``explained`` and ``identity_error``, with x =
    ``floor(scale * entry)``.

    Null vectors and those with null or non-finite entries take no part.
    Short vectors are filled up with zeros.  Repeated rows and null ids count
    as any other.  Components without variance are left out, so equal vectors,
    or a single one, give no rows.
    """
    fitted = fit_whitening(vectors, components, scale, vector_col)
    dims, taken = fitted.directions.shape
    # The mean in whole numbers and what remains of it, below one.
    whole, rest = np.array([divmod(s, fitted.count) for s in fitted.sums], np.int64).reshape(-1, 2).T
    ids = vectors.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("vec_id", ids), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])

    def run(batches):
        for batch in batches:
            rows, short = usable_vectors(batch.column("vector"), scale)
            values = np.zeros((len(rows), dims), np.int64)
            values[:, :short.shape[1]] = short
            off = values - whole
            largest = fitted.count * (int(np.abs(off).max(initial=0)) + 1)
            exact = off if dims * largest ** 2 < 1 << 63 else off.astype(object)
            deviation = ((fitted.count * exact - rest) ** 2).sum(axis=1).tolist()
            whitened = (off - rest / max(fitted.count, 1)) @ fitted.directions
            each = np.repeat(np.arange(len(rows)), taken)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows[each])),
                pa.array(np.tile(np.arange(1, taken + 1), len(rows)), pa.int32()),
                pa.array(np.full(len(each), fitted.count)),
                pa.array([d if d < 10 ** 38 else None for d in deviation], WIDE).take(pa.array(each)),
                pa.array(whitened.ravel()), pa.array(np.tile(fitted.explained, len(rows))),
                pa.array(np.full(len(each), fitted.identity_error))], names=schema.names)
    return vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector")).mapInArrow(run, schema)
