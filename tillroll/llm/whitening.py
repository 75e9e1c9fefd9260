"""Whitened embeddings: coordinates along the principal components, each with unit variance."""

from __future__ import annotations

import operator
import pickle
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spectra import characteristic_polynomial, eigenvectors, largest_roots
from tillroll.session import shared_work_dir

RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_vectors(table: DataFrame, steps: int, id_column: str, vector_column: str) -> DataFrame:
    """``id, x`` with ``floor(steps * component)`` for the finite vectors, shorter ones filled up with zeros."""
    vectors = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("x"))
    vectors = vectors.where(F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    vectors = vectors.withColumn("x", F.transform("x", lambda c: F.floor(c * steps)))
    shortest, longest = vectors.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest == longest:
        return vectors
    missing = F.array_repeat(F.lit(0).cast("long"), longest - F.size("x"))
    return vectors.withColumn("x", F.concat("x", missing))


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in whole numbers of any size."""
    fits = int(max(x.max(), -x.min())) ** 2 * len(x) < 2**53
    products = x.astype(float if fits else object)
    products = products.T @ products
    return (products.astype(np.int64) if fits else products).astype(object)


def scatter_sums(fit: DataFrame) -> np.ndarray:
    """The number of vectors, their sums and the sums of all products of two dimensions, in one square matrix."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch)
                total = total + exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        yield pa.record_batch([pa.array([pickle.dumps(total)], pa.binary())], ["sums"])

    parts = fit.select("x").mapInArrow(summed, "sums binary").rdd.map(lambda row: pickle.loads(row.sums))
    return parts.treeAggregate(0, operator.add, operator.add)


def projected(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Every vector's exact ``deviation`` and its coordinates ``whitened`` along the axes."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch)
            most = n * int(max(x.max(), -x.min())) + max(map(abs, sums))
            centred = n * x.astype(np.int64 if most**2 * len(sums) < 2**63 else object) - sums.astype(object if most >= 2**63 else np.int64)
            deviation = (centred**2).sum(axis=1)
            exact = pa.array(list(map(Decimal, deviation.tolist())), pa.decimal128(38, 0))
            whitened = pa.array(list((centred.astype(float) / n) @ axes), pa.list_(pa.float64()))
            yield pa.record_batch([batch["id"], exact, whitened], ["id", "deviation", "whitened"])

    return vectors.mapInArrow(project, "id long, deviation decimal(38,0), whitened array<double>")


def whitened_vectors(
    table: DataFrame, components: int = 4, steps: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Every vector along the first principal components, scaled to unit variance, one row per vector and component.

    Components of a vector become whole numbers ``floor(steps * c)``. The fit
    uses each distinct vector once, ``n`` in all. Their scatter matrix is
    summed exactly, so its characteristic polynomial, its roots and with them
    the principal axes do not depend on how rows are spread (see ``spectra``).

    ``deviation`` is the squared length of ``n`` times the vector less the sum
    of all, ``explained`` the component's share of the variance and
    ``identity_error`` the largest difference between the covariance of the
    whitened fit and the identity, measured on the whitened vectors.

    Null vectors and those with null, NaN or infinite entries are left out;
    vectors shorter than the longest one count as ending in zeros. Repeated
    rows and rows without an id each get their rows. Directions without any
    variance are no components, so equal vectors or an empty table give no rows.
    The work on the matrix grows with the cube of the dimensions, not with the rows.
    """
    spark = table.sparkSession
    shared_work_dir(spark)
    vectors = whole_vectors(table, steps, id_column, vector_column)
    fit = vectors.select("x").distinct().select(F.lit(0).cast("long").alias("id"), "x").checkpoint()
    products = scatter_sums(fit)
    if isinstance(products, int) or len(products) == 1:
        return spark.createDataFrame([], RESULT)
    n, sums = products[0, 0], products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(sums, sums)
    roots = largest_roots(characteristic_polynomial(spark, scatter.tolist()), components)
    if not roots:
        return spark.createDataFrame([], RESULT)
    values = [Fraction(root, n * n << bits) for root, bits in roots]
    axes = eigenvectors(scatter.tolist(), roots) / np.sqrt([float(value) for value in values])
    trace = Fraction(int(scatter.trace()), n * n)

    at = range(len(roots))
    coordinates = projected(fit, n, sums, axes).select(*(F.get("whitened", F.lit(i)).alias(f"w{i}") for i in at))
    errors = [F.abs(F.covar_pop(f"w{i}", f"w{j}") - int(i == j)) for i in at for j in at if i <= j]
    error = coordinates.select(*coordinates.columns).agg(F.greatest(*errors, F.lit(0.0))).first()[0]
    explained = F.array(*(F.lit(float(value / trace)) for value in values))
    rows = projected(vectors, n, sums, axes).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
