"""Whitening of embeddings: coordinates along the directions of largest variance, each with variance one.

Every task keeps an eigendecomposition of its own vectors, which grows by rank-one updates (see ``spectrum``). The tasks'
decompositions are combined a few at a time, again by rank-one updates, until one is left. It gives a
basis in which the covariance is measured once more over all vectors (Rayleigh-Ritz), which takes the
rounding of the many updates out of the result.

Vectors are arrays of integers, such as fixed-point values; ``fixed_point`` makes them from floats. Rows without a
vector, or with a null, infinite or NaN entry, are left out, and so are those of another length than most rows have (the longer one, if
two are equally frequent). A direction without variance can't be whitened and gives null. Repeated rows count and are returned each time;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.spectrum import Spectrum
from trialframe.llm.tables import id_type, stored
from trialframe.session import table_path

COMPONENTS = 8
#: Decompositions that one task combines.
FAN_IN = 16
_SPECTRUM = "part bigint, count bigint, sums array<bigint>, values array<double>, vectors array<double>"


def fixed_point(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """``floor(scale * entry) + shift`` of all entries; null if the vector has an entry that isn't a finite number."""
    entries = F.transform(vector, lambda entry: entry.cast("double"))
    usable = F.forall(entries, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != float("inf")))
    return F.when(usable, F.transform(entries, lambda entry: F.floor(entry * scale) + shift))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), len(entries) // max(len(column), 1))


def _row(part: int, spectrum: Spectrum) -> pa.Table:
    return pa.table({"part": pa.array([part], pa.int64()), "count": pa.array([spectrum.count], pa.int64()),
                     "sums": pa.array([spectrum.sums], pa.list_(pa.int64())), "values": pa.array([spectrum.values], pa.list_(pa.float64())),
                     "vectors": pa.array([spectrum.vectors.ravel()], pa.list_(pa.float64()))})


def _decompose(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    spectrum, part = Spectrum.empty(size), 0
    for batch in filter(len, batches):
        part = batch["part"][0].as_py()
        spectrum.add(_matrix(batch["vector"]))
    if spectrum.count:
        yield from _row(part, spectrum).to_batches()


def _combine(rows: pa.Table) -> pa.Table:
    total = None
    for row in rows.sort_by("part").to_pylist():
        sums = np.array(row["sums"], np.int64)
        total = total or Spectrum.empty(len(sums))
        total.merge(Spectrum(row["count"], sums, np.array(row["values"]), np.array(row["vectors"]).reshape(len(sums), -1)))
    return _row(rows["part"][0].as_py() // FAN_IN, total)


def spectrum_of(vectors: DataFrame, size: int) -> Spectrum:
    """The decomposition of all rows of a column ``vector``."""
    parts = stored(vectors.select("vector", F.spark_partition_id().cast("bigint").alias("part")).mapInArrow(
        partial(_decompose, size=size), _SPECTRUM), "spectra")
    while parts.count() > 1:
        parts = stored(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(_combine, _SPECTRUM), "spectra")
    row = parts.first()
    return Spectrum(row["count"], np.array(row["sums"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, -1))


def _product_batches(batches: Iterator[pa.RecordBatch], spectrum, directions) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in filter(len, batches):
        placed = spectrum.value.centred(_matrix(batch["vector"])) @ directions.value
        total = total + placed.T @ placed
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "product"])


def covariance_along(vectors: DataFrame, spectrum, directions: np.ndarray) -> np.ndarray:
    """The covariance of the vectors' coordinates along some directions, measured over all rows."""
    directions = vectors.sparkSession.sparkContext.broadcast(directions)
    products = vectors.select("vector").mapInArrow(partial(_product_batches, spectrum=spectrum, directions=directions), "entry bigint, product double")
    size = directions.value.shape[1]
    out = np.zeros(size * size)
    for entry, product in products.groupBy("entry").agg(F.sum("product")).collect():
        out[entry] = product
    return out.reshape(size, size) / spectrum.value.count


def _whiten_batches(batches: Iterator[pa.RecordBatch], spectrum, directions) -> Iterator[pa.RecordBatch]:
    count = spectrum.value.count
    whole, rest = np.divmod(spectrum.value.sums, count)
    for batch in filter(len, batches):
        rows = _matrix(batch["vector"])
        placed = spectrum.value.centred(rows) @ directions.value
        near = rows - whole
        if (count * (float(np.abs(near).max()) + 1)) ** 2 * len(whole) >= 2**63:  # beyond 64 bits, Python's integers are exact
            near, rest = near.astype(object), rest.astype(object)
        away = count * near - rest
        deviation = (away * away).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(map(str, deviation.tolist()), pa.string()), pa.array(list(placed), pa.list_(pa.float64()))],
            ["id", "deviation", "whitened"])


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, from the one with the largest variance.

    ``whitened`` is the coordinate, ``explained`` the component's share of all variance, ``identity_error`` how far the covariance of
    all coordinates is from the identity at most, ``n`` the number of vectors, and ``deviation`` (decimal) the exact square of
    ``n`` times the vector's distance from the mean.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<bigint>").alias("vector")).filter("vector is not null")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = rows.filter(F.size("vector") == size)
    result = f"id {id_type(vectors, id_col)}, deviation string, whitened array<double>"
    if not size:
        placed, explained, error, count = spark.createDataFrame([], result), [], None, 0
    else:
        spectrum = spectrum_of(rows, size)
        count, spectrum = spectrum.count, spark.sparkContext.broadcast(spectrum)
        basis = spectrum.value.basis()
        covariance = covariance_along(rows, spectrum, basis)
        variances, turn = (part[..., ::-1][..., :components] for part in np.linalg.eigh(covariance))
        total = np.trace(covariance)
        varied = variances > 1e-12 * total
        directions = (basis @ turn)[:, varied] / np.sqrt(variances[varied])
        error = float(np.abs(covariance_along(rows, spectrum, directions) - np.eye(len(directions.T))).max()) if varied.any() else None
        explained = [float(variance / total) if total else None for variance in variances]
        placed = rows.mapInArrow(partial(_whiten_batches, spectrum=spectrum, directions=spark.sparkContext.broadcast(directions)), result)
    number = F.explode(F.sequence(F.lit(0), F.lit(max(len(explained) - 1, 0))))
    return placed.select("id", "deviation", "whitened", number.alias("at")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(count).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.get("whitened", F.col("at")).alias("whitened"),
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight largest components. A deviation beyond 64 bits is null."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    result = whitened(embeddings.select("vec_id", fixed_point(F.col("embedding")).alias("vector")))
    return result.withColumn("deviation", F.col("deviation").try_cast("bigint"))
