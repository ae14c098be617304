"""Whitening of vectors whose copies are counted instead of repeated.

Vectors are put on a grid of whole numbers, where equal ones meet.  Everything
after that works on distinct vectors with their number of copies as weight: the
sums, the covariance (a centred matrix product for each task, then added up)
and the projection.  The results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultmart.llm.columns import slices
from vaultmart.sources.tables import new_work_dir

#: Distinct vectors that a task multiplies at once.
BLOCK_ROWS = 2048
#: Entries beyond this, either way, are taken as this.
LARGEST = float(1 << 40)
#: Components with less than this share of the largest one's variance have none that can be told from rounding.
LEAST_SHARE = 1e-10
#: A vector with more than one in so many of all rows is spread over several tasks when results are joined back.
SLICES = 1000


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones, and how well it does so."""

    n: int  #: sum of the weights
    sums: list[int]  #: weighted sum of each dimension
    components: np.ndarray  #: unit eigenvectors, one per column, by falling variance
    variances: np.ndarray  #: variance of each component
    explained: list[float]  #: share of all variance
    identity_error: float  #: largest difference between the whitened vectors' covariance and the identity


def on_grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """Each entry in whole steps of 1/``steps``, rounded down, plus ``offset``; null if any entry is null or not finite."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    step = lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * steps))) + offset
    return F.when(~F.exists(vector, bad), F.transform(vector, step))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_differences(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times each vector's distance from the mean, in whole numbers of any size."""
    return x.astype(object) * n - np.array(sums, dtype=object)


def covariance(groups: DataFrame, n: int, sums: list[int], scale: np.ndarray | None = None) -> np.ndarray:
    """Covariance of all vectors around their mean, or of their projections by ``scale``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for part in slices(batches, BLOCK_ROWS):
            centred = exact_differences(matrix(part.column(0)), n, sums).astype(float) / n
            centred = centred if scale is None else centred @ scale
            total = total + (centred * part.column(1).to_numpy()[:, None]).T @ centred
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["i", "row"])

    parts = groups.select("x", "weight").mapInArrow(run, "i bigint, row array<double>")
    size = len(sums) if scale is None else scale.shape[1]
    found = np.zeros((size, size))
    for i, j, value in parts.select("i", F.posexplode("row")).groupBy("i", "pos").agg(F.sum("col")).collect():
        found[i, j] = value / n
    return found


def fit(groups: DataFrame, components: int) -> Whitening | None:
    """Fits on distinct vectors ``x`` with their ``weight``; None without rows."""
    n = groups.agg(F.sum("weight")).first()[0]
    if not n:
        return None
    entries = groups.select("weight", F.posexplode("x"))
    total = F.sum(F.col("col").cast("decimal(20,0)") * F.col("weight"))
    sums = [int(s) for _, s in sorted(entries.groupBy("pos").agg(total).collect())]
    full = covariance(groups, n, sums)
    variances, vectors = np.linalg.eigh((full + full.T) / 2)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    kept = min(components, int((variances > max(variances[0], 0) * LEAST_SHARE).sum()))
    variances, vectors = variances[:kept], vectors[:, :kept]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(kept)])  # the largest entry is positive
    error = 0.0
    if kept:
        error = float(np.abs(covariance(groups, n, sums, vectors / np.sqrt(variances)) - np.eye(kept)).max())
    return Whitening(n, sums, vectors, variances, [float(v / np.trace(full)) for v in variances], error)


def project(groups: DataFrame, model: Whitening) -> DataFrame:
    """``groups`` with ``deviation`` and ``whitened`` for each distinct vector."""
    scale = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, BLOCK_ROWS):
            exact = exact_differences(matrix(part.column(0)), model.n, model.sums)
            deviation = pa.array([Decimal(int(d)) for d in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
            whitened = pa.array(list(exact.astype(float) / model.n @ scale), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*part.columns, deviation, whitened], [*part.schema.names, "deviation", "whitened"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema)
    return groups.mapInArrow(run, f"{kinds}, deviation decimal(38,0), whitened array<double>")


def whiten(
    rows: DataFrame, key: str = "vec_id", vector: str = "x", components: int = 32, weights: str = "counts"
) -> tuple[DataFrame, Whitening | None]:
    """(key, deviation, whitened) of every row with a vector of whole numbers, and the fitted model.

    ``whitened`` holds the first ``components`` principal components with unit
    variance; fewer if the vectors vary in fewer directions.  ``deviation`` is
    the exact sum over dimensions of (n * x - sum)^2.  With ``weights`` "counts"
    every row counts in the fit, with "one" every distinct vector once.  Null
    and empty vectors are left out, as are those of another length than most
    (of equally many, the longer); without any others the model is None.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "whitening")
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("x")).where(F.size("x") > 0)
    rows = rows.where(~F.exists("x", lambda c: c.isNull()))
    rows.groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    groups = spark.read.schema("x array<bigint>, copies bigint").parquet(f"{folder}/distinct")
    lengths = groups.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    length = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    groups = groups.where(F.size("x") == (length["length"] if length else 0))
    groups = groups.withColumn("weight", F.col("copies") if weights == "counts" else F.lit(1).cast("bigint"))
    model = fit(groups, components)
    if model is None:
        return rows.select(F.col("key").alias(key), F.lit(None).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened")).limit(0), None

    # A vector's copies are spread over slices in proportion to their share; fewer than SLICES vectors have more than one.
    own = F.floor(F.col("copies") * SLICES / length["rows"]).cast("int") + 1
    common = groups.select("x", own.alias("slices")).where("slices > 1")
    spread = rows.join(F.broadcast(common), "x", "left")
    spread = spread.withColumn("slice", F.pmod(F.xxhash64("key"), F.coalesce("slices", F.lit(1))).cast("int"))
    done = project(groups, model).withColumn("slice", F.explode(F.sequence(F.lit(0), own - 1)))
    hashed = lambda df: df.withColumn("hash", F.xxhash64("x"))  # sorts faster than the vector
    found = hashed(spread).join(hashed(done), ["hash", "slice", "x"])
    return found.select(F.col("key").alias(key), "deviation", "whitened"), model
