"""Whitened vectors against numpy on all rows, copies included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultmart.llm import whitening
from vaultmart.llm.queries import whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, x string, weight double"


def whitened(spark, rows, **options):
    vectors = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)
    vectors = vectors.select("vec_id", whitening.on_grid(F.col("embedding"), 64, 1_000_000).alias("grid"), "x", "weight")
    found, model = whitening.whiten(vectors, vector="grid", **options)
    assert found.columns == ["vec_id", "deviation", "whitened"]
    return found.collect(), model


def rows_with_copies(dimensions=6):
    """Random vectors, one of them in a third of all rows, and rows without a usable vector."""
    pick = np.random.default_rng(5)
    vectors = [pick.normal(size=dimensions).astype(np.float32).tolist() for _ in range(200)]
    rows = list(enumerate(vectors + vectors[:10] + [vectors[0]] * 100))
    odd = [None, [None] * dimensions, [float("nan")] * dimensions, [float("inf")] + [0.0] * (dimensions - 1), [], [1.0]]
    return rows, [*enumerate(odd, len(rows)), (None, vectors[1]), (3, vectors[3])]


@pytest.mark.parametrize("weights", ["counts", "one"])
def test_against_numpy(spark, weights):
    rows, odd = rows_with_copies()
    found, model = whitened(spark, rows + odd, components=4, weights=weights)
    usable = rows + odd[-2:]
    grid = np.array([np.floor(np.array(v, float) * 64) + 1_000_000 for _, v in usable])
    fitted = grid if weights == "counts" else np.unique(grid, axis=0)
    assert len(found) == len(usable) and model.n == len(fitted) and model.identity_error < 1e-9
    centre = fitted.mean(axis=0)
    variances, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (grid - centre) @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum(), rtol=1e-9)
    sums = [int(s) for s in fitted.sum(axis=0)]
    deviations = [sum((model.n * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in grid]
    place = lambda i: -1 if i is None else i
    by_id = sorted(found, key=lambda r: place(r.vec_id))
    order = sorted(range(len(usable)), key=lambda k: place(usable[k][0]))
    assert [place(r.vec_id) for r in by_id] == [place(usable[k][0]) for k in order]
    assert [int(r.deviation) for r in by_id] == [deviations[k] for k in order]
    got, expected = np.array([r.whitened for r in by_id]), expected[order]
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-8)


def test_fewer_directions_than_components(spark):
    pick = random.Random(6)
    found, model = whitened(spark, [(n, [float(pick.randint(0, 9)), 2.0, 3.0]) for n in range(50)])
    assert len(model.explained) == 1 and all(len(r.whitened) == 1 for r in found)
    found, model = whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert model.n == 2 and [(r.deviation, r.whitened) for r in found] == [(0, []), (0, [])]


def test_no_rows(spark):
    assert whitened(spark, []) == ([], None)
    assert whitened(spark, [(1, None)]) == ([], None)


def test_query(spark, tmp_path):
    rows, odd = rows_with_copies(40)
    for name, kept in (("full", rows + odd), ("empty", [])):
        spark.createDataFrame([(*r, "x", 0.5) for r in kept], SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    found = whitened_embeddings(spark, f"{tmp_path}/full").toPandas()
    assert len(found) == (len(rows) + 2) * 32 and set(found["component"]) == set(range(1, 33)) and set(found["n"]) == {len(rows) + 2}
    assert found["explained"].iloc[:32].is_monotonic_decreasing and found["identity_error"].max() < 1e-9
    assert found["deviation"].notna().all()
    empty = whitened_embeddings(spark, f"{tmp_path}/empty")
    assert empty.count() == 0 and empty.dtypes == whitened_embeddings(spark, f"{tmp_path}/full").dtypes
