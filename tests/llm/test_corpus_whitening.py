"""Whitened embeddings against plain linear algebra, on made-up vectors."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from tillage.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>"


def expected(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    grid = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    centred = grid - grid.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(grid))
    deviation = [sum((len(grid) * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(0), strict=True)) for row in grid]
    return centred @ components[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-30)), values[::-1], values[::-1] / values.sum(), deviation


def check(rows, vectors: dict[int, list[float]], components: int) -> None:
    white, _, explained, deviation = expected(list(vectors.values()))
    got = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(got) == len(rows) == len(vectors) * components
    for c in range(components):
        own = np.array([got[i, c + 1]["whitened"] for i in vectors])
        assert np.allclose(own * np.sign(own @ white[:, c]), white[:, c], atol=1e-8)
        assert all(math.isclose(got[i, c + 1]["explained"], explained[c], rel_tol=1e-9) for i in vectors)
    for i, d in zip(vectors, deviation, strict=True):
        assert (got[i, 1]["deviation"], got[i, 1]["n"]) == (d, len(vectors))
    assert all(r["identity_error"] < 1e-9 for r in rows)


def test_whitening_matches_plain_linear_algebra(spark):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=6) * [9, 5, 3, 2, 1, 0.5] + 2).astype(np.float32).tolist() for i in range(200)}
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, []), (906, [1e30] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], SCHEMA).withColumn("component", F.lit("clash")).repartition(5)
    check(whitening.whiten(table, components=4).collect(), vectors, 4)
    assert {r["component"] for r in whitening.whiten(table).collect()} == set(range(1, 7))


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], SCHEMA)
    assert whitening.whiten(table).collect() == []
    assert whitening.whiten(table.where("false")).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    # The second entry follows the first, so there is one direction, and repeated rows count.
    flat = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [3.0, 6.0])], SCHEMA)
    found = whitening.whiten(flat).collect()
    assert len(found) == 4 and {r["component"] for r in found} == {1} and math.isclose(found[0]["explained"], 1)


def test_large_entries_stay_exact(spark):
    big = [[float(2**39), 1.0], [-float(2**39), 2.0], [0.0, 9.0]]
    rows = whitening.whiten(spark.createDataFrame(list(enumerate(big)), SCHEMA)).collect()
    # The second dimension is below the rounding of the first, and 63 bits hold only the smallest deviation.
    assert len(rows) == 3 and [r["deviation"] is None for r in sorted(rows, key=lambda r: r["vec_id"])] == [True, True, False]
    assert all(r["identity_error"] < 1e-4 for r in rows)


def test_pivoted_factor_and_rotations():
    rng = np.random.default_rng(3)
    half = rng.normal(size=(7, 4))
    matrix = half @ half.T
    order, factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (7, 4) and np.allclose(factor @ factor.T, matrix[np.ix_(order, order)])
    assert np.allclose(np.triu(factor[:4], 1), 0)
    turned = whitening.orthogonal_columns(factor)
    assert np.allclose(turned @ turned.T, factor @ factor.T)
    assert np.allclose(turned.T @ turned, np.diag((turned**2).sum(0)))


def test_job_covers_all_usable_embeddings(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).where("embedding is not null").select("vec_id", "embedding").collect()
        found = jobs.whitened_embeddings(spark, folder).collect()
        assert len(found) == 32 * len(rows)
        if folder == sf001:
            check(found, {r[0]: r[1] for r in rows}, 32)
