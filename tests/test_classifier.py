"""Data-parallel classifier: gradients, planted-signal recovery and resume from the last epoch."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillage.models import classifier


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = [5, 4, 3]
    p = classifier.init_params(sizes, 2) + rng.normal(0, 0.1, len(classifier.init_params(sizes)))
    x, y = rng.normal(size=(8, 5)), rng.integers(0, 3, 8)
    g, nll, _ = classifier.nll_gradient_sums(p, x, y, sizes)
    eps = 1e-6

    def f(q):
        return -classifier.log_probs(q, x, sizes)[np.arange(8), y].sum()

    for i in range(len(p)):
        d = np.zeros_like(p)
        d[i] = eps
        assert g[i] == pytest.approx((f(p + d) - f(p - d)) / (2 * eps), rel=1e-4, abs=1e-7)


def test_learns_planted_signal_and_resumes(spark, scratch):
    rng = np.random.default_rng(5)
    centers = rng.normal(0, 2, (3, 6))
    labels = rng.integers(0, 3, 600)
    feats = centers[labels] + rng.normal(0, 0.5, (600, 6))
    rows = [(i, int(labels[i]), [float(v) for v in feats[i]]) for i in range(600)]
    df = spark.createDataFrame(rows, "vec_id long, label int, features array<double>")
    train = (df.where(F.col("vec_id") % 5 != 0).withColumn("shard", (F.col("vec_id") % 4).cast("int"))
             .withColumn("rank_in_shard", F.floor(F.col("vec_id") / 4).cast("long") + 1))
    test = df.where(F.col("vec_id") % 5 == 0)
    first = classifier.train_classifier(spark, train, test, [6, 8, 3], scratch, epochs=2, batch_size=32).collect()
    assert len(first) == 2
    out = {r.epoch: r for r in classifier.train_classifier(spark, train, test, [6, 8, 3], scratch, epochs=4,
                                                            batch_size=32).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[4].test_accuracy > 0.8 and out[4].test_nll < out[1].test_nll


def test_shards_of_any_size_and_rows_without_values(spark, scratch):
    rows = [(0, i + 1, [float(i % 2), 1.0], i % 2) for i in range(50)] + [(2, 1, [1.0, 1.0], 1), (2, 2, None, 1), (2, 3, [1.0, 0.0], None)]
    df = spark.createDataFrame(rows, "shard int, rank_in_shard long, features array<double>, label int")
    report = classifier.train_classifier(spark, df, df, [2, 3, 2], scratch, epochs=1, batch_size=20).first()
    assert report.test_nll > 0 and (report.test_accuracy * 51) == pytest.approx(round(report.test_accuracy * 51))


def test_steps_take_much_less_than_a_second(spark, scratch):
    rows = [(i % 4, i // 4 + 1, [float(i % 2), 1.0], i % 2) for i in range(480)]
    df = spark.createDataFrame(rows, "shard int, rank_in_shard long, features array<double>, label int")
    classifier.train_classifier(spark, df, df, [2, 3, 2], f"{scratch}/first", epochs=1, batch_size=60)
    start = time.monotonic()
    classifier.train_classifier(spark, df, df, [2, 3, 2], f"{scratch}/second", epochs=1, batch_size=2)
    assert time.monotonic() - start < 40  # 60 steps
