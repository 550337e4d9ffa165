"""Image classifier trained by synchronous data-parallel SGD.

The network is a small multilayer perceptron ending in log-softmax over the classes.  The examples are
packed once into blocks, each with the batches of a few steps of one shard, which the executors keep.  A
step is a short job with a task for each shard: it sends the parameters, whose number the layer widths
fix, adds up the gradients of the shards' batches, and applies one update of SGD with momentum.  After
every epoch the parameters and momentum are saved, and a restarted run resumes from the last saved epoch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.session import path_exists

# Task code is shipped with the closures, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_IN_BLOCK = 16


def layer_shapes(sizes: Sequence[int]) -> list[tuple[int, int]]:
    return [(a, b) for a, b in zip(sizes[:-1], sizes[1:])]


def init_params(sizes: Sequence[int], seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in layer_shapes(sizes):
        lim = np.sqrt(6.0 / (a + b))
        parts += [rng.uniform(-lim, lim, a * b), np.zeros(b)]
    return np.concatenate(parts)


def _unpack(p: np.ndarray, sizes: Sequence[int]):
    out, k = [], 0
    for a, b in layer_shapes(sizes):
        w = p[k:k + a * b].reshape(a, b)
        k += a * b
        out.append((w, p[k:k + b]))
        k += b
    return out


def log_probs(p: np.ndarray, x: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    h = x
    layers = _unpack(p, sizes)
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(0.0, h)
    m = h.max(1, keepdims=True)
    return h - m - np.log(np.exp(h - m).sum(1, keepdims=True))


def nll_gradient_sums(p: np.ndarray, x: np.ndarray, y: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, float, int]:
    """Sum over rows of d(-log p[y])/d(params), the summed NLL and the number of hits."""
    layers = _unpack(p, sizes)
    acts = [x]
    h = x
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(0.0, h)
        acts.append(h)
    m = h.max(1, keepdims=True)
    lp = h - m - np.log(np.exp(h - m).sum(1, keepdims=True))
    n = len(y)
    delta = np.exp(lp)
    delta[np.arange(n), y] -= 1.0
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        w, _ = layers[i]
        grads.append((acts[i].T @ delta, delta.sum(0)))
        if i > 0:
            delta = (delta @ w.T) * (acts[i] > 0)
    flat = np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in reversed(grads)])
    return flat, float(-lp[np.arange(n), y].sum()), int((lp.argmax(1) == y).sum())


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(rows["features"].to_numpy()), rows["label"].to_numpy(int)


def pack_batches(train: DataFrame, n_shards: int, steps: int, batch_size: int) -> RDD:
    """Rows ``(step, features, label)`` with the batches as bytes.

    Partition ``n_shards * b + s`` has those of shard ``s`` for the steps of block ``b``.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for step, rows in frame.groupby("step"):
                x, y = _arrays(rows)
                yield pd.DataFrame({"step": [step], "features": [x.astype(float).tobytes()], "label": [y.astype(np.int64).tobytes()]})

    step = F.floor((F.col("rank_in_shard") - 1) / batch_size)
    block = (F.floor(step / STEPS_IN_BLOCK) * n_shards + F.col("shard")).cast("int")
    placed = train.select(block.alias("block"), step.alias("step"), "rank_in_shard", "features", "label").repartitionById(n_shards * ceil(steps / STEPS_IN_BLOCK), F.col("block"))
    packed = placed.sortWithinPartitions("rank_in_shard").select("step", "features", "label").mapInPandas(pack, "step long, features binary, label binary")
    return packed.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)


def train_epoch(batches: RDD, params: np.ndarray, velocity: np.ndarray, sizes: Sequence[int], n_shards: int, steps: int,
                rate: float, momentum: float) -> tuple[np.ndarray, np.ndarray]:
    """One pass over the shards in ``steps`` common steps; returns the parameters and the momentum after it.

    A shard that runs out of rows adds nothing to the remaining steps.
    """
    for step in range(steps):

        def sums(rows: Iterator[tuple], step: int = step, p: np.ndarray = params) -> Iterator[np.ndarray]:
            for own, features, label in rows:
                if own == step:
                    y = np.frombuffer(label, np.int64)
                    yield np.append(nll_gradient_sums(p, np.frombuffer(features).reshape(len(y), -1), y, sizes)[0], len(y))

        first = step // STEPS_IN_BLOCK * n_shards
        found = batches.context.runJob(batches, sums, range(first, first + n_shards))
        if found:
            total = sum(found)
            velocity = momentum * velocity + total[:-1] / total[-1]
            params = params - rate * velocity
    return params, velocity


def evaluate(spark: SparkSession, rows: DataFrame, params: np.ndarray, sizes: Sequence[int]) -> tuple[float, float]:
    """Mean negative log-likelihood and accuracy."""
    shared = spark.sparkContext.broadcast(params)

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x, y = _arrays(frame)
                lp = log_probs(shared.value, x, sizes)
                yield pd.DataFrame({"nll": -lp[np.arange(len(y)), y], "hit": (lp.argmax(1) == y).astype(float)})

    means = rows.select("features", "label").mapInPandas(task, "nll double, hit double").agg(F.avg("nll"), F.avg("hit")).first()
    return (float("nan"), float("nan")) if means[0] is None else (means[0], means[1])


def train_classifier(spark: SparkSession, train: DataFrame, test: DataFrame, sizes: Sequence[int], model_dir: str,
                     epochs: int = 10, lr: float = 0.01, momentum: float = 0.5, n_shards: int = 4,
                     batch_size: int = 64, seed: int = 1) -> DataFrame:
    """Train on ``train(shard, rank_in_shard, features, label)``; evaluate ``test(features, label)``.

    Returns one row per epoch: ``epoch, test_nll, test_accuracy``.  The learning rate is scaled by
    the shard count, as synchronous data-parallel training does.  Rows without features or label are
    left out.
    """
    train, test = train.dropna(subset=["features", "label"]), test.dropna(subset=["features", "label"])
    start, params = 0, init_params(sizes, seed)
    velocity = np.zeros_like(params)
    if path_exists(spark, f"{model_dir}/epochs"):
        saved = spark.read.parquet(f"{model_dir}/epochs").orderBy(F.col("epoch").desc()).limit(1).collect()
        if saved:
            start, params, velocity = saved[0].epoch, np.array(saved[0].params), np.array(saved[0].velocity)
    if start < epochs:
        train.select("shard", "rank_in_shard", "features", "label").write.mode("overwrite").parquet(f"{model_dir}/examples")
        train = spark.read.parquet(f"{model_dir}/examples")
        steps = ceil((train.agg(F.max("rank_in_shard")).first()[0] or 0) / batch_size)
        batches = pack_batches(train, n_shards, max(steps, 1), batch_size)
    for epoch in range(start + 1, epochs + 1):
        params, velocity = train_epoch(batches, params, velocity, sizes, n_shards, steps, lr * n_shards, momentum)
        nll, accuracy = evaluate(spark, test, params, sizes)
        spark.createDataFrame([(epoch, float(nll), float(accuracy), params.tolist(), velocity.tolist())],
                              "epoch int, test_nll double, test_accuracy double, params array<double>, velocity array<double>") \
            .write.mode("append").parquet(f"{model_dir}/epochs")
    if start < epochs:
        batches.unpersist()
    return spark.read.parquet(f"{model_dir}/epochs").select("epoch", "test_nll", "test_accuracy")
