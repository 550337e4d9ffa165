"""Sharding by rendezvous hashing, in DataFrame functions only.

Every record key draws a hash for every shard and goes to the shard with the best draw, weighted so
that a shard of weight 2 gets twice the rows.  A record's shard depends on its key and the shards
alone; adding a shard moves rows only into the new one, removing one moves only its own rows.

Defined cases: all NULL keys go to one shard, like any other equal keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record key."""
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)))
    name = F.coalesce(key.cast("string"), F.lit(""))

    def draw(s: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(name, s["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(unit) / s["weight"]).alias("cost"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def number_rows(rows: DataFrame, shard_col: str, key_col: str, out_col: str = "slot", buckets: int = 1024) -> DataFrame:
    """Numbers the rows of each shard from 0 without gaps.

    A shard is counted in ``buckets`` hash buckets; each bucket is numbered on its own from where the
    buckets before it end, so no task has to hold a shard.  Ties of the key are numbered in any order.
    """
    bucketed = rows.withColumn("__bucket", F.pmod(F.xxhash64(F.col(key_col), F.lit("slot")), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(F.col(shard_col).alias("__s"), F.col("__bucket").alias("__b")).count()
              .select("__s", "__b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy(shard_col, "__bucket").orderBy(key_col)
    numbered = bucketed.withColumn("__n", F.row_number().over(within))
    # The starts have at most shards x buckets rows.
    joined = numbered.join(F.broadcast(starts), (F.col(shard_col) == F.col("__s")) & (F.col("__bucket") == F.col("__b")))
    return joined.withColumn(out_col, F.col("__start") + F.col("__n") - 1).drop("__s", "__b", "__start", "__n", "__bucket")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key_col: str = "doc_id") -> None:
    """Writes ``docs`` as Parquet with one ``shard=N`` folder per shard."""
    docs.withColumn("shard", rendezvous_shard(F.col(key_col), weights)).write.partitionBy("shard").parquet(path)
