"""Forecast model approvals and the latest-model registry key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.session import path_exists
from tillage.tables import read_table

REGISTRY_KEY = "/model-repo/latest-time-series-model"
# Preference among approved families: the first approved one wins.
MODEL_PRIORITY = ("nn", "lstm")


def select_approved_models(approvals: DataFrame, priority: tuple[str, ...] = MODEL_PRIORITY) -> DataFrame:
    """Per run, the preferred approved model and its registry name; runs with none drop out.

    The current state of a run/model pair is its latest decision (ties: greatest approval id), and
    only the exact state ``success`` approves.  Model names compare lower-cased.
    """
    decisions = approvals.withColumn("model", F.lower("model")).where(F.col("model").isin(list(priority)))
    current = (decisions.groupBy("run_id", "model")
               .agg(F.max(F.struct("decided_at", "approval_id", "state", "run_ts")).alias("c"))
               .where(F.col("c.state") == "success"))
    rank = F.array_position(F.array(*[F.lit(m) for m in priority]), F.col("model"))
    chosen = (current.groupBy("run_id")
              .agg(F.min_by(F.struct("model", F.col("c.run_ts").alias("run_ts")), rank).alias("m")))
    return chosen.select("run_id", F.col("m.run_ts").alias("run_ts"), F.col("m.model").alias("chosen_model"),
                         F.concat(F.lit("model-"), F.col("m.model"), F.lit("-"), F.col("m.run_ts")).alias("model_name"))


def model_approval_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The approved model of each forecasting run and its registry entry name."""
    return select_approved_models(read_table(spark, base_dir, "model_approvals"))


def latest_registration(registrations: DataFrame, key: str = REGISTRY_KEY) -> DataFrame:
    """One row: the last registration in ``(run_ts, run_id)`` order wins the key.

    Taking a maximum makes the result independent of batch order and of repeated writes.
    """
    last = registrations.agg(F.max(F.struct("run_ts", "run_id", "model_name")).alias("m"))
    return last.where(F.col("m").isNotNull()).select(
        F.lit(key).alias("registry_key"), F.col("m.model_name").alias("value"),
        F.col("m.run_id").alias("run_id"), F.col("m.run_ts").alias("run_ts"))


def registry_latest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry key naming the latest approved forecasting model."""
    return latest_registration(model_approval_registry(spark, base_dir))


def apply_registrations(spark: SparkSession, registry_dir: str, registrations: DataFrame) -> DataFrame:
    """Append new registrations to the history table (rows already present are skipped, so a
    repeated batch writes nothing) and return the current registry row."""
    history_path = f"{registry_dir.rstrip('/')}/history"
    batch = registrations.select("run_id", "run_ts", "model_name").dropDuplicates()
    if path_exists(spark, history_path):
        existing = spark.read.parquet(history_path).select("run_id", "run_ts", "model_name")
        # The batch is computed before it is appended, so it never reads its own output.
        batch = batch.join(existing, ["run_id", "run_ts", "model_name"], "left_anti").cache()
        batch.count()
    batch.write.mode("append").parquet(history_path)
    return latest_registration(spark.read.parquet(history_path))


# Reference SQL (DuckDB): approved model per run.
APPROVAL_REGISTRY_SQL = """
WITH d AS (SELECT *, lower(model) AS m FROM model_approvals WHERE lower(model) IN ('nn', 'lstm')),
c AS (SELECT run_id, m, run_ts, state FROM d
      QUALIFY row_number() OVER (PARTITION BY run_id, m ORDER BY decided_at DESC, approval_id DESC) = 1),
a AS (SELECT * FROM c WHERE state = 'success')
SELECT run_id, run_ts, m AS chosen_model, 'model-' || m || '-' || run_ts AS model_name FROM a
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY CASE m WHEN 'nn' THEN 1 ELSE 2 END) = 1
"""

# Reference SQL (DuckDB): the latest registration.
LATEST_MODEL_SQL = f"""
SELECT '{REGISTRY_KEY}' AS registry_key, model_name AS value, run_id, run_ts
FROM ({APPROVAL_REGISTRY_SQL}) ORDER BY run_ts DESC, run_id DESC LIMIT 1
"""
