"""Identity CSV export: warehouse-style load and the processed risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillage.operators import prep
from tillage.sources.delimited import load_positional
from tillage.tables import read_table

# Target schema of the identity table, in file order.
IDENTITY_SCHEMA = (
    [("transactionid", "bigint")]
    + [(f"id_{i:02d}", "double") for i in range(1, 12)]
    + [(f"id_{i:02d}", "string") for i in range(12, 39)]
    + [("devicetype", "string"), ("deviceinfo", "string")]
    + [(c, "string") for c in prep.IDENTITY_FLAG_COLUMNS]
    + [(c, "string") for c in prep.IDENTITY_PARTITION_COLUMNS]
)


def identity_warehouse_load(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Positional load of every identity file: ``(accepted, rejected)``.

    Short rows are padded with NULL; too-long rows and rows with unparsable numbers are rejected.
    """
    return load_positional(read_table(spark, base_dir, "identity_lines"), IDENTITY_SCHEMA)


def identity_risk_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed identity table: device keyword, 1/0 indicators, partition columns dropped."""
    accepted, _ = identity_warehouse_load(spark, base_dir)
    return prep.prepare_identity(accepted)


def write_identity_risk(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the processed table and the rejected lines (with reasons) under ``out_dir``."""
    accepted, rejected = identity_warehouse_load(spark, base_dir)
    prep.prepare_identity(accepted).write.mode("overwrite").parquet(f"{out_dir}/identity_processed")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/identity_rejects")
