"""Risk-table preparation jobs over the wide card-transaction table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillage.operators import prep, profile
from tillage.tables import read_table

# Columns profiled by the quick missing-value check.
CORE_PROFILE_COLUMNS = ("transactionid", "isfraud", "transactiondt", "transactionamt",
                        "card1", "card2", "card3", "card5")


def transaction_missing_profile(spark: SparkSession, base_dir: str,
                                cols: Sequence[str] | None = None) -> DataFrame:
    """Missing rows per column (NULL, or NaN for doubles); every delivered row counts."""
    return profile.missing_by_column(read_table(spark, base_dir, "card_txn"), cols)


def transaction_missing_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per transaction row across all columns."""
    df = read_table(spark, base_dir, "card_txn")
    return profile.missing_by_row(df, ["transactionid"])


def transaction_medians_exact(spark: SparkSession, base_dir: str,
                              cols: Sequence[str] = prep.IMPUTED_COLUMNS) -> DataFrame:
    """Exact lower median of every imputed column."""
    return profile.fit_medians_exact(read_table(spark, base_dir, "card_txn"), cols)


def transaction_medians_approx(spark: SparkSession, base_dir: str, relative_error: float = 0.001,
                               cols: Sequence[str] = prep.IMPUTED_COLUMNS) -> DataFrame:
    """Approximate medians of every imputed column in one pass."""
    return profile.fit_medians_approx(read_table(spark, base_dir, "card_txn"), cols, relative_error)


def prepare_transactions(spark: SparkSession, base_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Model-ready transaction table: flags one-hot encoded, numerics indicated and median-filled,
    true/false indicators rewritten as 1/0.

    The medians are fitted in one aggregate; the fitted values (one per column) are folded into a
    single projection over the scan.
    """
    df = read_table(spark, base_dir, "card_txn")
    medians = profile.fit_medians_approx(df, prep.IMPUTED_COLUMNS, relative_error)
    fills = {r["column_name"]: r["median"] for r in medians.collect()}
    return prep.prepare_transactions(df, fills)


def _card_txn_columns() -> list[tuple[str, str]]:
    """Column names and DuckDB types of the card-transaction table, in table order."""
    cols = [("transactionid", "BIGINT"), ("isfraud", "INTEGER"), ("transactiondt", "BIGINT"),
            ("transactionamt", "DOUBLE"), ("productcd", "VARCHAR"), ("card1", "DOUBLE"), ("card2", "DOUBLE"),
            ("card3", "DOUBLE"), ("card5", "DOUBLE"), ("card4", "VARCHAR"), ("card6", "VARCHAR"),
            ("addr1", "DOUBLE"), ("addr2", "DOUBLE"), ("dist1", "DOUBLE"), ("dist2", "DOUBLE"),
            ("p_emaildomain", "VARCHAR"), ("r_emaildomain", "VARCHAR")]
    cols += [(f"c{i}", "DOUBLE") for i in range(1, 15)] + [(f"d{i}", "DOUBLE") for i in range(1, 16)]
    cols += [(f"m{i}", "VARCHAR") for i in range(1, 10)] + [(f"v{i}", "DOUBLE") for i in range(1, 340)]
    cols += [(c, "VARCHAR") for c in prep.TRANSACTION_FLAG_COLUMNS]
    return cols


def _missing_sql(name: str, dtype: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if dtype == "DOUBLE" else f"({name} IS NULL)"


# Reference SQL (DuckDB) for the missing-value profile: one count per column, in table order.
MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, count(*) FILTER (WHERE {_missing_sql(c, t)}) AS missing_cnt "
    f"FROM card_txn" for i, (c, t) in enumerate(_card_txn_columns()))

# Reference SQL (DuckDB) for missing cells per row.
MISSING_BY_ROW_SQL = (
    "SELECT transactionid, CAST(" + " + ".join(
        f"CASE WHEN {_missing_sql(c, t)} THEN 1 ELSE 0 END" for c, t in _card_txn_columns())
    + " AS INTEGER) AS missing_cnt FROM card_txn")

# Reference SQL (DuckDB) for exact lower medians: quantile_disc picks an observed value.
MEDIANS_EXACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) FILTER (WHERE NOT isnan({c})) AS n_values, "
    f"quantile_disc({c}, 0.5) FILTER (WHERE NOT isnan({c})) AS median FROM card_txn"
    for c in prep.IMPUTED_COLUMNS)
