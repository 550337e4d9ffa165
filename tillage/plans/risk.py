"""Fraud training set: prepared card transactions beside what is known of the device behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.functions.columns import column_types
from tillage.functions.sqltext import clean_value_sql, ident
from tillage.operators import prep
from tillage.plans import identity, transactions
from tillage.tables import read_table


def training_rows(txns: DataFrame, identities: DataFrame, medians: dict[str, float]) -> DataFrame:
    """One row for each transaction, with or without an identity record.

    ``features`` holds the imputed columns with NULL and NaN replaced by ``medians``, ``missing`` marks
    the NULLs, and ``flags`` has three numbers for each T/F column: neither, T, F.  Of several identity
    records the last one delivered counts.
    """
    return with_identity(filled_features(txns, medians).dropDuplicates(["transactionid"]), identities)


def filled_features(txns: DataFrame, medians: dict[str, float]) -> DataFrame:
    """The transaction columns of ``training_rows``, for each row of ``txns``."""
    types = column_types(txns)
    features = ",".join(f"coalesce(CAST({clean_value_sql(c, types[c])} AS DOUBLE), {float(medians[c])!r}D)" for c in prep.IMPUTED_COLUMNS)
    missing = ",".join(f"CAST({ident(c)} IS NULL AS INT)" for c in prep.IMPUTED_COLUMNS)
    flags = ",".join(f"IF({c} IN ('T', 'F'), 0, 1), IF({c} <=> 'T', 1, 0), IF({c} <=> 'F', 1, 0)" for c in prep.TRISTATE_COLUMNS)
    return txns.selectExpr("transactionid", "isfraud", "transactiondt", "transactionamt", f"array({features}) AS features",
                           f"array({missing}) AS missing", f"array({flags}) AS flags")


def with_identity(rows: DataFrame, identities: DataFrame) -> DataFrame:
    """``rows`` beside the identity record of each transaction that was delivered last."""
    last = F.max(F.struct("file_name", "line_no", "devicetype", F.col("deviceinfo").alias("device"), "proxy_indicator")).alias("known")
    known = identities.where(F.col("transactionid").isNotNull()).groupBy("transactionid").agg(last)
    return rows.join(known, "transactionid", "left").select(
        *rows.columns, F.col("known").isNotNull().alias("has_identity"), "known.devicetype", "known.device", "known.proxy_indicator")


def risk_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training set, with exact medians fitted on all transactions."""
    medians = transactions.transaction_medians_exact(spark, base_dir)
    return _filled(spark, base_dir, medians)


def _filled(spark: SparkSession, base_dir: str, medians: DataFrame) -> DataFrame:
    # One median for each of the imputed columns.
    fills = {row["column_name"]: row["median"] for row in medians.collect()}
    return training_rows(read_table(spark, base_dir, "card_txn"), identity.identity_risk_prep(spark, base_dir), fills)


def write_risk_training_set(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the medians, which scoring data need as well, and the training set under ``out_dir``."""
    transactions.transaction_medians_exact(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/medians")
    _filled(spark, base_dir, spark.read.parquet(f"{out_dir}/medians")).write.mode("overwrite").parquet(f"{out_dir}/training_set")


# Reference SQL (DuckDB), given the prepared identity records as the table ``identities``.
_FEATURES = [f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, (SELECT quantile_disc({c}, 0.5) FILTER (WHERE NOT isnan({c})) FROM card_txn))"
             for c in prep.IMPUTED_COLUMNS]
_FLAGS = [f"CASE WHEN {c} IN ('T', 'F') THEN 0 ELSE 1 END, CASE WHEN {c} = 'T' THEN 1 ELSE 0 END, CASE WHEN {c} = 'F' THEN 1 ELSE 0 END"
          for c in prep.TRISTATE_COLUMNS]
TRAINING_SET_SQL = f"""
SELECT t.transactionid, isfraud, transactiondt, transactionamt, [{', '.join(_FEATURES)}] AS features,
       [{', '.join(f'CAST({c} IS NULL AS INTEGER)' for c in prep.IMPUTED_COLUMNS)}] AS missing, [{', '.join(_FLAGS)}] AS flags,
       i.transactionid IS NOT NULL AS has_identity, devicetype, deviceinfo AS device, proxy_indicator
FROM (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY transactionid) = 1) t
LEFT JOIN (SELECT * FROM identities QUALIFY row_number() OVER (
           PARTITION BY transactionid ORDER BY file_name DESC, line_no DESC) = 1) i ON t.transactionid = i.transactionid
"""


DAY, WEEK = 86_400, 604_800


def card_history(transactions: DataFrame) -> DataFrame:
    """Number and sum of each card's transactions in the day and the week before, and the time since its last one.

    A transaction joins the windows of its own week and of the next, so a card of any size is spread over its
    weeks.  What lies further back matters only for the last transaction, which is carried from week to week."""
    rows = transactions.select("transactionid", "card1", "transactiondt", F.nanvl("transactionamt", F.lit(0.0)).alias("amount")).dropDuplicates(["transactionid"])
    week = F.floor(F.col("transactiondt") / WEEK)
    seen = rows.withColumn("week", F.explode(F.array(week, week + 1))).withColumn("own", F.col("week") == week)
    span = lambda seconds: Window.partitionBy("card1", "week").orderBy("transactiondt").rangeBetween(seconds, -1)
    counted = seen.select(
        "*", *[f.alias(f"{name}_{days}d") for days, seconds in ((1, DAY), (7, WEEK)) for name, f in (
            ("n", F.count("amount").over(span(-seconds))), ("amount", F.coalesce(F.sum("amount").over(span(-seconds)), F.lit(0.0))))],
        F.max("transactiondt").over(span(Window.unboundedPreceding)).alias("latest")).where("own")
    weeks = rows.groupBy("card1", week.alias("week")).agg(F.max("transactiondt").alias("last"))
    carried = weeks.select("card1", "week", F.max("last").over(Window.partitionBy("card1").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    return counted.join(carried, ["card1", "week"]).select(
        "transactionid", "n_1d", "amount_1d", "n_7d", "amount_7d", (F.col("transactiondt") - F.greatest("latest", "carried")).alias("seconds_since_last"))


def card_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recent activity of the card behind every transaction."""
    return card_history(read_table(spark, base_dir, "card_txn"))


# Reference SQL (DuckDB): recent activity of each card, over all its transactions at once.
CARD_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT transactionid, card1, transactiondt, CASE WHEN isnan(transactionamt) THEN 0 ELSE transactionamt END AS amount FROM card_txn)
SELECT transactionid, count(*) OVER d AS n_1d, coalesce(sum(amount) OVER d, 0) AS amount_1d, count(*) OVER w AS n_7d,
       coalesce(sum(amount) OVER w, 0) AS amount_7d, transactiondt - max(transactiondt) OVER h AS seconds_since_last
FROM t WINDOW d AS (PARTITION BY card1 ORDER BY transactiondt RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
              w AS (PARTITION BY card1 ORDER BY transactiondt RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING),
              h AS (PARTITION BY card1 ORDER BY transactiondt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
