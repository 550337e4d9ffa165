"""Groups of card transactions that share a card or a device, and the graph behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.operators.components import component_roots
from tillage.plans import identity
from tillage.session import job_folder
from tillage.tables import read_table

# What two transactions must have in common to be linked: all columns of one entry.
IDENTIFIERS = {"card": ("card1", "card2"), "card_address": ("card1", "addr1"), "device": ("deviceinfo", "id_30", "id_31", "id_33")}


def _value(name: str, dtype: str) -> Column:
    """The column as text; NaN counts as NULL, and -0 as 0."""
    column = F.col(name)
    return F.nanvl(column + F.lit(0.0), F.lit(None).cast("double")).cast("string") if dtype in ("double", "float") else column.cast("string")


def linked_groups(txns: DataFrame, identities: DataFrame, out_dir: str) -> DataFrame:
    """The group of every transaction, its size and its number of frauds.

    Writes the graph under ``out_dir``: ``transactions``; ``identifiers``, the values that several
    transactions share; and ``links`` between the two.  An identifier is named by its ``kind`` and by
    ``first_id``, the smallest transaction that has it.

    Transactions are never paired with each other.  Components are sought among the first transactions
    of the identifiers alone, so a card that a third of all rows use costs one link for each other
    identifier that it meets.  NULL and NaN link nothing; of several identity records the last one
    delivered counts; rows that repeat a transaction count once.
    """
    spark = txns.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    device = IDENTIFIERS["device"]
    last = F.max(F.struct("file_name", "line_no", *device)).alias("last")
    devices = identities.where(F.col("transactionid").isNotNull()).groupBy("transactionid").agg(last).select("transactionid", *(f"last.{c}" for c in device))
    nodes = written(txns.select("transactionid", "isfraud", "card1", "card2", "addr1").dropDuplicates(["transactionid"])
                    .join(devices, "transactionid", "left"), "transactions")

    types = dict(nodes.dtypes)
    entries = [F.struct(F.lit(kind).alias("kind"), F.array(*(_value(c, types[c]) for c in columns)).alias("values")) for kind, columns in IDENTIFIERS.items()]
    uses = nodes.select("transactionid", F.explode(F.array(*entries)).alias("used")).select("transactionid", "used.*").where(
        ~F.exists("values", lambda value: value.isNull()))
    identifiers = written(uses.groupBy("kind", "values").agg(F.min("transactionid").alias("first_id"), F.count(F.lit(1)).alias("n_transactions"))
                          .where("n_transactions > 1"), "identifiers")
    links = written(uses.join(identifiers, ["kind", "values"]).select("transactionid", "kind", "first_id"), "links")

    # At most one identifier of each kind, so the sets are tiny.
    met = links.groupBy("transactionid").agg(F.array_sort(F.collect_set("first_id")).alias("firsts"))
    roots = component_roots(met.where(F.size("firsts") > 1).select("firsts").distinct().select(F.col("firsts")[0].alias("a"), F.explode("firsts").alias("b")))
    homes = nodes.select("transactionid", "isfraud").join(met, "transactionid", "left").select(
        "transactionid", "isfraud", F.coalesce(F.col("firsts")[0], F.col("transactionid")).alias("home"))
    homes = written(homes, "homes")
    # Counted by home first: the groups then come from one row for each home, not from the transactions.
    counted = homes.groupBy("home").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("isfraud") == 1).alias("frauds"))
    rooted = counted.join(roots, F.col("home") == F.col("node"), "left").select("home", F.coalesce("root", "home").alias("group_id"), "n", "frauds")
    sizes = rooted.groupBy("group_id").agg(F.sum("n").alias("group_size"), F.sum("frauds").alias("n_fraud"))
    groups = rooted.select("home", "group_id").join(sizes, "group_id")
    return homes.join(groups, "home").select("transactionid", "group_id", "group_size", "n_fraud")


def fraud_linked_groups(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups over all card transactions; the graph is written under ``out_dir``."""
    accepted, _ = identity.identity_warehouse_load(spark, base_dir)
    return linked_groups(read_table(spark, base_dir, "card_txn"), accepted, out_dir or job_folder(spark, "fraud-links"))
