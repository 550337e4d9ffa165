"""Connected components of a link table, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.session import job_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back, so that nothing before is repeated."""
    path = job_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def component_roots(links: DataFrame) -> DataFrame:
    """Columns ``node``, ``root`` (smallest node of its component) for the longs ``a``, ``b`` of ``links``.

    Every round hangs the neighbours of each node onto its smallest neighbour, larger neighbours first
    and then the rest, until all nodes hang on their root.  The rounds grow with the logarithm of the
    longest chain.  Roots themselves and nodes without links have no row.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("n")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
        outward = both.where("v > u").join(least, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = outward.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        inward = outward.join(least, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = stored(inward.unionByName(least.select(F.col("n").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
