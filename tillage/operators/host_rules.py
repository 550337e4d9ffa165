"""Host rules as a table: any number of host suffixes and IPv4 ranges, matched by joins.

All rules that can match a host follow from the host itself: the ends of its name, or the 32 ranges around
its address.  So a host meets its rules by equality, and each distinct host is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IPV4 = r"^\d{1,3}(\.\d{1,3}){3}$"


def ipv4_number(host: Column) -> Column:
    """The address of a host of four decimal numbers up to 255 as one number, else NULL."""
    parts = F.transform(F.split(host, r"\."), lambda p: p.try_cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    return F.when(host.rlike(IPV4) & F.forall(parts, lambda p: p <= 255), value)


def ipv4_range(address: Column, prefix: Column | int) -> Column:
    """The range of a prefix length that holds an address, such as ``192.0.2.128/28``."""
    prefix = F.lit(prefix) if isinstance(prefix, int) else prefix
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(32) - prefix)
    low = address - address % size
    octets = [F.floor(low / 256**k).cast("long") % 256 for k in (3, 2, 1, 0)]
    return F.when(address.isNotNull(), F.concat(F.concat_ws(".", *octets), F.lit("/"), prefix.cast("string")))


def possible_rules(host: Column, suffixes_match_addresses: bool = True) -> Column:
    """Every rule text that matches a host: suffixes without regard to dots, and ranges."""
    address = ipv4_number(host)
    suffixes = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(host), F.lit(1))), lambda i: F.substr(host, i))
    ranges = F.transform(F.sequence(F.lit(1), F.lit(32)), lambda p: ipv4_range(address, p))
    return F.when(address.isNull(), suffixes).otherwise(F.concat(ranges, suffixes) if suffixes_match_addresses else ranges)


def normal_rules(rules: DataFrame) -> DataFrame:
    """Distinct texts of the column ``rule``, ranges written with their first address."""
    address = ipv4_number(F.regexp_extract("rule", r"^(.*)/(\d+)$", 1))
    prefix = F.regexp_extract("rule", r"/(\d+)$", 1).try_cast("int")
    return rules.select(F.when(address.isNotNull() & prefix.between(1, 32), ipv4_range(address, prefix)).otherwise(F.col("rule")).alias("rule")).where("rule <> ''").distinct()


def matching_rules(hosts: DataFrame, rules: DataFrame, suffixes_match_addresses: bool = True) -> DataFrame:
    """``host`` and ``rule`` for every distinct host and each of the distinct ``rules`` that matches it."""
    distinct = hosts.select("host").where("host is not null").distinct()
    return distinct.select("host", F.explode(possible_rules(F.col("host"), suffixes_match_addresses)).alias("rule")).join(rules, "rule")


def match_host_rules(rows: DataFrame, rules: DataFrame, keep: bool = False) -> DataFrame:
    """``rows`` whose ``host`` matches no rule, or with ``keep`` those that match one."""
    matched = matching_rules(rows, normal_rules(rules)).select("host").distinct()
    return rows.join(matched, "host", "left_semi" if keep else "left_anti").select(rows.columns)


def failure_rules(fetched: DataFrame, prefix: int = 28) -> DataFrame:
    """A rule for every fetch that failed on the server: ``rule``, ``fetch_id`` and ``fetched_at``.

    It covers the neighbours of an address, or the domain above a host name."""
    parent = F.regexp_extract("host", r"^[^.]*\.(.*)$", 1)
    name = F.when(parent.contains("."), parent).otherwise(F.col("host"))
    failed = fetched.where((F.col("status_code") >= 500) & F.col("host").isNotNull())
    return failed.select(F.coalesce(ipv4_range(ipv4_number(F.col("host")), prefix), name).alias("rule"), "fetch_id", "fetched_at")


def blocked_fetches(fetched: DataFrame, failures: DataFrame, days: int = 7) -> DataFrame:
    """The latest rule of ``failures`` that would have stopped each fetch (``fetch_id``, ``fetched_at``, ``host``).

    A rule holds for later fetches, up to ``days`` days.  Fetches and failures of a rule meet in windows of one
    hour; the last failure of the hours before is carried over, so a busy host is spread over many tasks."""
    micros, hour = F.unix_micros(F.col("fetched_at").cast("timestamp")), F.date_trunc("hour", "fetched_at")
    rules = matching_rules(fetched, failures.select("rule").distinct(), suffixes_match_addresses=False)
    none = F.lit(None).cast("struct<at:bigint,by:bigint>")
    asked = fetched.join(rules, "host").select("rule", hour.alias("hour"), micros.alias("at"), "fetch_id", none.alias("failure"))
    made = failures.select("rule", hour.alias("hour"), micros.alias("at"), F.lit(None).cast("long").alias("fetch_id"),
                           F.struct(micros.alias("at"), F.col("fetch_id").alias("by")).alias("failure"))
    last = made.groupBy("rule", "hour").agg(F.max("failure").alias("last"))
    hours = asked.select("rule", "hour").distinct().join(last, ["rule", "hour"], "full")
    earlier = F.max("last").over(Window.partitionBy("rule").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    carried = hours.select("rule", "hour", earlier.alias("carried"))
    before = Window.partitionBy("rule", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = asked.unionByName(made).withColumn("found", F.max("failure").over(before)).where("fetch_id is not null")
    latest = within.join(carried, ["rule", "hour"]).withColumn("found", F.greatest("found", "carried"))
    holds = latest.where(F.col("at") - F.col("found.at") <= days * 86_400_000_000)
    best = holds.groupBy("fetch_id").agg(F.max(F.struct("found.at", "found.by", "rule")).alias("best"))
    return fetched.join(best, "fetch_id", "left").select("fetch_id", "host", "best.rule", F.col("best.by").alias("blocked_by"))
