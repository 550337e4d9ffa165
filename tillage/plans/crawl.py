"""Crawl fetch-log jobs: encoding audits, declared encodings, link headers, response summaries,
host rules, canonical URLs, redirect chains and Unicode block profiles."""

from __future__ import annotations

import ipaddress
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions import urls
from tillage.operators import host_rules
from tillage.session import job_folder
from tillage.tables import read_table

REDIRECT_CODES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30
META_SCAN_BYTES = 8192


def fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetch_log")


def _header(name: str) -> Column:
    return F.try_element_at(F.col("headers"), F.lit(name))


def audit_encodings(df: DataFrame) -> DataFrame:
    """Per host: bodies, byte-order marks (UTF-32 tested before UTF-16), declared charsets in the
    header or a meta tag, and bodies that are not valid UTF-8 without a mark."""
    head = F.hex(F.substring("body", 1, 4))
    u32 = head.startswith("FFFE0000") | head.startswith("0000FEFF")
    u16 = ~u32 & (head.startswith("FFFE") | head.startswith("FEFF"))
    u8 = head.startswith("EFBBBF")
    latin = F.decode(F.substring("body", 1, META_SCAN_BYTES), "ISO-8859-1")
    meta = F.regexp_like(latin, F.lit(r"(?is)<meta[^>]*charset="))
    header = F.lower(F.coalesce(_header("content-type"), F.lit(""))).contains("charset=")
    invalid = ~(u32 | u16 | u8) & ~F.is_valid_utf8(F.col("body").cast("string"))
    rows = df.where(F.col("body").isNotNull() & (F.length("body") > 0)).select(
        urls.url_host(F.col("url")).alias("host"), u8.alias("u8"), u16.alias("u16"), u32.alias("u32"),
        header.alias("hc"), meta.alias("mc"), invalid.alias("bad"))
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_bodies"), F.count_if("u8").alias("bom_utf8"), F.count_if("u16").alias("bom_utf16"),
        F.count_if("u32").alias("bom_utf32"), F.count_if("hc").alias("header_charset"),
        F.count_if("mc").alias("meta_charset"), F.count_if("bad").alias("invalid_utf8"))


def crawl_encoding_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_encodings(fetches(spark, base_dir))


def crawl_declared_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared text encoding of every response, with the defaults for text and JSON."""
    ct = _header("content-type")
    return fetches(spark, base_dir).select(
        "fetch_id", urls.media_type(ct).alias("media_type"), urls.declared_encoding(ct).alias("declared"),
        (F.col("body").isNotNull() & (F.length("body") > 0)).alias("has_body"))


def crawl_link_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of every link header."""
    df = fetches(spark, base_dir).where(_header("link").isNotNull())
    return (df.select("fetch_id", urls.url_host(F.col("url")).alias("source_host"),
                      F.inline(urls.link_entries(_header("link"))))
            .select("fetch_id", F.col("pos").cast("int"), "source_host", "target", "rel"))


def crawl_response_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: status classes, media types and link relations with their counts."""
    df = fetches(spark, base_dir)
    status = F.struct(F.lit("status_class").alias("kind"),
                      F.concat(F.floor(F.col("status_code") / 100).cast("string"), F.lit("xx")).alias("value"))
    media = F.when(_header("content-type").isNotNull(),
                   F.array(F.struct(F.lit("media_type").alias("kind"), urls.media_type(_header("content-type")).alias("value"))))
    rels = F.transform(F.regexp_extract_all(F.coalesce(_header("link"), F.lit("")), F.lit(r'rel="([^"]*)"'), 1),
                       lambda r: F.struct(F.lit("link_rel").alias("kind"), r.alias("value")))
    items = F.concat(F.array(status), F.coalesce(media, F.array().cast("array<struct<kind:string,value:string>>")), rels)
    return (df.select(urls.url_host(F.col("url")).alias("host"), F.inline(items))
            .groupBy("host", "kind", "value").agg(F.count(F.lit(1)).alias("n")))


def host_rule_match(host: Column, suffixes: Sequence[str], cidrs: Sequence[str]) -> Column:
    """Whether a host ends with one of the suffixes (no dot boundary) or is a dotted IPv4 address
    inside one of the CIDR ranges.  The rules are few, so they become one expression."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | host.endswith(s)
    if cidrs:
        octets = F.regexp_extract_all(host, F.lit(r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"), 0)
        parts = F.split(host, r"\.")
        is_ipv4 = F.regexp_like(host, F.lit(r"^\d{1,3}(\.\d{1,3}){3}$")) & F.forall(
            parts, lambda p: p.cast("int") <= 255)
        value = sum((F.get(parts, i).try_cast("long") * (256 ** (3 - i)) for i in range(4)), F.lit(0))
        for c in cidrs:
            net = ipaddress.ip_network(c, strict=False)
            lo, hi = int(net.network_address), int(net.broadcast_address)
            cond = cond | (is_ipv4 & (F.size(octets) > 0) & value.between(lo, hi))
    return F.coalesce(cond, F.lit(False))


def apply_host_rules(df: DataFrame, suffixes: Sequence[str], cidrs: Sequence[str], keep: bool = False) -> DataFrame:
    host = urls.url_host(F.col("url"))
    matched = host_rule_match(host, suffixes, cidrs)
    out = df.withColumn("host", host)
    return out.where(matched if keep else ~matched)


def crawl_host_rules(spark: SparkSession, base_dir: str, suffixes: Sequence[str] = ("hub.example",),
                     cidrs: Sequence[str] = ("192.0.2.0/24",), keep: bool = False) -> DataFrame:
    """Fetch rows matching no bypass rule (or only the matching ones with ``keep=True``)."""
    return apply_host_rules(fetches(spark, base_dir), suffixes, cidrs, keep).select("fetch_id", "url", "host")


def crawl_failure_blocks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replays the crawl with rules that block a failing host or network for a week.

    Shows for each fetch the latest rule that would have stopped it; the rules are written under ``out_dir``."""
    fetched = fetches(spark, base_dir).select("fetch_id", "fetched_at", "status_code", urls.url_host(F.col("url")).alias("host"))
    target = f"{out_dir or job_folder(spark, 'failure-blocks')}/rules"
    rules = host_rules.failure_rules(fetched)
    rules.write.mode("overwrite").parquet(target)
    return host_rules.blocked_fetches(fetched, spark.read.schema(rules.schema).parquet(target))


def crawl_canonical_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity, canonical form, fetch count and variant count of every distinct URL."""
    per_url = fetches(spark, base_dir).groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"))
    canon = per_url.select("url", urls.url_is_valid(F.col("url")).alias("valid"),
                           urls.canonical_url(F.col("url")).alias("canonical"), "n_fetches")
    # All invalid URLs share the NULL canonical form; their count is spread over several join keys.
    spread = 64
    invalid = F.concat(F.lit("invalid "), F.pmod(F.xxhash64("url"), F.lit(spread)).cast("string"))
    keys = F.when(F.col("c").isNull(), F.transform(F.sequence(F.lit(0), F.lit(spread - 1)), lambda i: F.concat(F.lit("invalid "), i.cast("string"))))
    variants = (canon.groupBy(F.col("canonical").alias("c")).agg(F.count(F.lit(1)).alias("n_variants"))
                .select(F.explode(F.coalesce(keys, F.array("c"))).alias("key"), "n_variants"))
    return canon.join(variants, F.coalesce("canonical", invalid) == F.col("key")).select(*canon.columns, "n_variants")


def is_redirect(status: Column, location: Column) -> Column:
    return status.isin(*REDIRECT_CODES) & location.isNotNull()


def fetch_index(df: DataFrame) -> DataFrame:
    """The fetch row that answers a URL: latest fetched_at, then greatest fetch_id."""
    latest = F.max(F.struct("fetched_at", "fetch_id", "status_code", F.col("headers")["location"].alias("location")))
    return df.groupBy("url").agg(latest.alias("r")).select("url", "r.status_code", "r.location", F.col("r.fetch_id").alias("answer_id"))


def resolve_redirects(df: DataFrame, max_hops: int = MAX_REDIRECTS, starts: DataFrame | None = None) -> DataFrame:
    """Follow recorded redirects from every redirect row, of ``starts`` if given, to its final URL.

    Columns: ``fetch_id``, ``final_url``, ``hops``, ``final_status``, ``error``, and ``final_fetch_id``, the
    fetch that answered at the end.

    Each hop is one join of the still-open chains with the URL index, so the work per hop shrinks
    as chains finish.  The index is checkpointed once and every hop's chains are checkpointed, so
    a hop never recomputes earlier hops and a lost executor only repeats the current hop.
    """
    index = fetch_index(df).checkpoint()
    starts = (df if starts is None else starts).where(is_redirect(F.col("status_code"), F.col("headers")["location"])).select(
        "fetch_id", F.col("url").alias("current"), F.col("headers")["location"].alias("location"),
        F.array(F.col("url")).alias("visited"), F.lit(0).alias("hops"))
    done = []
    open_ = starts
    for hop in range(1, max_hops + 1):
        step = open_.select("fetch_id", "visited", urls.resolve_reference(F.col("current"), F.col("location")).alias("target"),
                            F.lit(hop).alias("hops"))
        looked = step.join(index, step["target"] == index["url"], "left").drop("url")
        loop = F.array_contains("visited", F.col("target"))
        redirect = is_redirect(F.col("status_code"), F.col("location"))
        outcome = (F.when(loop, F.lit("loop"))
                   .when(F.col("status_code").isNull(), F.lit("missing"))
                   .when(~redirect, F.lit("final"))
                   .when(F.lit(hop) >= max_hops, F.lit("too_many"))
                   .otherwise(F.lit("open")))
        staged = looked.withColumn("_o", outcome).checkpoint()
        done.append(staged.where(F.col("_o") != "open").select(
            "fetch_id", F.col("target").alias("final_url"), F.col("hops").cast("int"),
            F.when(F.col("_o") == "final", F.col("status_code")).alias("final_status"),
            F.when(F.col("_o") == "loop", F.lit("loop")).when(F.col("_o") == "too_many", F.lit("too_many_redirects"))
            .alias("error"), F.when(F.col("_o") == "final", F.col("answer_id")).alias("final_fetch_id")))
        open_ = staged.where(F.col("_o") == "open").select(
            "fetch_id", F.col("target").alias("current"), "location",
            F.concat("visited", F.array("target")).alias("visited"), "hops")
        if open_.isEmpty():
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def crawl_redirect_resolution(spark: SparkSession, base_dir: str, max_hops: int = MAX_REDIRECTS) -> DataFrame:
    """The end of every redirect: URL, hops, status, and whether it loops or never ends."""
    return resolve_redirects(fetches(spark, base_dir), max_hops).drop("final_fetch_id")


def read_unicode_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``(start, end, name)`` from a file in the Unicode ``Blocks.txt`` format."""
    lines = spark.read.text(path)
    pat = r"^([0-9A-Fa-f]+)\.\.([0-9A-Fa-f]+);\s*(.+?)\s*$"
    return (lines.where(F.regexp_like("value", F.lit(pat)))
            .select(F.conv(F.regexp_extract("value", pat, 1), 16, 10).cast("int").alias("start"),
                    F.conv(F.regexp_extract("value", pat, 2), 16, 10).cast("int").alias("end"),
                    F.regexp_extract("value", pat, 3).alias("name")))


def block_chunks(blocks: DataFrame) -> DataFrame:
    """Blocks start and end on multiples of 16, so a block table expands to one row per 16-code-
    point chunk; the lookup then is an equi-join.  At most 69,632 rows, whatever the input."""
    return blocks.select(F.explode(F.sequence(F.floor(F.col("start") / 16), F.floor(F.col("end") / 16))).alias("chunk"),
                         "name")


def profile_blocks(docs: DataFrame, text_col: str, key: str, blocks: DataFrame) -> DataFrame:
    """Per document: characters, and the sorted distinct Unicode block names of its characters.

    Distinct characters are found per document before anything is joined, and the block lookup is
    a broadcast of a table bounded by the size of the code space.
    """
    chars = docs.select(key, F.explode(F.array_distinct(F.regexp_extract_all(F.col(text_col), F.lit("(?s)."), 0))).alias("c"))
    cps = chars.select(key, F.floor(F.ascii("c") / 16).alias("chunk"))
    named = cps.join(F.broadcast(block_chunks(blocks)), "chunk", "left")
    per_doc = named.groupBy(key).agg(F.array_sort(F.collect_set("name")).alias("blocks"))
    sizes = docs.select(key, F.char_length(text_col).cast("long").alias("n_chars"))
    return sizes.join(per_doc, key).select(key, "n_chars", F.size("blocks").alias("n_blocks"), "blocks")


def decoded_utf8_bodies(df: DataFrame) -> DataFrame:
    """Bodies that are valid UTF-8 (a leading byte-order mark removed), decoded."""
    bom = F.hex(F.substring("body", 1, 3)) == "EFBBBF"
    raw = F.when(bom, F.substr("body", F.lit(4))).otherwise(F.col("body"))
    staged = df.where(F.col("body").isNotNull() & (F.length("body") > 0)).select("fetch_id", raw.alias("raw"))
    valid = staged.where(F.is_valid_utf8(F.col("raw").cast("string")) & (F.length("raw") > 0))
    return valid.select("fetch_id", F.col("raw").cast("string").alias("text"))


def crawl_script_profile(spark: SparkSession, base_dir: str, blocks: DataFrame) -> DataFrame:
    """Unicode blocks used by each decodable text body; ``blocks`` is the block table."""
    return profile_blocks(decoded_utf8_bodies(fetches(spark, base_dir)), "text", "fetch_id", blocks)
