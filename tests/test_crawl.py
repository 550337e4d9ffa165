"""Crawl jobs: hand-worked URL cases, laws, and brute-force checks over the fetch log."""

from __future__ import annotations

import ipaddress
import re

import pytest
from pyspark.sql import functions as F
from tillage.plans import crawl


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "u string").select(expr(F.col("u"))).collect()[0][0]


def test_canonical_counts(spark, sf001):
    out = crawl.crawl_canonical_urls(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/fetch_log.parquet").groupBy("url").count().collect()
    assert {r.url: r["count"] for r in raw} == {r.url: r.n_fetches for r in out}
    groups = {}
    for r in out:
        groups.setdefault(r.canonical, set()).add(r.url)
    assert all(r.n_variants == len(groups[r.canonical]) for r in out)


def _host(url):
    if url is None or "://" not in url:
        return None
    auth = re.split(r"[/?#]", url.split("://", 1)[1], maxsplit=1)[0]
    auth = auth.rsplit("@", 1)[-1]
    host = re.match(r"^(\[[^\]]*\]?)", auth).group(1) if auth.startswith("[") else auth.split(":", 1)[0]
    return host.lower() or None


def test_host_rules_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/fetch_log.parquet").select("fetch_id", "url").collect()
    net = ipaddress.ip_network("192.0.2.0/24")

    def matches(h):
        if h is None:
            return False
        if h.endswith("hub.example"):
            return True
        if re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", h) and all(int(p) <= 255 for p in h.split(".")):
            return ipaddress.ip_address(".".join(str(int(p)) for p in h.split("."))) in net
        return False

    expected = sorted((r.fetch_id, r.url, _host(r.url)) for r in rows if not matches(_host(r.url)))
    got = sorted(tuple(r) for r in crawl.crawl_host_rules(spark, sf001).collect())
    assert got == expected


def test_response_summary_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/fetch_log.parquet").collect()
    expected = {}
    for r in rows:
        h = _host(r.url)
        items = [("status_class", f"{r.status_code // 100}xx")]
        ct = (r.headers or {}).get("content-type")
        if ct is not None:
            items.append(("media_type", ct.split(";")[0].strip().lower()))
        items += [("link_rel", v) for v in re.findall(r'rel="([^"]*)"', (r.headers or {}).get("link") or "")]
        for kind, value in items:
            expected[(h, kind, value)] = expected.get((h, kind, value), 0) + 1
    got = {(r.host, r.kind, r.value): r.n for r in crawl.crawl_response_summary(spark, sf001).collect()}
    assert got == expected


def test_encoding_audit_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/fetch_log.parquet").collect()
    expected = {}
    for r in rows:
        b = r.body
        if not b:
            continue
        b = bytes(b)
        u32 = b.startswith(b"\xff\xfe\x00\x00") or b.startswith(b"\x00\x00\xfe\xff")
        u16 = not u32 and (b.startswith(b"\xff\xfe") or b.startswith(b"\xfe\xff"))
        u8 = b.startswith(b"\xef\xbb\xbf")
        hc = "charset=" in ((r.headers or {}).get("content-type") or "").lower()
        mc = re.search(r"<meta[^>]*charset=", b[:8192].decode("latin-1"), re.I | re.S) is not None
        try:
            b.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        bad = not (u32 or u16 or u8) and not valid
        acc = expected.setdefault(_host(r.url), [0] * 7)
        for i, v in enumerate([True, u8, u16, u32, hc, mc, bad]):
            acc[i] += int(v)
    got = {r.host: list(r)[1:] for r in crawl.crawl_encoding_audit(spark, sf001).collect()}
    assert got == expected


def test_redirects_follow_chains_loops_and_limits(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "http://h/a", 301, {"location": "/b"}), (2, "http://h/b", 302, {"location": "http://h/c"}),
            (3, "http://h/c", 200, {}), (4, "http://h/x", 301, {"location": "/y"}), (5, "http://h/y", 301, {"location": "/x"}),
            (6, "http://h/m", 307, {"location": "/nowhere"}), (7, "http://h/r0", 301, {"location": "/r1"})]
    rows += [(10 + i, f"http://h/r{i}", 301, {"location": f"/r{i + 1}"}) for i in range(1, 40)]
    df = spark.createDataFrame([(i, t, u, s, h) for i, u, s, h in rows],
                               "fetch_id long, fetched_at timestamp, url string, status_code int, headers map<string,string>")
    got = {r.fetch_id: (r.final_url, r.hops, r.final_status, r.error) for r in crawl.resolve_redirects(df).collect()}
    assert got[1] == ("http://h/c", 2, 200, None)
    assert got[4] == ("http://h/x", 2, None, "loop")
    assert got[6] == ("http://h/nowhere", 1, None, None)
    assert got[7] == ("http://h/r30", 30, None, "too_many_redirects")
    assert got[11] == ("http://h/r31", 30, None, "too_many_redirects")
    assert got[45] == ("http://h/r40", 5, None, None)


def test_script_profile(spark, scratch):
    # Made-up block file in the standard format.
    path = f"{scratch}/Blocks.txt"
    with open(path, "w") as f:
        f.write("# comment\n0000..007F; Basic Latin\n0080..00FF; Latin-1 Supplement\n0400..04FF; Cyrillic\n"
                "1F600..1F64F; Emoticons\n")
    blocks = crawl.read_unicode_blocks(spark, path)
    docs = spark.createDataFrame([(1, "abc éЖ"), (2, "\U0001F600x")], "fetch_id long, text string")
    got = {r.fetch_id: (r.n_chars, r.n_blocks, r.blocks) for r in crawl.profile_blocks(docs, "text", "fetch_id", blocks).collect()}
    assert got == {1: (6, 3, ["Basic Latin", "Cyrillic", "Latin-1 Supplement"]), 2: (2, 2, ["Basic Latin", "Emoticons"])}
