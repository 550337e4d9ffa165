"""Host rules as a table, and blocks after failures, against plain loops over made-up fetches."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

import pytest
from tillage.operators import host_rules

HOSTS = ["www.a.test", "xa.test", "a.test", "test", "deep.sub.b.test", "192.0.2.130", "192.0.2.143", "192.0.2.144", "300.0.2.1", "[::1]", "é.test"]


def plain_blocks(fetched: list[tuple]) -> dict[int, tuple[str | None, int | None]]:
    def address(host):
        try:
            return ipaddress.IPv4Address(host)
        except ValueError:
            return None

    rules = []
    for i, at, host, status in fetched:
        if host and status is not None and status >= 500:
            parent = host.partition(".")[2]
            rules.append((at, i, str(ipaddress.ip_network(f"{host}/28", strict=False)) if address(host) else parent if "." in parent else host))
    out = {}
    for i, at, host, _ in fetched:
        fits = lambda rule: host and (address(host) in ipaddress.ip_network(rule) if address(host) and "/" in rule else not address(host) and "/" not in rule and host.endswith(rule))
        held = [r for r in rules if r[0] < at <= r[0] + dt.timedelta(days=7) and fits(r[2])]
        out[i] = max(held)[2:0:-1] if held else (None, None)
    return out


def test_blocks_after_failures(spark):
    rng, start = random.Random(2), dt.datetime(2025, 1, 1)
    fetched = [(i, start + dt.timedelta(minutes=rng.choice([0, 1, 30, 59, 60, 600, 10080, 10081, 20160]) + rng.randrange(3)), rng.choice([*HOSTS, None]), rng.choice([200, 404, 500, 503, None])) for i in range(300)]
    table = spark.createDataFrame(fetched, "fetch_id long, fetched_at timestamp, host string, status_code int")
    found = host_rules.blocked_fetches(table.drop("status_code"), host_rules.failure_rules(table)).collect()
    assert len(found) == len(fetched) and {r.fetch_id: (r.rule, r.blocked_by) for r in found} == plain_blocks(fetched)
