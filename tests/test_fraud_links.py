"""Groups of linked transactions against a plain union-find over the same rows."""

from __future__ import annotations

import math

import pytest

from tillage.plans import fraud_links, identity
from tillage.tables import read_table

TXN = "transactionid long, isfraud int, card1 double, card2 double, addr1 double"
IDENTITY = "file_name string, line_no long, transactionid long, deviceinfo string, id_30 string, id_31 string, id_33 string"


def expected_groups(txns: list, identities: list) -> set[tuple]:
    devices, fraud, parent, seen = {}, {}, {}, {}
    for row in sorted(identities, key=lambda r: (r["file_name"], r["line_no"])):
        devices[row["transactionid"]] = tuple(row[c] for c in ("deviceinfo", "id_30", "id_31", "id_33"))

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for row in txns:
        own = row["transactionid"]
        fraud[own] = row["isfraud"]
        parent.setdefault(own, own)
        for key in (("c", row["card1"], row["card2"]), ("a", row["card1"], row["addr1"]), ("d", *devices.get(own, (None,)))):
            if any(v is None or isinstance(v, float) and math.isnan(v) for v in key[1:]):
                continue
            a, b = sorted((root(own), root(seen.setdefault(key, own))))
            parent[b] = a
    members = {}
    for node in parent:
        members.setdefault(root(node), []).append(node)
    return {(n, r, len(m), sum(fraud[x] == 1 for x in m)) for r, m in members.items() for n in m}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_of_the_tables(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    found = fraud_links.fraud_linked_groups(spark, base, f"{scratch}/graph").collect()
    txns = read_table(spark, base, "card_txn").select("transactionid", "isfraud", "card1", "card2", "addr1").collect()
    identities = identity.identity_warehouse_load(spark, base)[0].select(*(c.split()[0] for c in IDENTITY.split(", "))).collect()
    assert len(found) == len({r["transactionid"] for r in found})
    assert {tuple(r) for r in found} == expected_groups(txns, identities)
    links = spark.read.parquet(f"{scratch}/graph/links")
    assert links.join(spark.read.parquet(f"{scratch}/graph/identifiers"), ["kind", "first_id"]).count() == links.count()


def test_chains_missing_values_and_late_records(spark, scratch):
    nan = float("nan")
    txns = [(1, 0, 5.0, 1.0, None), (2, 1, 5.0, 1.0, 7.0), (3, 1, 5.0, None, 7.0), (3, 1, 5.0, None, 7.0), (4, 0, 6.0, nan, nan),
            (5, 0, 6.0, nan, nan), (6, 1, 9.0, -0.0, None), (7, 0, 9.0, 0.0, None), (8, 0, 10.0, 3.0, 1.0), (9, 0, 11.0, 3.0, 1.0)]
    pc, case = ("Windows", "10", "edge", "1x1"), ("windows", "10", "edge", "1x1")
    identities = [("a", 1, 4, *pc), ("a", 2, 3, *pc), ("a", 3, 8, *case), ("a", 4, 9, *pc), ("b", 1, 9, "Mac", None, "edge", "1x1")]
    found = fraud_links.linked_groups(spark.createDataFrame(txns, TXN), spark.createDataFrame(identities, IDENTITY), f"{scratch}/graph")
    assert {tuple(r) for r in found.collect()} == {
        (1, 1, 4, 2), (2, 1, 4, 2), (3, 1, 4, 2), (4, 1, 4, 2), (5, 5, 1, 0), (6, 6, 2, 1), (7, 6, 2, 1), (8, 8, 1, 0), (9, 9, 1, 0)}


def test_no_transactions(spark, scratch):
    found = fraud_links.linked_groups(spark.createDataFrame([], TXN), spark.createDataFrame([], IDENTITY), f"{scratch}/graph")
    assert found.collect() == []
