"""Removal of repeated passages against a search for every string, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillage.llm import repeats


def brute(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    seen: dict[bytes, int] = {}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(raw):
        for p in range(len(raw[i]) - length + 1):
            seen.setdefault(raw[i][p : p + length], i)
    out = {}
    for i, data in raw.items():
        gone = {q for p in range(len(data) - length + 1) if seen[data[p : p + length]] < i for q in range(p, p + length)}
        out[i] = bytes(b for q, b in enumerate(data) if q not in gone)
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choices(["the", "of", "é", "日本", "tion", "and", "a", "ing"], k=n))
    passages = [words(40) for _ in range(5)] + ["x" * 80, "ab" * 60]
    out: list[str | None] = [None, "", "short", "x" * 300, "x" * 49, "x" * 50, "ab" * 100]
    for _ in range(80):
        out.append(f"{words(rng.randint(0, 60))} {rng.choice(passages)[rng.randint(0, 20):]} {words(rng.randint(0, 9))}{rng.choice(passages)}")
    out += [out[9]] * 20 + [out[11][:-3] + "?", words(3000)]
    return dict(enumerate(rng.sample(out, len(out))))


@pytest.mark.parametrize("sizes", [(2_000_000, 8_000_000, 2_000_000), (1500, 2000, 500)])
def test_spans_match_brute_force(spark, texts, sizes):
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").repartition(3)
    want = brute(texts, 50)
    found = {r["id"]: r["spans"] for r in repeats.repeated_spans(docs, 50, *sizes).collect()}
    for i, t in texts.items():
        data = (t or "").encode()
        gone = {q for s in found.get(i, []) for q in range(s["start"], s["end"])}
        assert bytes(b for q, b in enumerate(data) if q not in gone) == want[i]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_kept_bytes_and_odd_rows(spark, texts, broadcast_rows):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("kept", F.lit("clash"))
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs, broadcast_rows=broadcast_rows).collect()}
    assert got == brute(texts, 50)
    rows = spark.createDataFrame([(3, "y" * 60), (3, "y" * 60), (None, "y" * 70), (None, None)], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 99, bytes(r["kept"])) for r in repeats.remove_repeats(rows).collect())
    assert kept == [(3, b"y" * 60), (3, b"y" * 60), (99, b""), (99, b"")]
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def test_blind_trie_sorts():
    rng = random.Random(1)
    tails = [bytes(rng.choices(b"ab\x00\xff", k=6)) for _ in range(500)]
    groups = repeats.blind_trie_groups(tails)
    assert [tails[g[0]] for g in groups] == sorted(set(tails))
    assert all({tails[i] for i in g} == {tails[g[0]]} for g in groups) and sum(map(len, groups)) == 500


def test_small_tables_are_sent_without_overhead():
    codec = repeats.pa.Codec("zstd")
    for count in (0, 3):
        table = {name: np.arange(count) + 7 for name in repeats.SENT}
        packed = repeats._pack(table, repeats.SENT, codec)
        found = repeats._unpack(packed, repeats.SENT)
        assert len(packed) < 100 and all(np.array_equal(found[name], values) for name, values in table.items())
