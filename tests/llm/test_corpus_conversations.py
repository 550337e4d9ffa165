"""Least edits of conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillage.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\f\r"


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines: Dijkstra over (turn, roles so far as far as they matter), least edits first."""
    faults, heap, done = faults_of(turns), [(0, "", 0, "", [])], set()
    while heap:
        cost, audit, at, tail, lines = heapq.heappop(heap)
        if at == len(turns) and tail in ("", "a"):
            return cost, audit, lines
        if (at, tail) in done:
            continue
        done.add((at, tail))
        fits = lambda role: role != "" and tail + role[0] in ("s", "u", "su", "ua", "au")
        for role in ("user", "assistant"):
            if fits(role):
                heapq.heappush(heap, (cost + 5, audit + "I", at, role[0], [*lines, f"{role}:"]))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, tail, lines))
            if fault in (None, "truncated"):
                extra = 5 * (fault == "truncated")
                if fits(role):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], [*lines, f"{role}:{text}"]))
                for other in ("user", "assistant"):
                    if fits(other):
                        heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, other[0], [*lines, f"{other}:{text}"]))
    raise AssertionError("no way to repair")


def random_turns(rng: random.Random, count: int) -> list[tuple[str, str]]:
    roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool", ""]])
    texts = ["", " \n", "Yes.", "No!", "cut of"] + [f"Line {i}." for i in range(count)]
    return [(roles[i % 2] if rng.random() < 0.6 else rng.choice(roles), rng.choice(texts)) for i in range(count)]


@pytest.mark.parametrize("piece_turns", [1_000_000, 7])
def test_repairs_are_the_cheapest(spark, piece_turns):
    rng = random.Random(4)
    talks = {i: random_turns(rng, rng.choice([1, 2, 3, 5, 8, 40])) for i in range(150)}
    talks[500] = [("user", "")] * 60 + random_turns(rng, 60)
    rows = [(i, 2 * k, *turn) for i, talk in talks.items() for k, turn in enumerate(talk)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("edit", F.lit("clash"))
    found = {r["id"]: r for r in conversations.summarize_repairs(conversations.repair_conversations(table, piece_turns=piece_turns)).collect()}
    assert len(found) == len(talks)
    for i, talk in talks.items():
        got, faults = found[i], faults_of(talk)
        cost, audit, lines = cheapest(talk)
        assert (got["cost"], got["audit"]) == (cost, audit)
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert got["gaps"] == len(talk) - 1


def test_lanes_agree_with_one_run():
    rng = np.random.default_rng(1)
    codes = np.r_[rng.integers(0, 16, 3000), np.full(500, 6), rng.integers(0, 2, 1000) * 4 + 4].astype(np.uint8)
    last = np.zeros(len(codes), bool)
    last[[10, 2000, len(codes) - 1]] = True
    right = np.array([conversations.ENDING, [0, 3, 1, 2.0], conversations.ENDING])
    one, many = (conversations.costs_after(codes, last, right, lanes) for lanes in (1, 1024))
    assert np.array_equal(one, many) and not np.isnan(one).any()


def test_odd_conversations(spark):
    rows = [(None, None, "user", "Hi."), (None, 3, "assistant", "Yes."), (1, 1, None, None), (2, 5, "user", "A."), (2, 5, "user", "A."), (2, None, "system", "S."), (2, 9, "assistant", "B.")]
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r["id"]: r for r in conversations.summarize_repairs(repaired).collect()}
    assert {i: (r["audit"], r["cost"], r["gaps"]) for i, r in got.items()} == {None: ("KK", 0, 0), 1: ("D", 2, 0), 2: ("KKDK", 2, 3)}
    assert re.fullmatch("[0-9a-f]{64}", got[1]["repaired_sha256"])
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.summarize_repairs(conversations.repair_conversations(empty)).collect() == []
