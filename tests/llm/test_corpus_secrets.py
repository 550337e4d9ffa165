"""Secret scans against a plain reading of the rules.  All keys and passwords here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillage.llm import jobs, secret_scan

HEX = "0123456789abcdef"
KEY = "AKIA" + "Q7" * 8


def plain_rules(text: str) -> list[tuple[str, int, int]]:
    out = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            out.append((m.start(), 0, m.end()))
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(out)]


def random_key(rng: random.Random, letters: str = HEX, size: int = 40) -> str:
    return "".join(rng.choice(letters) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["the", "façade", "deadbeef", "4111111111111111", "+1 (555) 010-2030", "2024-01-02T03:04"]) for _ in range(n))
    out = [None, "", "é" * 3 + f" token = '{random_key(rng)}'", f"ToKeN:{KEY}", f"secret=token:'{random_key(rng)}'", "password = abc", "toKen=abcdefgh",
           f"x{KEY}y{KEY[:19]} AKIA{KEY}", "word " * 60_000 + f"api_key: {random_key(rng)}"]
    out += [f"{words(6)} {rng.choice(['token = ', 'apikey: ', 'the sum '])}{random_key(rng)} {words(9)}" for _ in range(150)]
    return out + [words(20) for _ in range(150)]


def test_rules_match_a_plain_reading(spark, texts):
    table = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id long, text string").withColumn("found", F.lit("clash")).repartition(4)
    found = secret_scan.find_secrets(table).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        rules = plain_rules(texts[r["doc_id"]] or "")
        assert [tuple(s) for s in r["found"]] == rules
        assert {*rules} <= {tuple(s) for s in r["spans"]} and [s["start"] for s in r["spans"]] == sorted(s["start"] for s in r["spans"])


def test_network_finds_what_no_rule_covers():
    rng = random.Random(6)
    known = [f"login {rng.choice(['token = ', 'secret: '])}{random_key(rng, HEX.upper(), rng.randint(20, 40))} was used" for _ in range(400)]
    plain = [f"card {rng.randrange(10**15, 10**16)} or order-{rng.randrange(10**6)}-{rng.choice(['north', 'south'])} today" for _ in range(400)]
    pairs = [(text, c) for text in known + plain for c in secret_scan.candidates(text, secret_scan.rule_spans(text))]
    rng.shuffle(pairs)
    scanner = secret_scan.train_scanner([c["window"] for _, c in pairs], np.array([c["kinds"] for _, c in pairs]))
    chance = lambda text: scanner.probabilities(secret_scan.as_codes([c["window"] for c in secret_scan.candidates(text, [])]))[:, 0]
    held = [f"login token = {random_key(rng, HEX.upper(), 32)} was used" for _ in range(200)]
    assert np.mean([chance(t).max() >= scanner.thresholds[0] for t in held]) > 0.95
    assert np.mean([chance(t).max() >= scanner.thresholds[0] for t in plain]) < 0.02
    # No rule knows this name, but the key looks like the others.
    assert np.mean([chance(f"login phrase = {random_key(rng, HEX.upper(), 32)} was used")[0] for _ in range(50)]) > 0.5
    assert np.isinf(scanner.thresholds[1:]).all()


def test_scanner_learns_from_every_finding(spark, monkeypatch):
    """The few access keys come after more than 3,000 assignments in the order of their hashes."""
    monkeypatch.setattr(secret_scan, "BLOCK_ROWS", 3000)
    rng = random.Random(8)
    common = [f"login token = {random_key(rng, HEX.upper(), 24)} was used" for _ in range(4000)]
    plain = [f"card {rng.randrange(10**15, 10**16)} was used" for _ in range(4000)]
    access = [f"cloud AKIA{random_key(rng, 'QWERTY1234', 16)} was used" for _ in range(400)]
    rows = [(c["window"], c["kinds"]) for text in common + plain + access for c in secret_scan.candidates(text, secret_scan.rule_spans(text))]
    table = spark.createDataFrame(rows, "window binary, kinds array<boolean>").withColumn("chance", F.xxhash64("window", F.lit(7)))
    last = sorted(r["chance"] for r in table.where("kinds[1]").collect())[-40]
    scanner = secret_scan.fit_scanner(table.where((F.col("kinds")[1] & (F.col("chance") >= last)) | (~F.col("kinds")[1] & (F.col("chance") < last))))
    assert np.isfinite(scanner.thresholds[:2]).all() and np.isinf(scanner.thresholds[2])
    found = lambda texts: np.mean(scanner.probabilities(secret_scan.as_codes([c["window"] for t in texts for c in secret_scan.candidates(t, [])]))[:, 0] >= scanner.thresholds[0])
    assert found(common) > 0.95 and found(plain) < 0.02


def test_gradients_match_small_steps():
    rng = np.random.default_rng(0)
    scanner, chars, truth = secret_scan.Scanner.fresh(rng), rng.integers(0, 60, (6, 96)), rng.integers(0, 2, (6, 3)).astype(float)

    def loss() -> float:
        chance = 1 / (1 + np.exp(-scanner.logits(chars)))
        return -(truth * np.log(chance) + (1 - truth) * np.log(1 - chance)).sum() / len(chars)

    for values, found in zip((scanner.filters, scanner.offsets, scanner.weights, scanner.bias), scanner.gradients(chars, truth), strict=True):
        place = np.unravel_index(np.abs(found).argmax(), found.shape)
        before, step = loss(), 1e-6
        values[place] += step
        assert abs((loss() - before) / step - found[place]) < 1e-4
        values[place] -= step


def test_job_without_and_with_documents(spark, sf001, odd, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert jobs.document_secrets(spark, scratch).collect() == []
    for folder in (sf001, odd):
        texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = sorted(jobs.document_secrets(spark, folder).collect(), key=str)
        expected = []
        for doc, text in texts:
            rules = plain_rules(text or "")
            counts = [sum(r[0] == kind for r in rules) for kind in secret_scan.KINDS]
            expected.append((doc, *counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in rules).encode()).hexdigest()))
        assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
