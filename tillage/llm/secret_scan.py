"""Secrets in texts: passwords and tokens that rules find, and those that resemble them.

Three rules find assignments to telling names (``assign``), access keys (``access``) and long hexadecimal
runs (``hex``).  Every run of key-like characters is a candidate, whether a rule covers it or not.  A
convolutional network reads the characters of each candidate and of the text around it, and says how
likely it is to be of each kind.  Its probabilities are calibrated on findings that training never saw.
The threshold of a kind is the highest one that still keeps the demanded share of its known findings,
so as little else as possible comes with them.  Candidates above it count as secrets as well.

Training takes all labelled findings; by default these are the candidates of the texts themselves, labelled
by the rules.  They are dealt to blocks of bounded size.  In each of a few rounds all blocks train the network
side by side, and it moves to their average.

Defined cases: a NULL text is empty.  Without findings of a kind, in training or in the held-out fifth,
the network adds none of it.  Repeated rows and ids are searched like any others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.components import stored
from tillage.llm.shared import Shared

KINDS = ("assign", "access", "hex")
#: Each rule, and how many characters its last group must have.
RULES = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),  # shorter runs would be dropped one by one
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
DIGIT = re.compile("[0-9]")
LONG = 24  # characters from which a candidate needs no digit

LEFT, VALUE, RIGHT = 32, 48, 16
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \"':=+/_-.,;@"
OTHER, NONE = len(ALPHABET), len(ALPHABET) + 1
CODES = np.full(256, OTHER, np.uint8)
CODES[[*ALPHABET.encode()]] = range(len(ALPHABET))
CODES[0] = NONE

BLOCK_ROWS = 20_000  # findings that a task trains on
LOGIT_STEPS = 100  # logits are counted to a hundredth
LOGIT_LIMIT = 40

SPAN = "struct<kind:string,start:int,end:int>"
SCANNED = f"found array<{SPAN}>, candidates array<struct<start:int,end:int,window:binary,kinds:array<boolean>>>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """What the rules find, by start and kind; positions count code points."""
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, (rule, least) in RULES.items() for m in rule.finditer(text) if m.end(1) - m.start(1) >= least]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def window(text: str, start: int, end: int) -> bytes:
    """A candidate and the text around it, in a fixed width; of a long one, both ends."""
    value = text[start:end] if end - start <= VALUE else text[start : start + VALUE // 2] + text[end - VALUE // 2 : end]
    parts = text[max(0, start - LEFT) : start].rjust(LEFT, "\0"), value.ljust(VALUE, "\0"), text[end : end + RIGHT].ljust(RIGHT, "\0")
    return "".join(parts).encode("latin-1", "replace")


def candidates(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """Every key-like run of characters, and the kinds of rule that cover some of it."""
    out, first = [], 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if end - start < LONG and not DIGIT.search(text, start, end):
            continue
        while first < len(found) and found[first][2] <= start:
            first += 1
        kinds = [False] * len(KINDS)
        for kind, begin, stop in found[first:]:
            if begin >= end:
                break
            kinds[KINDS.index(kind)] |= stop > start
        out.append({"start": start, "end": end, "window": window(text, start, end), "kinds": kinds})
    return out


@dataclass
class Scanner:
    """A character network with one output for each kind, and what makes its outputs probabilities."""

    filters: np.ndarray  # place, character, filter
    offsets: np.ndarray
    weights: np.ndarray  # two maxima of each filter, kind
    bias: np.ndarray
    slopes: np.ndarray
    shifts: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator, width: int = 5, filters: int = 16) -> Scanner:
        kinds = len(KINDS)
        return cls(rng.normal(0, 0.3, (width, NONE + 1, filters)), np.zeros(filters), rng.normal(0, 0.2, (2 * filters, kinds)), np.zeros(kinds), np.ones(kinds), np.zeros(kinds), np.full(kinds, np.inf))

    def features(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest answer of each filter inside the value and outside, and where it is."""
        width = len(self.filters)
        places = chars.shape[1] - width + 1
        answers = self.offsets + sum(self.filters[k][chars[:, k : k + places]] for k in range(width))
        inside = np.arange(places) + width // 2
        inside = (inside >= LEFT) & (inside < LEFT + VALUE)
        at = np.concatenate([np.flatnonzero(part)[answers[:, part].argmax(1)] for part in (inside, ~inside)], 1)
        tops = np.take_along_axis(np.concatenate([answers, answers], 2), at[:, None], 1)[:, 0]
        return np.maximum(tops, 0), at

    def logits(self, chars: np.ndarray) -> np.ndarray:
        return np.concatenate([self.features(chars[i : i + 512])[0] for i in range(0, len(chars), 512)]) @ self.weights + self.bias

    def probabilities(self, chars: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(chars) * self.slopes + self.shifts, -30, 30)))

    def gradients(self, chars: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy by filters, offsets, weights and bias."""
        tops, at = self.features(chars)
        error = (1 / (1 + np.exp(-np.clip(tops @ self.weights + self.bias, -30, 30))) - truth) / len(chars)
        back = (error @ self.weights.T) * (tops > 0)
        filters, rows = np.zeros_like(self.filters), np.arange(len(chars))[:, None]
        count = len(self.offsets)
        for k in range(len(filters)):
            np.add.at(filters[k], (chars[rows, at + k], np.arange(2 * count) % count), back)
        return [filters, back.sum(0).reshape(2, count).sum(0), tops.T @ error, error.sum(0)]


def as_codes(windows: list[bytes] | pd.Series) -> np.ndarray:
    return CODES[np.frombuffer(b"".join(windows), np.uint8)].reshape(-1, LEFT + VALUE + RIGHT)


def learn(scanner: Scanner, chars: np.ndarray, truth: np.ndarray, least_steps: int, batch: int = 128, seed: int = 0) -> None:
    """Improves ``scanner`` in ``least_steps`` mini-batches, or as many more as it takes to see every window.

    Half of a mini-batch is secrets, as long as there are any."""
    rng, secret = np.random.default_rng(seed), truth.any(1)
    halves = [np.flatnonzero(part) for part in (secret, ~secret) if part.any()]
    share = batch // len(halves)
    steps = max(least_steps, *(ceil(len(half) / share) for half in halves))
    picked = np.hstack([np.resize(rng.permutation(half), (steps, share)) for half in halves])
    values = [scanner.filters, scanner.offsets, scanner.weights, scanner.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step, rows in enumerate(picked, 1):
        for value, gradient, mean, square in zip(values, scanner.gradients(chars[rows], truth[rows]), means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def calibrate(scanner: Scanner, kind: int, logits: np.ndarray, positive: np.ndarray, counts: np.ndarray, recall: float) -> None:
    """Sets slope, shift and threshold of a kind by held-out findings: how many have each logit, and are of the kind or not."""
    slope, shift = scanner.slopes[kind], scanner.shifts[kind] = _calibrated(logits, positive, counts)
    order = np.argsort(logits[positive])
    below = counts[positive][order].cumsum()
    lowest = logits[positive][order][np.searchsorted(below, int((1 - recall) * below[-1]), side="right")]
    scanner.thresholds[kind] = 1 / (1 + np.exp(-np.clip(lowest * slope + shift, -30, 30)))


def train_scanner(windows: list[bytes], kinds: np.ndarray, steps: int = 600, batch: int = 128, recall: float = 0.99, seed: int = 0) -> Scanner:
    """A scanner for labelled windows in memory.  Every fifth one only calibrates and sets the thresholds."""
    scanner, chars, truth = Scanner.fresh(np.random.default_rng(seed)), as_codes(windows), np.asarray(kinds, float).reshape(-1, len(KINDS))
    held = np.arange(len(chars)) % 5 == 4
    if not held.any():
        return scanner
    learn(scanner, chars[~held], truth[~held], steps, batch, seed)
    logits, known = scanner.logits(chars[held]), truth[held] > 0
    for k in range(len(KINDS)):
        if truth[~held, k].any() and known[:, k].any():
            calibrate(scanner, k, logits[:, k], known[:, k], np.ones(len(logits)), recall)
    return scanner


def _calibrated(logits: np.ndarray, positive: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make logits fit how often they are right, drawn a little towards one half."""
    count = counts[positive].sum()
    goal = np.where(positive, (count + 1) / (count + 2), 1 / (counts.sum() - count + 2))
    inputs, found = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (counts * (chance - goal)) + 1e-3 * (found - [1, 0])
        found -= np.linalg.solve((inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope).clip(-1, 1)
    return max(float(found[0]), 1e-3), float(found[1])


def scan_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``found`` by the rules, and all ``candidates``, for every row; texts stay behind."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        runs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("window", pa.binary()), ("kinds", pa.list_(pa.bool_()))]))
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = rule_spans(text)
                rows.append(([dict(zip(("kind", "start", "end"), span, strict=True)) for span in found], candidates(text, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], kinds), pa.array([r[1] for r in rows], runs)], ["id", "found", "candidates"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, {SCANNED}")


def fit_scanner(findings: DataFrame, recall: float = 0.99, rounds: int = 4, round_steps: int = 150) -> Scanner:
    """A scanner for the labelled findings ``window`` and ``kinds``; each distinct one counts once.

    A fifth of them, chosen by hash, only calibrates and sets the thresholds."""
    spark, scanner = findings.sparkSession, Scanner.fresh(np.random.default_rng(0))
    held = F.pmod(F.xxhash64("window", F.lit(7)), F.lit(5)) == 4
    distinct = stored(findings.select("window", "kinds").distinct().withColumn("held", held), "secret-findings")
    own = distinct.where("not held")
    count, *taught = own.agg(F.count(F.lit(1)), *[F.max(F.get("kinds", F.lit(k))) for k in range(len(KINDS))]).first()
    if not any(taught):
        return scanner
    blocks = own.withColumn("block", F.pmod(F.xxhash64("window", F.lit(8)), F.lit(ceil(count / BLOCK_ROWS))))
    truth_of = lambda kinds: np.stack(kinds.to_numpy()).astype(float)

    for number in range(rounds):
        before = Shared(spark, scanner)

        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.assign(truth=rows["kinds"].map(tuple)).sort_values(["window", "truth"])
            network = deepcopy(before.value)  # a task may have several blocks
            learn(network, as_codes(rows["window"]), truth_of(rows["kinds"]), round_steps, seed=number)
            values = np.concatenate([v.ravel() for v in (network.filters, network.offsets, network.weights, network.bias)])
            return pd.DataFrame({"place": range(len(values)), "value": values * len(rows), "n": len(rows)})

        trained = blocks.groupBy("block").applyInPandas(train, "place int, value double, n long")
        means = trained.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("place")
        flat, start = means["value"].to_numpy().round(9), 0  # the order of a sum must not show
        for array in (scanner.filters, scanner.offsets, scanner.weights, scanner.bias):
            array[...] = flat[start : start + array.size].reshape(array.shape)
            start += array.size

    shared = Shared(spark, scanner)

    def count_logits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(rows):
                steps = np.floor(shared.value.logits(as_codes(rows["window"])).clip(-LOGIT_LIMIT, LOGIT_LIMIT) * LOGIT_STEPS)
                cells = pd.DataFrame({"kind": np.tile(range(len(KINDS)), len(rows)), "step": steps.ravel(), "positive": truth_of(rows["kinds"]).ravel() > 0})
                yield cells.groupby(["kind", "step", "positive"]).size().reset_index(name="n")

    counted = distinct.where("held").select("window", "kinds").mapInPandas(count_logits, "kind int, step double, positive boolean, n long")
    cells = counted.groupBy("kind", "step", "positive").agg(F.sum("n").alias("n")).toPandas().sort_values(["kind", "step", "positive"])
    for k in range(len(KINDS)):
        of_kind = cells[cells["kind"] == k]
        if taught[k] and of_kind["positive"].any():
            calibrate(scanner, k, of_kind["step"].to_numpy() / LOGIT_STEPS, of_kind["positive"].to_numpy(bool), of_kind["n"].to_numpy(float), recall)
    return scanner


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scanner: Scanner | None = None) -> DataFrame:
    """Columns ``id_col``, ``found`` (by the rules) and ``spans`` (all secrets), by start and kind, for every row of ``docs``.

    Without a ``scanner``, one is fitted on the candidates in ``docs``."""
    scanned = stored(scan_texts(docs, id_col, text_col), "secret-candidates")
    if scanner is None:
        scanner = fit_scanner(scanned.select(F.explode("candidates").alias("c")).select("c.window", "c.kinds"))
    shared = Shared(docs.sparkSession, scanner)

    @F.pandas_udf(f"array<{SPAN}>")
    def resembling(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = shared.value
        for lists in columns:
            new = [(row, c) for row, own in enumerate(lists) for c in own if not any(c["kinds"])]
            spans: list[list[dict]] = [[] for _ in lists]
            if new:
                chances = network.probabilities(as_codes([c["window"] for _, c in new])) - network.thresholds
                for (row, c), kind, above in zip(new, chances.argmax(1), chances.max(1) >= 0, strict=True):
                    if above:
                        spans[row].append({"kind": KINDS[kind], "start": c["start"], "end": c["end"]})
            yield pd.Series(spans, dtype=object)

    rank = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("found", resembling("candidates")), rank))
    spans = F.transform(every, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.select(F.col("id").alias(id_col), "found", spans.alias("spans"))
