"""Near-duplicates by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint is a majority vote over the hashes of all word shingles of a text.  Fingerprints within
``max_distance`` bits are linked, and linked documents form groups.

Anchors are the words of a code that covers all 64-bit words: nine blocks of seven bits under a
Hamming code, each within one bit of a code word, and one free bit, ten bits in all.  If two
fingerprints differ in two bits, some word lies one bit from either, and its anchor lies within the
covering radius of that word.  So each fingerprint goes to the anchors of all words within half the
distance of it, about 25 of 2**36, and any two linked fingerprints meet at one anchor at least.

Fingerprints are compared within an anchor; only links that join parts not yet joined there leave it.
Anchors with more than ``crowded`` fingerprints are not compared pair by pair: their members are
grouped again by every word one bit away, where at most 65 fingerprints can meet.

Defined cases: texts without words have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.components import component_roots, stored

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bits set in more than half of the shingles' XXH64 hashes."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n).view(np.uint8).reshape(n, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, 4096):
        votes += np.unpackbits(hashes[start : start + 4096], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(out_col, compute(F.col(text_col)))


def _block_anchors() -> tuple[np.ndarray, np.ndarray]:
    """For each 7-bit word: its code word of the Hamming code, and the other code words (at most three,
    filled with -1) that words one bit away have."""
    syndrome = lambda w: int(np.bitwise_xor.reduce([i + 1 for i in range(7) if w >> i & 1] or [0]))
    home = np.array([w ^ (1 << (s - 1)) if (s := syndrome(w)) else w for w in range(128)], np.uint64)
    others = np.full((128, 3), -1, np.int64)
    for w in range(128):
        near = sorted({int(home[w ^ (1 << i)]) for i in range(7)} - {int(home[w])})
        others[w, : len(near)] = near
    return home, others


HOME, OTHERS = _block_anchors()


def anchors_of(prints: np.ndarray, max_distance: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` (unsigned) and the anchors that each of them goes to."""
    blocks = [(prints >> np.uint64(7 * b)) & np.uint64(127) for b in range(9)]
    own = np.zeros(len(prints), np.uint64)
    for b, block in enumerate(blocks):
        own |= HOME[block] << np.uint64(7 * b)
    rows, anchors = [np.arange(len(prints))], [own]
    for b, block in enumerate(blocks if max_distance else []):
        for other in OTHERS[block].T:
            there = np.flatnonzero(other >= 0)
            rows.append(there)
            anchors.append(own[there] ^ ((HOME[block[there]] ^ other[there].astype(np.uint64)) << np.uint64(7 * b)))
    return np.concatenate(rows), np.concatenate(anchors)


def joining_links(anchors: np.ndarray, prints: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Pairs within ``max_distance`` at equal anchors (sorted), without those that links found before already join."""
    parent, links = np.arange(len(prints)), []
    left, step = np.arange(len(prints)), 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        left = left[anchors[left] == anchors[left + step]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_distance]
        near = near[parent[near] != parent[near + step]]
        if len(near):
            links.append(np.stack([prints[near], prints[near + step]]))
            one, two = parent[near], parent[near + step]
            parent[np.maximum(one, two)] = np.minimum(one, two)
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
    return links


def link_fingerprints(prints: DataFrame, max_distance: int = 2, crowded: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect what is connected within ``max_distance`` (0 to 2) bits among
    the distinct fingerprints in the one column of ``prints``."""
    if not 0 <= max_distance <= 2:
        raise ValueError("this code finds distances of 0 to 2 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            rows, anchors = anchors_of(own, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(own[rows].view(np.int64))], ["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(kind: bool, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), kind)), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["crowded", "a", "b"])

        def regroup(members: np.ndarray) -> pa.RecordBatch:
            flips = np.r_[np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64)]
            return table(True, (members[:, None] ^ flips).ravel(), np.repeat(members, 65))

        def settle(anchors: np.ndarray, members: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1, len(anchors)]
            sizes = np.diff(cuts)
            small = np.repeat(sizes <= 32, sizes)
            links = joining_links(anchors[small], members[small], max_distance)
            for i in np.flatnonzero(sizes > 32):
                own = slice(cuts[i], cuts[i + 1])
                if sizes[i] > crowded:
                    yield regroup(members[own])
                else:
                    links += joining_links(anchors[own], members[own], max_distance)
            if links:
                yield table(False, *np.concatenate(links, axis=1))

        held: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        full = None  # a crowded anchor whose members are being passed on
        for batch in batches:
            anchors, members = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if full is not None and len(anchors):
                more = anchors == full
                if more.any():
                    yield regroup(members[more])
                    anchors, members = anchors[~more], members[~more]
            anchors, members = np.concatenate([held[0], anchors]), np.concatenate([held[1], members])
            if not len(anchors):
                continue
            open_from = np.searchsorted(anchors, anchors[-1])
            yield from settle(anchors[:open_from], members[:open_from])
            held = (anchors[open_from:], members[open_from:])
            if len(held[0]) > crowded:
                full = held[0][0]
                yield regroup(held[1])
                held = (held[0][:0], held[1][:0])
        yield from settle(*held)

    replicas = prints.mapInArrow(spread, "anchor long, print long").repartition("anchor").sortWithinPartitions("anchor")
    found = stored(replicas.mapInArrow(compare, "crowded boolean, a long, b long"), "anchor-links")
    # At most 65 fingerprints are within one bit of a word, so these sets are small.
    near = found.where("crowded").groupBy("a").agg(F.collect_set("b").alias("members")).where(F.size("members") > 1)
    if max_distance < 2:  # members can be two bits apart, but are within one bit of the word itself
        near = near.where(F.array_contains("members", F.col("a")) & F.lit(max_distance == 1))
    hub = F.col("a") if max_distance < 2 else F.array_min("members")
    regrouped = near.select(hub.alias("a"), F.explode("members").alias("b")).where("a <> b")
    return found.where("not crowded").select("a", "b").unionByName(regrouped)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    that links reach."""
    prints = stored(add_fingerprints(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")), shingle_words, "__text").select("__id", "fingerprint"), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("__id").alias("first_id"))
    roots = component_roots(link_fingerprints(firsts.select("fingerprint"), max_distance))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("node"), F.coalesce("root", "fingerprint").alias("root"), "first_id")
    smallest = rooted.groupBy(F.col("root").alias("r")).agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, F.col("root") == F.col("r")).select("node", "component_id")
    return prints.join(groups, F.col("fingerprint") == F.col("node")).select(
        F.col("__id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    dropped = groups.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("__dropped"))
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col("__dropped")), "left_anti")
