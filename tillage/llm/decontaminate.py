"""Benchmark decontamination with an FM-index for each shard of training documents.

Test items are cut into phrases of ``phrase_words`` consecutive words; an item with fewer words is
one phrase.  Executors index the documents in shards of about ``shard_chars`` characters: a suffix
array gives the Burrows-Wheeler transform, wavelet-tree levels answer its rank queries, and backward
search finds all phrases together.  Occurrences are located from sampled suffix positions, and the
spans that they cover are merged per document.

Only runs of words that the test items use, as long as the shortest phrase, are indexed: any other
word ends every match.  The phrases are broadcast in parts of about ``part_bytes``, and each shard is
searched for one part after another, so the test set may have any size.

Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased.

Defined cases: NULL has no words, in documents and items.  Items without words match nothing.  Rows
that repeat an item id count as one item; a NULL item id is reported as the empty string.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.language_id import slices_by_length
from tillage.llm.shared import Shared

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_IN_TEXT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
OUTSIDE, FIRST_WORD = 1, 2  # symbols of the indexed text; 0 ends it
HITS = "n_words long, n_hit long, items array<string>, removal_spans array<struct<start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if text else []


class Phrases:
    """The distinct words of the test items as symbols, and the phrases by length."""

    def __init__(self, items: list[tuple[str, str | None]], phrase_words: int):
        self.symbols: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        found: dict[int, tuple[list, list]] = {}
        for name, text in items:
            ids = [self.symbols.setdefault(w, len(self.symbols) + FIRST_WORD) for w in words_of(text)]
            size = min(phrase_words, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                rows, owners = found.setdefault(size, ([], []))
                rows.append(ids[i : i + size])
                owners.append(number[name])
        self.by_length = {n: (np.array(rows, np.int64), np.array(owners)) for n, (rows, owners) in sorted(found.items())}


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes by prefix doubling; ``text`` ends with its only 0."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.r_[False, np.diff(key[order]) != 0])
        if rank[order[-1]] == len(text) - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over a text of small integers that ends with its only 0."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        order = suffix_array(text)
        self.last = text[order - 1]
        self.smaller = np.r_[0, np.bincount(text).cumsum()]
        self.sampled = order % sample_every == 0
        self.samples_before = np.r_[0, self.sampled.cumsum()].astype(np.int32)
        self.position = order[self.sampled]
        self.levels = []
        column = self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.r_[0, ones.cumsum()].astype(np.int32), len(ones) - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transform."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            starts = np.where(one, zeros + ones[starts], starts - ones[starts])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows from, to (exclusive) of the suffixes that begin with each phrase (row)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        live = np.arange(len(phrases))
        for column in reversed(phrases.T):
            symbols = column[live]
            known = symbols < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            low[live] = self.smaller[symbols] + self.rank(symbols, low[live])
            high[live] = self.smaller[symbols] + self.rank(symbols, high[live])
            live = live[high[live] > low[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the rows: steps back to the next sampled suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        live = np.flatnonzero(~self.sampled[rows])
        while len(live):
            symbols = self.last[rows[live]]
            rows[live] = self.smaller[symbols] + self.rank(symbols, rows[live])
            steps[live] += 1
            live = live[~self.sampled[rows[live]]]
        return self.position[self.samples_before[rows]] + steps


def occurrences(words: list[list[bytes]], first: np.ndarray, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places (among all words of the shard) and items of the phrases that occur.

    ``first``: where the words of each document begin."""
    if not phrases.by_length or not first[-1]:
        return
    get = phrases.symbols.get
    symbols = np.fromiter((get(w, OUTSIDE) for own in words for w in own), np.int32, first[-1])
    known = symbols != OUTSIDE
    begins = known & ~np.r_[False, known[:-1]]
    starts = first[:-1][np.diff(first) > 0]
    begins[starts] |= known[starts]
    run = begins.cumsum()
    long = np.bincount(run[known], minlength=run[-1] + 1) >= min(phrases.by_length)
    places = np.flatnonzero(known & long[run])
    if not len(places):
        return
    gap = np.cumsum(begins[places])  # one separator before each run
    source = np.full(len(places) + gap[-1] + 1, -1)
    source[np.arange(len(places)) + gap] = places
    text = np.where(source >= 0, symbols[source], OUTSIDE).astype(np.int64)
    text[-1] = 0
    index = FMIndex(text)
    for size, (rows, owners) in phrases.by_length.items():
        low, high = index.search(rows)
        occurring = np.flatnonzero(high > low)
        times = (high - low)[occurring]
        offset = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
        yield size, source[index.locate(np.repeat(low[occurring], times) + offset)], np.repeat(owners[occurring], times)


def match_shard(texts: list[str | None], parts: Iterable[Phrases]) -> pd.DataFrame:
    """Counts, matching items and removal spans of each document of one shard."""
    words = [words_of(text) for text in texts]
    counts = np.array([len(x) for x in words], np.int64)
    first = np.r_[0, counts.cumsum()]
    edges, items = np.zeros(first[-1] + 1, np.int64), [set() for _ in texts]
    for phrases in parts:
        for size, at, owners in occurrences(words, first, phrases):
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
            doc = np.searchsorted(first, at, side="right") - 1
            for i, item in np.unique(np.stack([doc, owners], axis=1), axis=0):
                items[i].add(phrases.names[item])
    covered = edges[:-1].cumsum() > 0
    hits = np.bincount(np.repeat(np.arange(len(texts)), counts)[covered], minlength=len(texts))
    removed: list[list[dict[str, int]]] = [[] for _ in texts]
    for doc in np.flatnonzero(hits):
        spans = [m.span() for m in WORD_IN_TEXT.finditer(texts[doc])]
        change = np.flatnonzero(np.diff(np.r_[False, covered[first[doc] : first[doc + 1]], False].astype(np.int8)))
        removed[doc] = [{"start": spans[a][0], "end": spans[b - 1][1]} for a, b in zip(change[::2], change[1::2], strict=True)]
    return pd.DataFrame({"n_words": counts, "n_hit": hits, "items": pd.Series([sorted(i) for i in items], dtype=object), "removal_spans": pd.Series(removed, dtype=object)})


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", phrase_words: int = 13, contaminated_one_in: int = 20,
                       part_bytes: int = 1 << 24, shard_chars: int = 2_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside an occurring phrase), ``items`` (ids whose
    phrases occur), ``removal_spans`` (merged character spans) and ``contaminated`` (at least
    one in ``contaminated_one_in`` words is hit).  Columns of these names are replaced."""
    name = F.coalesce(F.col(item_col).cast("string"), F.lit(""))
    items = benchmark.select(name.alias("name"), F.col(item_text_col).alias("text"))
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-held // part_bytes))
    part = F.pmod(F.xxhash64("name"), F.lit(count))
    parts = [Shared(docs.sparkSession, Phrases([tuple(r) for r in items.where(part == k).collect()], phrase_words)) for k in range(count)]

    @F.pandas_udf(HITS)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [match_shard(list(texts.iloc[s]), (p.value for p in parts)) for s in slices_by_length(texts, shard_chars)]
            yield pd.concat(found, ignore_index=True) if found else match_shard([], [])

    matched = docs.withColumn("__match", match(F.col(text_col)))
    hit = F.col("__match.n_hit")
    return matched.withColumns({
        "n_words": F.col("__match.n_words"), "n_hit": hit, "items": F.col("__match.items"),
        "removal_spans": F.col("__match.removal_spans"),
        "contaminated": (hit > 0) & (hit * contaminated_one_in >= F.col("__match.n_words"))}).drop("__match")
