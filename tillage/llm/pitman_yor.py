"""Language-model scores of texts under a hierarchical Pitman-Yor model learned from a corpus.

Words are drawn in restaurants.  Every word of the corpus (and the end of a text) has a restaurant for
the word that follows it, and every word is a dish.  All restaurants share one parent, whose own base
gives the known words and one unknown word the same chance.

Seatings are sampled: all customers of a dish leave and are seated again one after another, at an
old table or a new one, and new tables send a customer to the parent.  Dishes of a restaurant are seated
apart from each other, with its number of tables and the parent as they were after the round before, so
that the pairs of a frequent word are spread over all tasks.  A pair that occurs once has one table in
any seating.  The tables used for scoring are averages over ``samples`` seatings.

Word and pair counts are tables that grow with the corpus.  For scoring, those of up to ``broadcast_words``
frequent words and pairs, half of each, are broadcast; all others are looked up by joins.

Words are runs of characters other than ASCII white space, with A-Z lower-cased; each text ends with
one end token and begins after one.  Words and pairs are told apart by 64-bit hashes.

Defined cases: NULL is the empty text, which has the end token only.  Without training texts every word
is the unknown one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.operators.components import stored
from tillage.llm.language_id import slices_by_length
from tillage.llm.shared import Shared

END = b""  # no word is empty
STRENGTH = 1.0


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    bits = before.view(np.uint64)
    return (bits << np.uint64(1) | bits >> np.uint64(63)).view(np.int64) ^ word


def pair_hash() -> Column:
    """``pair_hashes`` of the columns ``context`` and ``word``."""
    return F.shiftleft("context", 1).bitwiseOR(F.shiftrightunsigned("context", 63)).bitwiseXOR(F.col("word"))


@dataclass
class Model:
    words: DataFrame  # word, n, room (weight of new tables in its restaurant), chance (by the parent)
    pairs: DataFrame  # context, word, n, tables
    discount: float
    unknown: float  # the parent's chance of the unknown word
    train_tokens: int
    train_words: int
    broadcast_words: int
    least: int  # count of the words that joins broadcast

    def log_base(self, counts: Column) -> Column:
        return F.log10((counts + 0.5) / (self.train_tokens + 0.5 * (self.train_words + 1)))


@dataclass
class Entries:
    """What frequent words and pairs add to a text: sorted hashes, and values that end with a row of zeros."""

    hashes: np.ndarray
    base: np.ndarray  # above 0 for words, 0 for pairs
    more: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash; the last one for those that are not here."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes))


def gathered(rows: DataFrame) -> Entries:
    """The entries of a table ``hash, base, more``.  They arrive as Arrow columns: as Python rows they would take far more memory."""
    found = rows.toArrow()
    hashes, base, more = (found[c].to_numpy() for c in ("hash", "base", "more"))
    order = np.argsort(hashes)
    return Entries(hashes[order], np.append(base[order], 0.0), np.append(more[order], 0.0))


def discount_of(counts: DataFrame, column: str) -> float:
    """The discount by how many counts are one and two."""
    n = F.floor(column)
    once, twice = counts.agg(F.count_if(n == 1), F.count_if(n == 2)).first()
    return float(np.clip(once / (once + 2 * twice), 0.05, 0.95)) if once else 0.5


def seat(customers: np.ndarray, base: np.ndarray, strength: np.ndarray | float, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take when seated again.

    ``base`` is the parent's probability of the dish, ``strength`` the weight of new tables.  Customers
    come singly at first, later in blocks of a sixteenth of those seated, as their chances hardly change.
    """
    tables, seated = np.minimum(customers, 1).astype(np.int64), 1
    left = np.flatnonzero(customers > 1)
    new = np.broadcast_to(strength * base, customers.shape)
    while len(left):
        block = np.minimum(max(1, seated // 16), customers[left] - seated)
        chance = new[left] / (new[left] + seated - discount * tables[left])
        tables[left] += rng.binomial(block, np.clip(chance, 0, 1))
        seated += max(1, seated // 16)
        left = left[customers[left] > seated]
    return tables


def mean_tables(customers: pd.Series, new: pd.Series, discount: float, samples: int) -> pd.Series:
    """Average tables of each dish over seatings, where ``new`` is the weight of a new table."""
    n, weight = customers.to_numpy().astype(np.int64), new.to_numpy()
    rng = np.random.default_rng(xxhash.xxh64_intdigest(n.tobytes() + weight.tobytes()))
    return pd.Series(sum(seat(n, weight, 1.0, discount, rng) for _ in range(samples)) / samples)


def word_sequences(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Text, word before and word of every token, as numbers, and the hashes of the numbered words."""
    found = [tokens(t) for t in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    codes, words = pd.factorize(np.array([w for ws in found for w in ws], dtype=object))
    before = np.r_[0, codes[:-1]]
    before[sizes.cumsum() - sizes] = codes[-1]
    return np.repeat(np.arange(len(texts)), sizes), before, codes, word_hashes(list(words))


def count_pairs(texts: DataFrame) -> DataFrame:
    """Columns ``context``, ``word`` (hashes) and ``n`` over the one column of texts."""

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            column = batch.iloc[:, 0]
            for s in slices_by_length(column, 2_000_000):
                _, before, codes, hashes = word_sequences(list(column.iloc[s]))
                pairs, n = np.unique(before * len(hashes) + codes, return_counts=True)
                yield pd.DataFrame({"context": hashes[pairs // len(hashes)], "word": hashes[pairs % len(hashes)], "n": n})

    return texts.mapInPandas(follow, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))


def least_count(rows: DataFrame, most: int) -> int:
    """The smallest ``n`` that at most ``most`` rows reach."""
    by_count = rows.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).toPandas().sort_values("n", ascending=False)
    fits = by_count[by_count["rows"].cumsum() <= most]
    return int(fits["n"].min()) if len(fits) else 1 << 62


def tally(pairs: DataFrame) -> DataFrame:
    """For each word its count, the tables in its restaurant, and the customers it has at the parent."""
    none = F.lit(0.0)
    sides = F.array(F.struct("word", "n", none.alias("tables"), F.col("tables").alias("customers")),
                    F.struct(F.col("context").alias("word"), F.lit(0).cast("long").alias("n"), "tables", none.alias("customers")))
    return add_up(pairs.select(F.explode(sides).alias("x")).select("x.*"))


def add_up(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "tables", "customers")))


def with_new(pairs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``pairs`` with ``new``, the weight of a new table for the word after its context.

    Words that occur ``least`` times are broadcast, so that only pairs with a rarer word are shuffled.
    """

    def joined(rows: DataFrame, values: DataFrame, how: str) -> DataFrame:
        return rows.join(values.select(F.col("word").alias("context"), "room"), "context", how).join(values.select("word", "chance"), "word", how)

    frequent = words.where(F.col("n") >= least)
    near = joined(pairs, F.broadcast(frequent), "inner")
    rest = joined(pairs, F.broadcast(frequent), "left").where("room is null or chance is null").drop("room", "chance")
    return near.unionByName(joined(rest, words, "inner")).withColumn("new", F.col("room") * F.col("chance")).drop("room", "chance")


def fit_model(texts: DataFrame, broadcast_words: int = 500_000, rounds: int = 4, samples: int = 8) -> Model:
    """The model of the one column of texts."""
    pairs = stored(count_pairs(texts), "word-pairs")
    discount = discount_of(pairs, "n")
    once = pairs.where("n = 1").withColumn("tables", F.lit(1.0))
    repeated = pairs.where("n > 1")
    of_once = stored(tally(once), "single-pairs")
    seated, parent_tables, least = repeated.withColumn("tables", F.lit(1.0)), None, 0
    for turn in range(rounds + 1):
        words = stored(add_up(of_once.unionByName(tally(seated))), "words")
        n_words, n_tokens, customers = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("customers"), F.lit(0.0))).first()
        least = least or least_count(words, broadcast_words // 10)
        own = discount_of(words, "customers")
        new = (STRENGTH + own * (n_words if parent_tables is None else parent_tables)) / (n_words + 1)
        parent = F.pandas_udf(lambda n, w, own=own: mean_tables(n, w, own, samples), "double")
        words = stored(words.withColumn("own", parent("customers", F.lit(new))), "words")
        parent_tables = words.agg(F.coalesce(F.sum("own"), F.lit(0.0))).first()[0]
        new = (STRENGTH + own * parent_tables) / (n_words + 1)
        words = words.select("word", "n", (STRENGTH + discount * F.col("tables")).alias("room"),
                             ((F.col("customers") - own * F.col("own") + new) / (STRENGTH + customers)).alias("chance"))
        if turn < rounds:
            repeats = samples if turn == rounds - 1 else 1
            visit = F.pandas_udf(lambda n, w, repeats=repeats: mean_tables(n, w, discount, repeats), "double")
            seated = with_new(repeated, words, least).select("context", "word", "n", visit("n", "new").alias("tables"))
            seated = stored(seated, "seated-pairs") if turn == rounds - 1 else seated
    return Model(words, once.unionByName(seated), discount, new / (STRENGTH + customers), n_tokens, n_words, broadcast_words, least)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability by smoothed word frequency) and ``score`` (by the model).

    Every token is a word once and a context once.  So a text's score is a sum over its words, as if no pair
    had been seen, and over what its seen pairs add; unknown words are the start from which words count.
    """
    least_word, least_pair = (least_count(rows, model.broadcast_words // 2) for rows in (model.words, model.pairs))
    log_base, log_unknown = model.log_base(F.lit(0)), float(np.log10(model.unknown))
    base_unknown = float(np.log10(0.5 / (model.train_tokens + 0.5 * (model.train_words + 1))))

    def entries(words: Column, pairs: Column) -> DataFrame:
        of_words = model.words.where(words).select(
            F.col("word").alias("hash"), (model.log_base(F.col("n")) - log_base).alias("base"),
            (F.log10(F.col("room") / (STRENGTH + F.col("n"))) + F.log10("chance") - log_unknown).alias("more"))
        of_pairs = with_new(model.pairs.where(pairs), model.words, model.least).select(
            pair_hash().alias("hash"), F.lit(0.0).alias("base"),
            F.log10(1 + (F.col("n") - model.discount * F.col("tables")) / F.col("new")).alias("more"))
        return of_words.unionByName(of_pairs)

    shared = Shared(docs.sparkSession, gathered(entries(F.col("n") >= least_word, F.col("n") >= least_pair)))

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double, rare array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            parts = []
            for s in slices_by_length(texts, 2_000_000):
                text, before, codes, hashes = word_sequences(list(texts.iloc[s]))
                keys = np.c_[hashes[codes], pair_hashes(hashes[before], hashes[codes])]
                at = np.c_[own.look_up(hashes)[codes], own.look_up(keys[:, 1])]
                total = lambda x, of=text, size=s.stop - s.start: np.bincount(of, x, minlength=size)
                n, rare = total(np.ones(len(text))), at == len(own.hashes)
                cuts = np.cumsum(total(rare.sum(axis=1)))[:-1].astype(np.int64)
                parts.append(pd.DataFrame({
                    "n_tokens": n.astype(np.int64), "n_known": total(own.base[at[:, 0]] > 0).astype(np.int64),
                    "base_score": total(own.base[at[:, 0]]) + n * base_unknown, "score": total(own.more[at].sum(axis=1)) + n * log_unknown,
                    "rare": pd.Series(np.split(keys[rare], cuts), dtype=object)}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score", "rare"])

    first = stored(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), score(F.col(text_col)).alias("s")).select("id", "row", "s.*"), "text-scores")
    looked_up = (first.select(F.col("row").alias("of"), F.explode("rare").alias("hash")).join(entries(F.col("n") < least_word, F.col("n") < least_pair), "hash")
                 .groupBy("of").agg(F.count_if(F.col("base") > 0).alias("known"), F.sum("base").alias("base"), F.sum("more").alias("more")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return first.join(looked_up, F.col("row") == F.col("of"), "left").select(
        F.col("id").alias(id_col), "n_tokens", plus("n_known", "known").alias("n_known"), plus("base_score", "base").alias("base_score"), plus("score", "more").alias("score"))
