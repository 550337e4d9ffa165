"""Language identification with character models under interpolated Kneser-Ney smoothing.

One model per language predicts the letters of a word from the letters before them.  Its n-grams are
64-bit hashes in sorted arrays, one array per order, beside their interpolated log probabilities and
the weights with which a context hands over to the next shorter one.  A text gets the language whose
model has the lowest cross-entropy per letter.  If even that exceeds the language's limit, the text
is rejected: ``accepted`` is false.  The limits are calibrated on labelled texts kept out of training.

Training reads a sample of about ``texts_per_language`` whole labelled texts of each language, drawn
by a hash of the text.  Prediction reads whole texts.

Defined cases: a text that is NULL or has no letter gets language ``und``, score 0 and is rejected.
If no language was learned, every text gets ``und`` and only texts without a letter are rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import Shared

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
PREDICTION = "lang_pred string, score double, accepted boolean, cross_entropy double"


@dataclass
class LetterModel:
    """Sorted n-gram hashes with log probabilities, and context hashes with log weights, by order."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]


@dataclass
class LanguageModels:
    order: int
    log_uniform: float
    models: dict[str, LetterModel]
    limits: dict[str, float] = field(default_factory=dict)


def _hashes(words: list[str], order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For the letters and end mark of all words: hashes of the k-grams that end there, k = 0..order,
    the positions that are predicted, and the word of each position."""
    pad = "\x02" * (order - 1)
    text = "".join(f"{pad}{w}\x03" for w in words)
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter((len(w) + order for w in words), np.int64, len(words))
    out = [np.zeros(len(letters), np.uint64)]
    for k in range(order):
        h = out[-1].copy()
        h[k:] = (h[k:] + letters[: len(letters) - k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out.append(h ^ (h >> np.uint64(29)))
    return out, np.flatnonzero(letters != 2), np.repeat(np.arange(len(words)), sizes)


def _before(at: np.ndarray) -> np.ndarray:
    return np.maximum(at - 1, 0)


def fit_letter_model(words: list[str], counts: np.ndarray, order: int, log_uniform: float) -> LetterModel:
    """Kneser-Ney estimates: the longest n-grams count occurrences, shorter ones distinct left neighbours."""
    hashes, at, word = _hashes(words, order)
    grams, contexts = [], []
    weight = counts[word[at]].astype(np.float64)
    levels = []
    for k in range(order, 0, -1):
        keys, first, inverse = np.unique(hashes[k][at], return_index=True, return_inverse=True)
        total = np.bincount(inverse, weight)
        at = at[first]  # one position for each distinct k-gram: what the next shorter order counts
        weight = np.ones(len(at))
        levels.append((k, keys, total, at))
    below: tuple[np.ndarray, np.ndarray] | None = None
    for k, keys, total, places in reversed(levels):
        once, twice = np.sum(total == 1), np.sum(total == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context = hashes[k - 1][_before(places)] if k > 1 else np.zeros(len(places), np.uint64)
        ckeys, inverse = np.unique(context, return_inverse=True)
        mass, kinds = np.bincount(inverse, total), np.bincount(inverse)
        handed = discount * kinds / mass
        if below is None:
            shorter = np.full(len(keys), np.exp(log_uniform))
        else:
            shorter = np.exp(below[1][np.searchsorted(below[0], hashes[k - 1][places])])
        probability = (total - discount) / mass[inverse] + handed[inverse] * shorter
        below = (keys, np.log(probability))
        grams.append(below)
        contexts.append((ckeys, np.log(handed)))
    return LetterModel(grams, contexts)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the table has, and the values of those."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    there = table[0][at] == keys
    return there, table[1][at[there]]


def score_words(words: list[str], models: LanguageModels) -> np.ndarray:
    """Log probability of each word (row) under each language (column)."""
    hashes, at, word = _hashes(words, models.order)
    out = np.zeros((len(words), len(models.models)))
    for column, model in enumerate(models.models.values()):
        logs, left = np.zeros(len(at)), np.arange(len(at))
        for k in range(models.order, 0, -1):
            there, values = _find(model.grams[k - 1], hashes[k][at[left]])
            logs[left[there]] += values
            left = left[~there]
            context = hashes[k - 1][_before(at[left])] if k > 1 else np.zeros(len(left), np.uint64)
            there, values = _find(model.contexts[k - 1], context)
            logs[left[there]] += values
        logs[left] += models.log_uniform
        out[:, column] = np.bincount(word[at], logs, minlength=len(words))
    return out


def predict_texts(texts: list[str | None], models: LanguageModels) -> pd.DataFrame:
    found = [WORD.findall(t.lower()) if t else [] for t in texts]
    doc = np.repeat(np.arange(len(texts)), [len(w) for w in found])
    codes, words = pd.factorize(np.array([w for ws in found for w in ws], dtype=object))
    del found
    words = list(words)
    lettered = np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
    lengths = np.where(lettered, [len(w) + 1 for w in words], 0) if words else np.zeros(0)
    logs = score_words(words, models) * lettered[:, None] if words else np.zeros((0, len(models.models)))
    n = np.bincount(doc, lengths[codes], minlength=len(texts))
    sums = np.stack([np.bincount(doc, logs[codes, j], minlength=len(texts)) for j in range(logs.shape[1])], axis=1)
    best = sums.argmax(axis=1)
    top = sums[np.arange(len(texts)), best]
    entropy = -top / np.maximum(n, 1)
    names = np.array([*models.models], dtype=object)
    limits = np.array([models.limits.get(name, np.inf) for name in names])
    known = n > 0
    return pd.DataFrame({
        "lang_pred": np.where(known, names[best], UNKNOWN),
        "score": np.where(known, 1 / np.exp(sums - top[:, None]).sum(axis=1), 0.0),
        "accepted": known & (entropy <= limits[best]),
        "cross_entropy": np.where(known, entropy, np.nan),
    })


def slices_by_length(texts: pd.Series, most: int) -> Iterator[slice]:
    """Consecutive slices of about ``most`` characters, at least one text each."""
    return slices_of(texts.str.len().fillna(0).to_numpy(), most)


def slices_of(sizes: np.ndarray, most: int) -> Iterator[slice]:
    ends, start = sizes.cumsum(), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield slice(start, stop)
        start = stop


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = 5,
                  texts_per_language: int = 1500, false_rejections: float = 0.001, allowance: float = 1.0) -> LanguageModels:
    """Learns one model for each value of ``lang_col``.

    A fifth of the sample calibrates the limits: per language, the cross-entropy that a share of
    ``false_rejections`` of its texts exceeds, plus ``allowance`` nats per letter for short texts.
    """
    spark = labelled.sparkSession
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    rates = usable.groupBy("lang").count().select(
        F.col("lang").alias("__l"), F.least(F.lit(1.0), F.lit(texts_per_language) / F.col("count")).alias("__rate"))
    draw = F.xxhash64("text")
    sample = (usable.join(F.broadcast(rates), F.col("lang") == F.col("__l"))
              .where(F.pmod(draw, F.lit(1_000_003)) < F.col("__rate") * 1_000_003)
              .select("lang", "text", (F.pmod(F.shiftrightunsigned(draw, 32), F.lit(5)) == 0).alias("calibrates")).persist())

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = Counter(w for t in texts for w in WORD.findall(t.lower()))
                yield pd.DataFrame({"lang": lang, "word": list(seen), "n": list(seen.values())})

    counted = (sample.where(~F.col("calibrates")).mapInPandas(words, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "word"]))
    letters = len(set().union(*map(set, counted["word"]))) if len(counted) else 0
    models = LanguageModels(order, -float(np.log(letters + 2)), {})
    for lang, rows in counted.groupby("lang"):
        models.models[lang] = fit_letter_model(list(rows["word"]), rows["n"].to_numpy(), order, models.log_uniform)
    if models.models:
        checked = identify_languages(sample.where("calibrates"), models).where("lang = lang_pred")
        share = F.percentile_approx("cross_entropy", F.lit(1 - false_rejections), F.lit(10_000))
        models.limits = {r["lang"]: r["most"] + allowance for r in checked.groupBy("lang").agg(share.alias("most")).collect()}
    sample.unpersist()
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text", batch_chars: int = 1_000_000) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (share of the likelihood among the languages),
    ``accepted`` and ``cross_entropy`` (nats per letter); columns of these names are replaced."""
    if not models.models:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)), "cross_entropy": F.lit(None).cast("double")})
    shared = Shared(docs.sparkSession, models)

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [predict_texts(list(texts.iloc[s]), shared.value) for s in slices_by_length(texts, batch_chars)]
            yield pd.concat(parts, ignore_index=True) if parts else predict_texts([], shared.value)

    predicted = docs.withColumn("__language", predict(F.col(text_col)))
    return predicted.withColumns({c: F.col("__language")[c] for c in ("lang_pred", "score", "accepted", "cross_entropy")}).drop("__language")
