"""Corpus operators against brute force on small, made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tillage.llm import decontaminate, exact_dedup, language_id, pieces, sharding, simhash, token_count
from tillage.llm.jobs import piece_model_path

SCHEMA = "doc_id long, text string, lang string, __h string, shard string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: nulls, empties, repeats, near copies, odd characters and one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 6))) for _ in range(300)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    out: list[str | None] = [None, "", " ", "!?", "😀", "A", words(20000)]
    for _ in range(40):
        t = words(rng.randint(1, 400))
        out += [t, t.upper() if rng.random() < 0.2 else t + " " + words(1)]
    return out + out[10:30] + [out[12]] * 50


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_exact_duplicates_match_grouping(docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_exact_duplicates_of_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(rows).count() == 5
    assert exact_dedup.drop_exact_duplicates(rows).count() == 3
    assert exact_dedup.exact_duplicates(rows.limit(0)).count() == 0


def test_saturated_filter_only_costs_a_shuffle(spark):
    hashes = spark.range(5000).select(F.xxhash64(F.col("id") % 4000))
    table = exact_dedup.repeated_cells(hashes, 5000, max_filter_bytes=64)
    assert len(table) == 64 and table.min() == 255


def test_shards_move_only_into_a_new_one(docs):
    rows = docs.select("doc_id", *(sharding.rendezvous_shard(F.col("doc_id"), [1.0] * n).alias(f"s{n}") for n in (4, 5))).collect()
    assert {r["s4"] for r in rows} == {0, 1, 2, 3}
    assert all(r["s5"] in (r["s4"], 4) for r in rows) and any(r["s5"] == 4 for r in rows)


def test_shard_weights_and_slots(spark):
    rows = spark.range(20000).select("id", sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("part"))
    numbered = sharding.number_rows(rows, "part", "id", buckets=16).collect()
    by_shard = defaultdict(list)
    for r in numbered:
        by_shard[r["part"]].append(r["slot"])
    assert abs(len(by_shard[1]) / 20000 - 0.75) < 0.02
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def brute_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == brute_components(prints, 2)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(brute_components(prints, 2).values())


@pytest.mark.parametrize("crowded, distance", [(4096, 2), (3, 2), (3, 1), (3, 0), (4096, 1)])
def test_links_connect_fingerprints_within_the_distance(spark, crowded, distance):
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.choice([1, 2, 2, 3])):
                value ^= 1 << rng.randrange(64)
    prints = {i: v for i, v in enumerate(sorted(values))}
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in prints.values()], "print long")
    links = [(int(np.int64(r["a"]).view(np.uint64)), int(np.int64(r["b"]).view(np.uint64))) for r in simhash.link_fingerprints(frame, distance, crowded).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    number = {v: i for i, v in prints.items()}
    label = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            label[number[a]] = label[number[b]] = min(label[number[a]], label[number[b]])
    assert label == brute_components(prints, distance)


def brute_contamination(text, items, size=13):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = find(text), set(), set()
    for name, item in items:
        own = find(item)
        n = min(size, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit |= set(range(j, j + n))
                    names.add(name)
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("limits", [{}, {"part_bytes": 40, "shard_chars": 100}])
def test_contamination_matches_word_by_word_search(spark, limits):
    rng = random.Random(9)
    words = lambda n: " ".join(rng.choices(["aa", "b", "Ü", "d", "1", "zz", "日"], k=n))
    items = [("1", words(30)), ("10", words(14)), ("2", words(5)), ("3", None), ("4", "?!"), ("5", words(13)), ("1", words(13))]
    texts = [None, "", "..", words(12), items[0][1].upper(), "x, " + items[5][1].replace(" ", "... ") + " x"]
    texts += [f"{words(40)} {items[1][1]} foreign {items[0][1][5:]} {items[6][1]}" for _ in range(20)] + [items[0][1]] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit("clash"))
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), **limits).collect()
    for r in found:
        n, hit, names = brute_contamination(texts[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], sorted(r["items"])) == (n, hit, names)
        assert r["contaminated"] == (hit > 0 and 20 * hit >= n)
        covered = " ".join(texts[r["doc_id"]][s["start"] : s["end"]] for s in r["removal_spans"])
        assert brute_contamination(covered, [])[0] == hit
    nothing = decontaminate.find_contamination(docs, spark.createDataFrame([], "item_id string, text string"))
    assert nothing.where("contaminated").count() == 0


def test_pieces_match_the_tokenizers_own_search(docs, texts, tmp_path):
    source = sentencepiece_model_pb2.ModelProto()
    with open(piece_model_path(), "rb") as f:
        source.ParseFromString(f.read())
    source.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece in source.pieces:  # scores that single precision can add up
        piece.score = max(piece.score, -40_000.0)
    path = tmp_path / "pieces.model"
    path.write_bytes(source.SerializeToString())
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    model = pieces.load_piece_model(str(path))
    score = lambda ids: sum(model.scores[i] for i in ids)
    for r in pieces.encode_pieces(docs, model).select("doc_id", "piece_ids", "n_pieces", "round_trip").collect():
        text = texts[r["doc_id"]]
        if text is None:
            assert r["piece_ids"] is None and r["round_trip"] is None
            continue
        assert r["round_trip"] and r["n_pieces"] == len(r["piece_ids"])
        if len(text) < 2000:
            want = reference.encode(text)
            assert r["piece_ids"] == want or abs(score(r["piece_ids"]) - score(want)) < 1
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, model).drop("text"), model)
    assert {r["doc_id"]: r["text"] for r in decoded.select("doc_id", "text").collect()} == dict(enumerate(texts))


def test_pieces_leave_in_short_arrays(texts):
    encoder = pieces.PieceEncoder(pieces.load_piece_model(piece_model_path()))
    found = list(pieces.encode_batches(iter([pa.array(texts), pa.array(texts[:0], pa.string())]), encoder, 1000))
    assert sum(map(len, found)) == len(texts)
    start = 0
    for part in found:
        own = texts[start : start + len(part)]
        assert len(part) == 1 or sum(len(t or "") for t in own) <= 1000
        assert [x["round_trip"] for x in part.to_pylist()] == [None if t is None else True for t in own]
        start += len(part)


def test_token_counts_of_spliced_chunks(docs, texts, spark):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    want = {i: len(tokenizer.encode(t or "")) for i, t in enumerate(texts)}
    for chunk, overlap in ((100_000, 1000), (150, 4)):
        got = token_count.count_tokens(docs, piece_model_path(), chunk=chunk, overlap=overlap)
        assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == want
    solid = [" " * 5000 + "b", "ab" * 3000, "日本" * 900, "x  y" * 700]  # stable boundaries are rare or missing here
    rows = spark.createDataFrame(list(enumerate(solid)), "doc_id long, text string")
    got = token_count.count_tokens(rows, piece_model_path(), chunk=200, overlap=10)
    assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == {i: len(tokenizer.encode(t)) for i, t in enumerate(solid)}


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = language_id.fit_languages(docs.where(~test))
    found = language_id.identify_languages(docs.where(test), models)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    assert found.where("accepted").count() >= 0.98 * found.count()


def test_language_rejection_and_odd_texts(spark, sf001):
    models = language_id.fit_languages(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    odd = [(1, None), (2, ""), (3, "123 ½ !!"), (4, "жщчъ ыэюя " * 20), (5, "the of and")]  # made-up texts
    got = {r["doc_id"]: r for r in language_id.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), models).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert [got[i]["accepted"] for i in range(1, 6)] == [False, False, False, False, True]
    none = language_id.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), language_id.fit_languages(spark.createDataFrame([], "text string, lang string")))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_letter_models_are_distributions():
    words = ["abc", "abd", "bad", "cab", "a"]
    model = language_id.fit_letter_model(words, np.array([3, 1, 2, 5, 1]), 3, -np.log(6))
    models = language_id.LanguageModels(3, -np.log(6), {"x": model})
    chances = [np.exp(language_id.score_words([w], models)[0, 0]) for w in _all_words("abcde", 6)]
    assert 0.5 < sum(chances) <= 1.0 + 1e-9


def _all_words(letters: str, longest: int) -> list[str]:
    out, level = [], [""]
    for _ in range(longest):
        level = [w + c for w in level for c in letters]
        out += level
    return out
