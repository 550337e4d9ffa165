"""Every corpus job and pipeline stage on one small, made-up corpus with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tillage.llm import jobs

ITEM = " ".join(f"item{i}" for i in range(20))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(8)
    english, german = "the river runs past an old mill and its garden".split(), "der fluss läuft an einer alten mühle und ihrem garten vorbei".split()
    text = lambda words: " ".join(rng.choices(words, k=30)).capitalize() + "."
    out = [(i, text(english if i % 2 else german), "en" if i % 2 else "de") for i in range(120)]
    shared = " ".join(f"shared{i}" for i in range(12))
    return out + [(200, None, "en"), (201, "", None), (202, "123 !?", "en"), (203, out[1][1], "en"), (204, out[1][1], None), (205, f"{text(english)} {ITEM}", "en"),
                  (206, f"{text(english)} {shared}", "en"), (207, f"{text(english)} {shared} end", "en"), (208, text(english) * 400, "en")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("a", ITEM), ("b", "never seen words")], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def by_id(found) -> dict:
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == found.count()
    return rows


def fold(doc: int) -> int:
    return zlib.crc32(str(doc).encode()) % 5


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_languages(spark, folder, rows):
    found = by_id(jobs.document_languages(spark, folder))
    assert {i: r["held_out"] for i, r in found.items()} == {i: fold(i) == 0 for i, _, _ in rows}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {200, 201, 202}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:120]) and all(0 <= r["score"] <= 1 for r in found.values())


def test_contamination(spark, folder, rows):
    found = by_id(jobs.benchmark_contamination(spark, folder))
    assert [i for i, r in found.items() if r["contaminated"]] == [205]
    assert (found[205]["n_hit"], found[205]["n_items"], found[205]["items_sha256"], found[200]["items_sha256"]) == (20, 1, digest("a"), digest(""))


def test_repeats(spark, folder, rows):
    found, seen = by_id(jobs.document_repeats(spark, folder)), set()
    for i, text, _ in rows:
        raw = (text or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], found[i]["kept_sha256"]) == (len(raw), len(gone), spans, digest(kept))
        seen.update(strings)


def test_shards(spark, folder, rows):
    found = by_id(jobs.document_shards(spark, folder))
    for i, text, _ in rows:
        raw = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"], found[i]["law"]) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert found[i]["grown_shard"] in (found[i]["shard"], 16)
    for shard in range(16):
        own = sorted(r["slot"] for r in found.values() if r["shard"] == shard)
        assert own == list(range(len(own)))


def test_token_counts(spark, folder, rows):
    tokenizer, found = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model_path()), by_id(jobs.document_token_counts(spark, folder))
    for i, text, _ in rows:
        count = len(tokenizer.encode(text or ""))
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), count, count > 4096)


def test_copies_and_scores(spark, folder, rows):
    found = by_id(jobs.exact_duplicate_groups(spark, folder))
    assert [(found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) for i in (1, 203, 204, 200, 201)] == [(204, 3, False), (204, 3, False), (204, 3, True), (201, 2, False), (201, 2, True)]
    assert all(found[i]["text_sha256"] == digest(t or "") for i, t, _ in rows)
    scores = by_id(jobs.document_scores(spark, folder))
    assert {i: (r["held_out"], r["n_tokens"]) for i, r in scores.items()} == {i: (fold(i) == 1, len((t or "").split()) + 1) for i, t, _ in rows}


def test_pipeline_stages(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        kept[name] = {r["doc_id"] for r in left.select("doc_id").collect()}
        assert stage(spark, docs.where("false"), folder).count() == 0
    every = {i for i, _, _ in rows}
    assert every - kept["language identification"] <= {200, 201, 202, 205, 206, 207} and {200, 201, 202} <= every - kept["language identification"]
    assert every - kept["exact de-duplication"] == {1, 203, 200}
    assert every - kept["benchmark decontamination"] == {205}
    assert every - kept["near-duplicate removal"] >= {203, 204}
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() >= 110 and os.path.basename(jobs.piece_model_path()).endswith(".model")
    assert pieces.where(F.col("doc_id").isin(205, 200, 1)).count() == 0
