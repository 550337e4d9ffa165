"""From raw documents to training input: five stages, each written as Parquet before the next begins.

Documents in no known language go, then exact copies, near copies and documents that hold benchmark
passages; what stays is encoded as vocabulary pieces.  The stages up to the last keep the columns of
``documents``, whatever columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import decontaminate, exact_dedup, language_id, pieces, simhash
from tillage.operators.components import stored
from tillage.llm.jobs import piece_model_path
from tillage.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a language model accepts.  The models learn from the labelled documents."""
    rows = docs.select(F.struct("*").alias("row"))
    found = language_id.identify_languages(rows, language_id.fit_languages(docs), "row.text")
    return found.where("accepted").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: 3-word shingles, at most 2 bits apart."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages, with their whole texts."""
    rows = docs.select(F.struct("*").alias("row"))
    found = decontaminate.find_contamination(rows, read_table(spark, sf_dir, "benchmark"), "row.text")
    return found.where("not contaminated").select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with a check that decoding restores the text."""
    return pieces.encode_pieces(docs.select("doc_id", "text"), pieces.load_piece_model(piece_model_path())).drop("text")


STAGES = [
    ("language identification", known_language),
    ("exact de-duplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("benchmark decontamination", uncontaminated),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
