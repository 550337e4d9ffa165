"""Exact de-duplication: a filter of repeated hashes decides which rows need a shuffle.

Pass one hashes every text and marks two cells of a saturating bit table per hash.  Only cells that
were hit at least twice survive, so a hash whose two cells both survive *may* be repeated and every
other hash is certainly unique.  Pass two sends the rows of possibly repeated hashes through a
shuffle, where SHA-256 digests decide; unique rows pass straight through.

The filter has ``bits_per_row`` bits for each row, at most ``max_filter_bytes`` in all, which bounds
what is broadcast.  On tables too large for that bound more rows take the shuffled path; the result
stays exact.

Defined cases: a NULL text equals the empty text.  Rows that repeat both id and text share one mark,
and ``drop_exact_duplicates`` leaves one of them.  NULL ids lose against any other id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH, DIGEST, REPEATED = "__text_hash", "__text_digest", "__maybe_repeated"


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each hash in a table of ``bits`` cells (a power of two, at most 2**32)."""
    h = hashes.view(np.uint64) if hashes.dtype == np.int64 else hashes.astype(np.uint64)
    return h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)


def repeated_cells(hashes: DataFrame, rows: int, bits_per_row: int = 16, max_filter_bytes: int = 1 << 27) -> np.ndarray:
    """Bit table (packed) of the cells that the one column of ``hashes`` hits at least twice."""
    bits = 1 << min(max(16, int(rows * bits_per_row - 1).bit_length()), (max_filter_bytes * 8).bit_length() - 1)
    # A slice of the table is merged in one task: small enough in bits, and in the hits it gets.
    slices = min(bits >> 3, 1 << max(0, bits.bit_length() - 23, int(2 * rows >> 20).bit_length()))
    width = bits // slices

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.concatenate(_cells(b.column(0).to_numpy(zero_copy_only=False), bits)) for b in batches]
        if not parts:
            return
        cells, counts = np.unique(np.concatenate(parts), return_counts=True)
        cells = np.repeat(cells, np.minimum(counts, 2))
        owner = cells // np.uint64(width)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(cells) else []
        blobs = [(x % np.uint64(width)).astype(np.uint32).tobytes() for x in np.split(cells, starts[1:])] if len(cells) else []
        yield pa.RecordBatch.from_arrays([pa.array(owner[starts].astype(np.int64)), pa.array(blobs, pa.binary())], ["slice", "hits"])

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(np.frombuffer(b"".join(group["hits"]), np.uint32), minlength=width)
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(counts >= 2).tobytes()]})

    merged = hashes.mapInArrow(hits, "slice long, hits binary").groupBy("slice").applyInPandas(merge, "slice long, bits binary")
    table = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        table[row["slice"] * (width // 8) : row["slice"] * (width // 8) + len(part)] = part
    return table


def mark_repeated(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the hash of each text and whether that hash may occur more than once."""
    hashed = docs.withColumn(HASH, F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    table = docs.sparkSession.sparkContext.broadcast(repeated_cells(hashed.select(HASH), docs.count()))

    @F.pandas_udf("boolean")
    def maybe(hashes: pd.Series) -> pd.Series:
        bits = table.value
        set_in = lambda cell: (bits[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7)).astype(np.uint8))) & 1
        first, second = _cells(hashes.to_numpy(), len(bits) * 8)
        return pd.Series((set_in(first) & set_in(second)).astype(bool))

    return hashed.withColumn(REPEATED, maybe(HASH))


def _with_groups(repeated: DataFrame, id_col: str) -> DataFrame:
    """Adds ``keep_id`` and ``group_size`` of each digest to the rows that may be repeated."""
    groups = repeated.groupBy(F.col(DIGEST).alias("__d")).agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # The second key gives both sides an exchange of their own, so that a hot group can be split.
    same = (F.col(DIGEST) == F.col("__d")) & (F.xxhash64(DIGEST) == F.col("__h"))
    return repeated.drop("keep_id", "group_size").join(groups.withColumn("__h", F.xxhash64("__d")), same).drop("__d", "__h")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id`` (largest id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256``."""
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    marked = mark_repeated(docs, text_col).select(F.col(id_col).alias("__id"), digest.alias(DIGEST), REPEATED)
    unique = marked.where(~F.col(REPEATED)).withColumns({"keep_id": F.col("__id"), "group_size": F.lit(1).cast("long")})
    grouped = _with_groups(marked.where(REPEATED), "__id")
    return unique.unionByName(grouped).select(
        F.col("__id").alias(id_col), "keep_id", "group_size",
        F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col(DIGEST).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id."""
    marked = mark_repeated(docs, text_col)
    repeated = marked.where(REPEATED).withColumn(DIGEST, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    keys = repeated.groupBy(F.col(DIGEST).alias("__d")).agg(F.max(id_col).alias("__keep"))
    kept = repeated.join(keys, (F.col(DIGEST) == F.col("__d")) & F.col(id_col).eqNullSafe(F.col("__keep")), "left_semi")
    return marked.where(~F.col(REPEATED)).select(docs.columns).unionByName(kept.dropDuplicates([DIGEST]).select(docs.columns))
