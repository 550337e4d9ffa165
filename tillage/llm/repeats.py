"""Removal of passages that an earlier document has, by sorting suffixes deep and shallow.

Every string of ``length`` bytes that also starts in a document with a smaller id is removed; the
bytes that such strings cover go, on the texts as they came in.

A string is sent to the task that its minimizer names, the smallest hash among its 16-byte grams, so
equal strings meet.  Neighbouring strings with the same minimizer travel together as one segment.
Segments that repeat whole within a batch are sent once, for the smallest id, which bounds what a
popular passage brings to one task.

There, the suffixes at which the strings begin are sorted.  Multikey quicksort orders them eight
bytes at a time to a shallow depth.  Groups that still agree have long common prefixes and few
members; a blind trie orders each of them, looking at one byte per branch and comparing each suffix
with a single other one.  Strings that end up equal form one group, and its smallest id decides.

Defined cases: NULL is the empty text.  A NULL id counts as larger than any other.  Rows that share an
id count as copies of one document and never remove each other's passages.  What is left can begin or
end inside a character, so it is binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.operators.components import stored

GRAM = 16
SHALLOW = 24  # bytes that quicksort looks at
LARGEST_ID = (1 << 63) - 1
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words[: len(data)]


def content_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to each end, at least eight of them."""
    powers = np.full(len(words), ODD)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.r_[np.uint64(0), np.add.accumulate(_mix(words) * powers)]
    back = np.full(len(words), INVERSE)
    back[:1] = 1
    np.multiply.accumulate(back, out=back)
    return _mix((sums[ends - 7] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each size, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


def cut_segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, first and last string start, minimizer and content hash of each segment.  ``ends``
    are where the documents end in ``data``."""
    words = eight_bytes(data)
    grams = _mix(words[: len(words) - GRAM + 8] * ODD ^ _mix(words[8 : len(words) - GRAM + 16]))[: max(0, len(data) - GRAM + 1)]
    width, least, span = length - GRAM + 1, grams, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    sizes = np.diff(np.r_[0, ends])
    valid = spread(ends - sizes, np.maximum(sizes - length + 1, 0))
    if not len(valid):
        return (valid,) * 5
    key = least[valid]
    first = np.flatnonzero(np.r_[True, (np.diff(key) != 0) | (np.diff(valid) != 1)])
    last = np.r_[first[1:], len(valid)] - 1
    doc = np.searchsorted(ends, valid[first], side="right")
    return doc, valid[first], valid[last], key[first], content_hashes(words, valid[first], valid[last] + length)


def blind_trie_groups(tails: list[bytes]) -> list[list[int]]:
    """The tails, all of one length, in order; equal ones share a group."""
    numbers = [int.from_bytes(t, "big") for t in tails]
    size, leaves, root = len(tails[0]), [[0]], 0
    for i in range(1, len(tails)):
        tail, node = tails[i], root
        while type(node) is list:  # any leaf below the branches that fit will do
            node = node[1].get(tail[node[0]], next(iter(node[1].values())))
        differs = numbers[i] ^ numbers[leaves[node][0]]
        if not differs:
            leaves[node].append(i)
            continue
        common, other = size - (differs.bit_length() + 7) // 8, tails[leaves[node][0]]
        above, node = None, root
        while type(node) is list and node[0] < common:
            above, node = node, node[1][tail[node[0]]]
        leaves.append([i])
        if type(node) is list and node[0] == common:
            node[1][tail[common]] = len(leaves) - 1
            continue
        branch = [common, {tail[common]: len(leaves) - 1, other[common]: node}]
        if above is None:
            root = branch
        else:
            above[1][tail[above[0]]] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += [child for _, child in sorted(node[1].items(), reverse=True)]
        else:
            out.append(leaves[node])
    return out


def equal_strings(data: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """Groups of the positions in ``at`` (as indexes) from which ``length`` equal bytes follow."""
    words, live, group = eight_bytes(data), np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(0, SHALLOW, 8):
        word = words[at[live] + depth]
        order = np.lexsort((word, group))
        live, word, group = live[order], word[order], group[order]
        group = np.cumsum(np.r_[False, (np.diff(word) != 0) | (np.diff(group) != 0)])
        tied = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        live, group = live[tied], group[tied]
        if not len(live):
            return []
    raw, out = data.tobytes(), []
    for members in np.split(live, np.flatnonzero(np.diff(group)) + 1):
        found = blind_trie_groups([raw[p + SHALLOW : p + length] for p in at[members].tolist()])
        out += [members[g] for g in found if len(g) > 1]
    return out


def covered_spans(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For segments of ``sizes`` strings each, whose bytes follow each other in ``data``: the id, from
    and to of every run of bytes that a smaller id has."""
    extents = sizes + length - 1
    offsets = extents.cumsum() - extents
    hashes = content_hashes(eight_bytes(data), offsets, offsets + extents)
    _, first, segment = np.unique(hashes, return_index=True, return_inverse=True)
    least = np.full(len(first), LARGEST_ID)
    np.minimum.at(least, segment, ids)
    own = sizes[first]
    at = spread(offsets[first], own)
    smallest = np.repeat(least, own)
    for group in equal_strings(data, at, length):
        smallest[group] = smallest[group].min()
    flags = smallest[spread((own.cumsum() - own)[segment], sizes)] < np.repeat(ids, sizes)
    holder = np.repeat(np.arange(len(ids)), sizes)
    place = spread(starts, sizes)
    holder, place = holder[flags], place[flags]
    begins = np.r_[True, (np.diff(holder) != 0) | (np.diff(place) != 1)][: len(holder)]
    first_of, last_of = np.flatnonzero(begins), np.r_[np.flatnonzero(begins)[1:], len(holder)] - 1 if len(holder) else np.zeros(0, np.int64)
    return ids[holder[first_of]], place[first_of], place[last_of] + length


PACKED = "bucket int, segments binary, content binary"


# Many small tables are sent, so they travel as bare numbers without a description of their columns.
SENT = {"step": "i8", "start": "i4", "size": "i4", "tag": "u4"}
SETTLED = {"id": "i8", "start": "i4", "end": "i4"}


def _pack(table: dict[str, np.ndarray], layout: dict[str, str], codec: pa.Codec) -> bytes:
    raw = b"".join(table[name].astype(kind).tobytes() for name, kind in layout.items())
    return len(raw).to_bytes(8, "little") + codec.compress(raw, asbytes=True)


def _unpack(packed: bytes, layout: dict[str, str]) -> dict[str, np.ndarray]:
    size = int.from_bytes(packed[:8], "little")
    raw = pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b""
    count, place, table = size // sum(np.dtype(kind).itemsize for kind in layout.values()), 0, {}
    for name, kind in layout.items():
        table[name] = np.frombuffer(raw, kind, count, place)
        place += table[name].nbytes
    return table


def repeated_spans(docs: DataFrame, length: int = 50, batch_bytes: int = 1_000_000, bucket_bytes: int = 4_000_000, part_bytes: int = 1_000_000) -> DataFrame:
    """Columns ``id`` and ``spans`` (merged, in bytes) for the ``id`` and ``text`` columns of ``docs``."""
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-held // bucket_bytes))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)

        def segments(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(texts), np.uint8)
            doc, first, last, key, content = cut_segments(data, np.cumsum([len(t) for t in texts]), length)
            own = np.array(ids)[doc]
            begins = np.cumsum([0, *map(len, texts)])[doc]
            _, same = np.unique(content, return_inverse=True)
            least = np.full(same.max(initial=-1) + 1, LARGEST_ID)
            np.minimum.at(least, same, own)
            known = own > least[same]
            settled = {"id": own[known], "start": (first - begins)[known], "end": (last - begins)[known] + length}
            rows = [(ids[0] % buckets, _pack(settled, SETTLED, codec), None)]
            sent = np.flatnonzero(~known)
            bucket = (key[sent] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(sent[order], np.flatnonzero(np.diff(bucket[order])) + 1) if len(sent) else []:
                sizes = last[part] - first[part] + 1
                table = {"step": np.diff(own[part], prepend=0), "start": (first - begins)[part], "size": sizes, "tag": key[part] >> np.uint64(32)}
                rows.append((int(key[part[0]] % np.uint64(buckets)), _pack(table, SENT, codec), codec.compress(data[spread(first[part], sizes + length - 1)].tobytes(), asbytes=True)))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "segments", "content"])

        ids, texts, size = [], [], 0
        for batch in batches:
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                if len(raw) < length:
                    continue
                if texts and size + len(raw) > batch_bytes:
                    yield segments(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(own)
                texts.append(raw)
                size += len(raw)
        if texts:
            yield segments(ids, texts)

    def settle(group: pa.Table) -> pa.Table:
        sent = group["content"].is_valid()
        done = [_unpack(p.as_py(), SETTLED) for p in group["segments"].filter(pc.invert(sent))]
        group = group.filter(sent)
        found = compare(group) if len(group) else (np.zeros(0, np.int64),) * 3
        columns = (np.concatenate([x, *(d[k] for d in done)]) for x, k in zip(found, ("id", "start", "end"), strict=True))
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["id", "start", "end"])

    def compare(group: pa.Table) -> tuple[np.ndarray, ...]:
        parts = [_unpack(p.as_py(), SENT) for p in group["segments"]]
        ids = np.concatenate([np.cumsum(p["step"]) for p in parts])
        starts, sizes, tags = (np.concatenate([p[k] for p in parts]) for k in ("start", "size", "tag"))
        sizes = sizes.astype(np.int64)
        data = np.concatenate([np.frombuffer(pa.decompress(c.as_py(), int((p["size"] + length - 1).sum(dtype=np.int64)), "zstd"), np.uint8) for c, p in zip(group["content"], parts, strict=True)])
        # A minimizer that only one document has cannot lead to another.
        _, tag = np.unique(tags, return_inverse=True)
        low, high = np.full(tag.max() + 1, LARGEST_ID), np.full(tag.max() + 1, -LARGEST_ID - 1)
        np.minimum.at(low, tag, ids)
        np.maximum.at(high, tag, ids)
        shared = np.flatnonzero((low < high)[tag])
        if not len(shared):
            return (shared,) * 3
        shared = shared[np.argsort(tag[shared], kind="stable")]
        extents = sizes + length - 1
        offsets = extents.cumsum() - extents
        # Minimizers are compared in parts of about ``part_bytes``.
        new_tag = np.r_[True, np.diff(tag[shared]) != 0]
        before = (extents[shared].cumsum() - extents[shared])[new_tag]
        part = np.repeat(before // part_bytes, np.diff(np.r_[np.flatnonzero(new_tag), len(shared)]))
        found = []
        for own in np.split(shared, np.flatnonzero(np.diff(part)) + 1):
            found.append(covered_spans(ids[own], starts[own].astype(np.int64), sizes[own], data[spread(offsets[own], extents[own])], length))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def merge(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for spans in groups:
            yield spans.map(merged)

    texts = docs.select(F.coalesce(F.col("id").cast("long"), F.lit(LARGEST_ID)).alias("id"), F.col("text").cast("binary").alias("text"))
    runs = texts.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(settle, "id long, start int, end int")
    # A document has fewer runs than bytes.
    spans = runs.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return spans.withColumn("spans", F.pandas_udf(merge, "array<struct<start:int,end:int>>")("spans"))


def merged(spans: np.ndarray) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append({"start": span["start"], "end": span["end"]})
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``docs`` with ``removed_spans`` (byte ranges) and ``kept`` (the remaining bytes).  Columns of
    these names are replaced.  The spans are broadcast if at most ``broadcast_rows`` documents have
    some, else joined."""
    spans = stored(repeated_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), length), "repeats")
    spans = spans.select(F.col("id").alias("__id"), F.col("spans").alias("__spans"))
    small = spans.agg(F.count(F.lit(1)), F.sum(F.size("__spans"))).first()
    if small[0] + (small[1] or 0) <= broadcast_rows:
        spans = F.broadcast(spans)

    @F.pandas_udf("binary")
    def keep(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def rest(text: str | None, cuts: np.ndarray | None) -> bytes | None:
            if cuts is None:
                return None
            raw = (text or "").encode()
            ends = [0, *(c["end"] for c in cuts)]
            return b"".join(raw[a:b] for a, b in zip(ends, [*(c["start"] for c in cuts), len(raw)], strict=True))

        return pd.Series([rest(t, c) for t, c in zip(texts, removed, strict=True)], dtype=object)

    joined = docs.join(spans, F.coalesce(F.col(id_col).cast("long"), F.lit(LARGEST_ID)) == F.col("__id"), "left")
    whole = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    cut = keep(F.when(F.col("__spans").isNotNull(), F.col(text_col)), F.col("__spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return joined.withColumn("kept", F.coalesce(cut, whole)).withColumn("removed_spans", F.coalesce("__spans", none)).drop("__id", "__spans")
