"""SentencePiece encoding and decoding: the best segmentation of a text into scored pieces.

A double-array trie holds the pieces as UTF-8 bytes.  Viterbi search finds, for every text, the
pieces whose log scores have the largest sum; a character that no piece covers falls back to byte
pieces.  Spaces are written as the marker U+2581, one marker stands before the text, and decoding
takes both back.

No piece goes from a character to a marker, and characters that occur in no longer piece stand
alone, so texts are split there and each distinct part is searched once, all parts of a batch at a
time.

Defined cases: NULL gives NULL, the empty text gives no pieces.  A text that has U+2581 itself
decodes to a space there, so its round trip is reported as false.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.language_id import slices_of
from tillage.llm.shared import Shared

MARKER = "▁"
UNCOVERED_PENALTY = 10.0  # below the worst piece, as the format defines


@dataclass
class DoubleArray:
    """A trie in three arrays: from state s, byte b leads to base[s] + b if check says s there."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build_double_array(keys: Sequence[bytes], values: Sequence[int]) -> DoubleArray:
    children: list[dict[int, int]] = [{}]
    stored = {}
    for key, value in zip(keys, values, strict=True):
        node = 0
        for byte in key:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        stored[node] = value
    size = 4 * len(children) + 512
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = np.zeros(size, bool)
    used[0], place = True, {0: 0}
    lowest: dict[int, int] = {}  # where the search for a place begins, by number of children
    for node, below in enumerate(children):  # parents come before their children
        state = place[node]
        value[state] = stored.get(node, -1)
        if not below:
            continue
        labels = np.fromiter(below, np.int64, len(below))
        first, width = max(lowest.get(len(below), 1), int(labels[0]) + 1), 64
        while True:
            free = first + np.flatnonzero(~used[first : first + width])
            starts = free - labels[0]
            starts = starts[(starts >= 0) & (starts + 256 < size)]
            fits = starts[~used[starts[:, None] + labels].any(axis=1)]
            if len(fits):
                break
            first, width = first + width, width * 2
        lowest[len(below)] = int(fits[0] + labels[0])
        base[state] = fits[0]
        used[fits[0] + labels] = True
        check[fits[0] + labels] = state
        for label, child in below.items():
            place[child] = int(fits[0]) + label
    return DoubleArray(base, check, value)


@dataclass
class PieceModel:
    trie: DoubleArray
    scores: np.ndarray
    surfaces: list[bytes]
    byte_ids: np.ndarray
    uncovered_score: float
    parts: str  # pattern of the parts that are searched on their own


def load_piece_model(path: str) -> PieceModel:
    """Reads the pieces and scores of a SentencePiece ``.model`` file with byte fallback."""
    source = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(source.get_piece_size())
    surfaces, byte_ids, plain = [], np.zeros(256, np.int32), []
    for i in ids:
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surfaces.append(bytes([int(piece[3:5], 16)]))
        elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
            surfaces.append(b"")
        else:
            plain.append(i)
            surfaces.append(piece.encode())
    scores = np.array([source.get_score(i) for i in ids], np.float64)
    texts = [surfaces[i].decode() for i in plain]
    if any(MARKER in t.lstrip(MARKER) for t in texts):
        raise ValueError("pieces that hold a space after another character are not supported")
    joined = re.escape("".join(sorted({c for t in texts if len(t) > 1 for c in t} - {MARKER})))
    parts = f"{MARKER}*[{joined}]+|{MARKER}+|[^{joined}{MARKER}]"
    trie = build_double_array([surfaces[i] for i in plain], plain)
    return PieceModel(trie, scores, surfaces, byte_ids, scores[plain].min() - UNCOVERED_PENALTY, parts)


def best_pieces(parts: list[str], model: PieceModel) -> list[bytes]:
    """The piece ids of each part, as the bytes of an int32 array."""
    raw = [p.encode() for p in parts]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    ends = lengths.cumsum()
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    part = np.searchsorted(ends, starts, side="right")
    char_size = np.diff(np.r_[starts, len(data)])

    # Walk the trie from every character at once, one byte a step, and note every piece that ends.
    live, state, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    found = []
    covered = np.zeros(len(starts), bool)
    while len(live):
        inside = starts[live] + depth < ends[part[live]]
        live, state = live[inside], state[inside]
        after = model.trie.base[state] + data[starts[live] + depth]
        real = model.trie.check[after] == state
        live, state, depth = live[real], after[real], depth + 1
        ids = model.trie.value[state]
        hit = ids >= 0
        found.append((live[hit], np.full(hit.sum(), depth), ids[hit]))
        covered[live[hit][char_size[live[hit]] == depth]] = True
    bare = np.flatnonzero(~covered)
    found.append((bare, char_size[bare], np.full(len(bare), -1)))
    source, size, ids = (np.concatenate(x) for x in zip(*found, strict=True))

    # Each part has a node before every byte and one at its end; edges are taken by distance from its start.
    node = starts[source] + part[source]
    target = node + size
    gain = np.where(ids >= 0, model.scores[ids], model.uncovered_score)
    distance = starts[source] - (ends - lengths)[part[source]]
    order = np.lexsort((size, distance))
    best = np.full(len(data) + len(parts), -np.inf)
    best[ends - lengths + np.arange(len(parts))] = 0
    back = np.zeros(len(best), np.int64)
    for edges in np.split(order, np.flatnonzero(np.diff(distance[order])) + 1):
        total = best[node[edges]] + gain[edges]
        better = total > best[target[edges]]
        best[target[edges[better]]] = total[better]
        back[target[edges[better]]] = edges[better]

    # Follow the best edges back from all ends together.
    at, who, steps = ends + np.arange(len(parts)), np.arange(len(parts)), []
    first = ends - lengths + np.arange(len(parts))
    while len(who):
        edge = back[at]
        steps.append((who, edge))
        at = node[edge]
        going = at > first[who]
        at, who = at[going], who[going]
    who, edge = (np.concatenate(x)[::-1] for x in zip(*steps, strict=True))
    edge = edge[np.argsort(who, kind="stable")]
    repeats = np.where(ids[edge] >= 0, 1, size[edge])
    out = np.repeat(ids[edge], repeats).astype(np.int32)
    offset = np.arange(len(out)) - np.repeat(repeats.cumsum() - repeats, repeats)
    fallback = out < 0
    out[fallback] = model.byte_ids[data[np.repeat(starts[source[edge]], repeats) + offset][fallback]]
    cuts = np.bincount(np.repeat(part[source[edge]], repeats), minlength=len(parts)).cumsum()[:-1] if len(parts) else []
    return [x.tobytes() for x in np.split(out, cuts)]


class PieceEncoder:
    """Encodes texts; remembers the pieces of up to ``memory`` distinct parts, searched ``at_once`` at a time."""

    def __init__(self, model: PieceModel, memory: int = 200_000, at_once: int = 10_000):
        self.model, self.memory, self.at_once, self.known = model, memory, at_once, {}
        self.find = re.compile(model.parts, re.DOTALL).findall

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.find((MARKER + t).replace(" ", MARKER)) if t else [] for t in texts]
        needed = set().union(*split)
        if len(self.known) + len(needed) > self.memory:
            self.known = {}
        new = [p for p in needed if p not in self.known]
        for i in range(0, len(new), self.at_once):
            parts_now = new[i : i + self.at_once]
            self.known.update(zip(parts_now, best_pieces(parts_now, self.model), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]


def decode(ids: np.ndarray, surfaces: list[bytes]) -> str:
    text = b"".join(map(surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(MARKER, " ")
    return text[1:] if text.startswith(" ") else text


def encode_slice(texts: pa.Array, encoder: PieceEncoder) -> pa.Array:
    part = texts.to_pylist()
    ids = encoder.encode([t or "" for t in part])
    same = [None if t is None else decode(x, encoder.model.surfaces) == t for t, x in zip(part, ids, strict=True)]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=texts.is_null())
    return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["piece_ids", "round_trip"])


def encode_batches(batches: Iterator[pa.Array], encoder: PieceEncoder, batch_chars: int) -> Iterator[pa.Array]:
    """Pieces of all texts in order, in arrays for about ``batch_chars`` characters, however long the batches are."""
    for texts in batches:
        sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        for s in slices_of(sizes, batch_chars):
            yield encode_slice(texts.slice(s.start, s.stop - s.start), encoder)


def encode_pieces(docs: DataFrame, model: PieceModel, text_col: str = "text", batch_chars: int = 200_000) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``round_trip``: whether decoding the ids gives
    back the text.  Columns of these names are replaced."""
    shared = Shared(docs.sparkSession, model)

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches, PieceEncoder(shared.value), batch_chars)

    encoded = docs.withColumn("__pieces", encode(F.col(text_col)))
    return encoded.withColumns({
        "piece_ids": F.col("__pieces.piece_ids"), "n_pieces": F.size("__pieces.piece_ids"),
        "round_trip": F.col("__pieces.round_trip")}).drop("__pieces")


def decode_pieces(rows: DataFrame, model: PieceModel, ids_col: str = "piece_ids", out_col: str = "text") -> DataFrame:
    """``rows`` with the text of their piece ids in ``out_col``."""
    surfaces = rows.sparkSession.sparkContext.broadcast(model.surfaces)

    @F.pandas_udf("string")
    def restore(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else decode(np.asarray(x), surfaces.value))

    return rows.withColumn(out_col, restore(F.col(ids_col)))
