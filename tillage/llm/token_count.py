"""Exact token counts of whole texts, huge ones included.

Huge texts are encoded in overlapping chunks.  Two neighbouring chunks are spliced at a position in
their overlap where both have a token boundary that is proven stable: no piece of the vocabulary
holds the two characters around it, so no merge can ever cross it and the tokens on either side do
not depend on each other.  If an overlap has no such position, it is widened until it has one or the
text ends.  The sum over the chunks is the count that the tokenizer gives for the text as a whole.

Defined cases: NULL counts as the empty text, which has no tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.language_id import slices_by_length

MARKER = "▁"


def joined_pairs(tokenizer: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """Every two neighbouring characters of every piece."""
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()) if not tokenizer.is_byte(i))
    return frozenset(p[i : i + 2] for p in pieces for i in range(len(p) - 1))


def count_long_text(text: str, starts_of: Callable[[str], np.ndarray], pairs: frozenset[str], chunk: int, overlap: int) -> int:
    """Tokens of ``text``; ``starts_of`` gives the first character of every token of a text."""
    total, counted_to, begin = 0, 0, 0
    starts = starts_of(text[: chunk + overlap])
    while begin + chunk < len(text):
        following = begin + chunk
        width = overlap
        while True:
            end = min(following + width, len(text))
            if end > begin + chunk + overlap:  # the first try has these tokens already
                starts = starts_of(text[begin:end]) + begin
            after = starts_of(text[following : following + chunk + width]) + following
            common = np.intersect1d(starts[(starts > following) & (starts < end)], after)
            splice = next((int(i) for i in common if text[i - 1 : i + 1].replace(" ", MARKER) not in pairs), None)
            if splice is not None or end == len(text):
                break
            width *= 2
        if splice is None:  # the chunk reaches the end of the text, so nothing is left to splice
            break
        total += int(np.sum((starts >= counted_to) & (starts < splice)))
        counted_to, begin, starts = splice, following, after
        if width > overlap:
            starts = starts_of(text[begin : begin + chunk + overlap]) + begin
    return total + int(np.sum(starts >= counted_to))


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", out_col: str = "n_tokens",
                 chunk: int = 100_000, overlap: int = 1_000) -> DataFrame:
    """``docs`` with the number of tokens that the SentencePiece model gives each text, without
    begin or end tokens.  The model file is sent to the executors."""
    with open(model_path, "rb") as f:
        proto = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=proto.value)
        pairs = joined_pairs(tokenizer)

        def starts_of(text: str) -> np.ndarray:
            pieces = tokenizer.encode(text, return_type="proto").pieces
            ends = np.fromiter((len(p.surface) for p in pieces), np.int64, len(pieces)).cumsum()
            return np.r_[0, ends[:-1]] if len(ends) else ends

        for texts in batches:
            out = np.zeros(len(texts), np.int64)
            for s in slices_by_length(texts, 1_000_000):
                part = [t or "" for t in texts.iloc[s]]
                short = [t if len(t) <= chunk + overlap else "" for t in part]
                out[s] = [len(ids) for ids in tokenizer.encode(short, num_threads=1)]
                for i, t in enumerate(part):
                    if len(t) > chunk + overlap:
                        out[s.start + i] = count_long_text(t, starts_of, pairs, chunk, overlap)
            yield pd.Series(out)

    return docs.withColumn(out_col, count(F.col(text_col)))
