"""Delimited text delivered as line tables ``(file_name, line_no, line)``.

Two load styles:

* ``load_positional``: warehouse-style bulk load.  Fields map to a fixed schema by position, one
  header line per file is skipped, short rows are padded with NULL, and rows that are too long or
  hold a value that does not parse as its column's type are set aside with a reason.
* ``read_by_header``: each file's own header names its columns, so files with reordered or missing
  columns line up by name.

Both split lines with the built-in ``split`` (no quoting, as the loads specify) and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING_TYPES = {"string"}


def _field(arr: Column, i: int) -> Column:
    """The i-th field (0-based); beyond the end gives NULL, and an empty field is NULL."""
    return F.nullif(F.get(arr, i), F.lit(""))


def load_positional(
    lines: DataFrame,
    schema: Sequence[tuple[str, str]],
    sep: str = ",",
    header_lines: int = 1,
    keep: Sequence[str] = ("file_name", "line_no"),
) -> tuple[DataFrame, DataFrame]:
    """Parse line rows into ``schema`` by position.  Returns ``(accepted, rejected)``.

    ``accepted`` has ``keep`` then the schema columns; ``rejected`` has ``keep``, ``line`` and
    ``reason`` (``too_many_fields`` or ``bad_value:<column>``).  Empty lines are skipped, as are the
    first ``header_lines`` lines of every file.
    """
    body = lines.where((F.col("line_no") > header_lines) & (F.col("line") != ""))
    arr = F.split(F.col("line"), _regex_literal(sep), -1)
    parsed = body.select(*keep, "line", arr.alias("_f"))
    typed: list[Column] = []
    reasons: list[Column] = [F.when(F.size("_f") > len(schema), F.lit("too_many_fields"))]
    for i, (name, dtype) in enumerate(schema):
        raw = _field(F.col("_f"), i)
        if dtype in _STRING_TYPES:
            typed.append(raw.alias(name))
        else:
            value = raw.try_cast(dtype)
            typed.append(value.alias(name))
            reasons.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_value:{name}")))
    staged = parsed.select(*keep, "line", F.coalesce(*reasons).alias("reason"), *typed)
    accepted = staged.where(F.col("reason").isNull()).select(*keep, *[n for n, _ in schema])
    rejected = staged.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return accepted, rejected


def read_by_header(
    lines: DataFrame,
    columns: Sequence[str],
    sep: str = ",",
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Text fields of ``columns`` aligned by each file's header (line 1); absent columns are NULL.

    The header table has one row per file.  It is joined back on ``file_name``; adaptive execution
    broadcasts it when its measured size is small and splits skewed files otherwise.
    """
    pattern = _regex_literal(sep)
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.transform(F.split(F.col("line"), pattern, -1), lambda h: F.trim(h)).alias("_h")))
    data = (lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
            .select(*keep, F.split(F.col("line"), pattern, -1).alias("_f")))
    joined = data.join(headers, "file_name")
    fields = [F.nullif(F.get(F.col("_f"), F.array_position(F.col("_h"), c).cast("int") - 1), F.lit("")).alias(c)
              for c in columns]
    return joined.select(*keep, *fields)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)
