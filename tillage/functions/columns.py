"""Generic column expressions: missing-value tests, keyword buckets, flag rewrites, seeded keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_types(df: DataFrame) -> dict[str, str]:
    """Column name to simple type name, fetched once (each ``df.schema`` call is a JVM round trip)."""
    return dict(df.dtypes)


def is_missing(types: dict[str, str], name: str) -> Column:
    """NULL, or NaN for floating-point columns.  Empty strings are values, not missing."""
    c = F.col(name)
    if types[name] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_value(types: dict[str, str], name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    c = F.col(name)
    if types[name] in ("double", "float"):
        return F.nanvl(c, F.lit(None).cast(types[name]))
    return c


def keyword_bucket(col: Column, keywords: Sequence[str]) -> Column:
    """First keyword of ``keywords`` contained in ``col`` (case-sensitive); list order wins.

    No match, or a NULL input, gives NULL.
    """
    expr = None
    for word in keywords:
        cond = col.contains(word)
        expr = F.when(cond, F.lit(word)) if expr is None else expr.when(cond, F.lit(word))
    return expr if expr is not None else F.lit(None).cast("string")


def flags_to_binary(col: Column, as_int: bool = False) -> Column:
    """Substring rewrite of 'true' to '1', then 'false' to '0'; other text is kept.

    'untrue' becomes 'un1', 'True' and NULL are unchanged, and the result stays a string
    unless ``as_int`` asks for a checked integer cast.
    """
    out = F.regexp_replace(F.regexp_replace(col.cast("string"), "true", "1"), "false", "0")
    return out.try_cast("int") if as_int else out


def seeded_key(seed: int | str, *parts: Column) -> Column:
    """Lower-case hex MD5 of ``seed:part1:part2...``: a reproducible, partition-independent order key."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def one_of(col: Column, values: Iterable[str]) -> Column:
    return col.isin(list(values))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]
