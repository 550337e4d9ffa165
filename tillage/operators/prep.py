"""Table preparation: flag encodings, missing-value indicators, imputation and whole-table recipes.

Every recipe is a single projection over the input, so the optimizer fuses it with the scan and
no column is read twice however many columns are rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions.columns import clean_value, column_types, flags_to_binary, is_missing, keyword_bucket
from tillage.functions.sqltext import clean_value_sql, ident

# Device keywords for the identity table, in priority order: the first one contained in the
# device text wins, whatever its position in the text.
DEVICE_KEYWORDS = (
    "ios", "huawei", "htc", "lg", "lenovo", "macos", "moto", "samsung", "sm", "trident", "windows", "rv",
)

# Flag columns of the transaction table encoded as indicator / T / F (m4 holds other codes).
TRISTATE_COLUMNS = ("m1", "m2", "m3", "m5", "m6", "m7", "m8", "m9")

# Numeric transaction columns that receive a missing indicator and a median fill.
IMPUTED_COLUMNS = tuple([f"d{i}" for i in range(2, 16)] + [f"v{i}" for i in range(1, 340)])

# Upstream true/false indicator columns rewritten to 1/0.
TRANSACTION_FLAG_COLUMNS = (
    "p_emaildomain_indicator", "r_emaildomain_indicator", "m4_indicator", "card2_indicator",
    "card5_indicator", "addr1_indicator", "addr2_indicator", "dist1_indicator",
)
IDENTITY_FLAG_COLUMNS = tuple(
    [f"id_{i:02d}_indicator" for i in (5, 6, 7, 8, 9, 10, 13, 14, 17, 18, 19, 20)] + ["proxy_indicator"]
)
IDENTITY_PARTITION_COLUMNS = tuple(f"partition_{i}" for i in range(5))


def tristate_columns(name: str, levels: Sequence[str] = ("T", "F")) -> list[Column]:
    """``x_indicator`` (1 unless exactly one of the levels), then one 0/1 column per level."""
    c = F.col(name)
    known = c.isin(list(levels))
    out = [F.when(known, 0).otherwise(1).alias(f"{name}_indicator")]
    out += [F.when(c == lvl, 1).otherwise(0).alias(f"{name}_{lvl}") for lvl in levels]
    return out


def encode_tristate(df: DataFrame, cols: Sequence[str], levels: Sequence[str] = ("T", "F")) -> DataFrame:
    """Replace each flag column by its indicator and one-hot level columns (NULL counts as unknown)."""
    targets = set(cols)
    out: list[Column] = []
    for name in df.columns:
        out += tristate_columns(name, levels) if name in targets else [F.col(name)]
    return df.select(*out)


def missing_indicator(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``x_indicator`` = 1 where ``x`` is NULL, else 0 (NaN is a value here)."""
    return df.withColumns({f"{c}_indicator": F.col(c).isNull().cast("int") for c in cols})


def impute(df: DataFrame, fills: Mapping[str, float], drop_source: bool = True) -> DataFrame:
    """Add ``x_imputed`` = x with NULL and NaN replaced by ``fills[x]``; optionally drop ``x``."""
    types = column_types(df)
    added = {f"{c}_imputed": F.coalesce(clean_value(types, c), F.lit(v).cast(types[c]))
             for c, v in fills.items()}
    out = df.withColumns(added)
    return out.drop(*fills.keys()) if drop_source else out


def binary_flags(df: DataFrame, cols: Sequence[str], as_int: bool = False) -> DataFrame:
    """Rewrite true/false text flags to 1/0 in place (see ``flags_to_binary``)."""
    return df.withColumns({c: flags_to_binary(F.col(c), as_int) for c in cols})


def bucket_keywords(df: DataFrame, col: str, keywords: Sequence[str] = DEVICE_KEYWORDS) -> DataFrame:
    """Replace free text by the first listed keyword it contains, else NULL."""
    return df.withColumn(col, keyword_bucket(F.col(col), keywords))


def prune_columns(df: DataFrame, drop: Sequence[str] = (), keep: Sequence[str] | None = None) -> DataFrame:
    out = df.drop(*drop)
    return out.select(*keep) if keep is not None else out


def prepare_transactions(
    df: DataFrame,
    medians: Mapping[str, float],
    tristate: Sequence[str] = TRISTATE_COLUMNS,
    flags: Sequence[str] = TRANSACTION_FLAG_COLUMNS,
) -> DataFrame:
    """Model-ready transaction table in one projection.

    Flag columns become indicator/T/F triples, every imputed column becomes an indicator
    (NULL only) plus a median-filled copy (NULL and NaN filled), and true/false indicator
    columns become 1/0 text.  Other columns pass through in place.  The projection is emitted as
    SQL text because it spans hundreds of columns.
    """
    tri, flagset = set(tristate), set(flags)
    types = column_types(df)
    out: list[str] = []
    for name, dtype in types.items():
        c = ident(name)
        if name in tri:
            out += [f"IF({c} IN ('T', 'F'), 0, 1) AS {ident(name + '_indicator')}",
                    f"IF({c} <=> 'T', 1, 0) AS {ident(name + '_T')}",
                    f"IF({c} <=> 'F', 1, 0) AS {ident(name + '_F')}"]
        elif name in medians:
            fill = "NULL" if medians[name] is None else repr(float(medians[name]))
            out += [f"CAST({c} IS NULL AS INT) AS {ident(name + '_indicator')}",
                    f"coalesce({clean_value_sql(name, dtype)}, CAST({fill} AS {dtype})) AS {ident(name + '_imputed')}"]
        elif name in flagset:
            out.append(f"regexp_replace(regexp_replace(CAST({c} AS STRING), 'true', '1'), 'false', '0') AS {c}")
        else:
            out.append(c)
    return df.selectExpr(*out)


def prepare_identity(df: DataFrame, flags: Sequence[str] = IDENTITY_FLAG_COLUMNS,
                     partitions: Sequence[str] = IDENTITY_PARTITION_COLUMNS) -> DataFrame:
    """Processed identity table: device keyword, 1/0 indicators, partition columns dropped."""
    flagset = set(flags)
    out = []
    for name in df.columns:
        if name in partitions:
            continue
        if name == "deviceinfo":
            out.append(keyword_bucket(F.col(name), DEVICE_KEYWORDS).alias(name))
        elif name in flagset:
            out.append(flags_to_binary(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def missing_flags(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    types = column_types(df)
    return [is_missing(types, c) for c in cols]
