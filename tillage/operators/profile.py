"""Missing-value profiles and per-column medians of wide tables.

All per-column statistics come from one aggregate over the table (one scan, partial aggregation on
every task), never one Spark job per column.  Expressions are emitted as SQL text (see
``tillage.functions.sqltext``) because these tables have hundreds of columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions.columns import column_types
from tillage.functions.sqltext import clean_value_sql, ident, is_missing_sql, literal


def missing_by_column(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, ordinal, missing_cnt)``: rows that are NULL (or NaN in floating columns).

    ``ordinal`` is the 1-based position in ``df``.  One aggregate computes every count, and the
    single result row is turned into one row per column.
    """
    types = column_types(df)
    position = {c: i + 1 for i, c in enumerate(types)}
    names = list(cols) if cols is not None else list(types)
    entries = ",".join(
        f"named_struct('column_name', {literal(c)}, 'ordinal', {position[c]}, "
        f"'missing_cnt', count_if({is_missing_sql(c, types[c])}))"
        for c in names)
    return df.select(F.expr(f"inline(array({entries}))"))


def missing_by_row(df: DataFrame, keep: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Per row, the number of missing cells among ``cols`` (default: all columns); no shuffle."""
    types = column_types(df)
    names = list(cols) if cols is not None else list(types)
    flags = ",".join(f"IF({is_missing_sql(c, types[c])}, 1, NULL)" for c in names)
    return df.select(*keep, F.expr(f"size(array_compact(array({flags})))").alias("missing_cnt"))


def _check_counts(stats_rows) -> None:
    empty = sorted(r["column_name"] for r in stats_rows if r["n_values"] == 0)
    if empty:
        raise ValueError(f"cannot fit a median: no non-missing values in column(s) {', '.join(empty)}")


def fit_medians_approx(df: DataFrame, cols: Sequence[str], relative_error: float = 0.001) -> DataFrame:
    """Approximate median per column in one pass: ``(column_name, n_values, median)``.

    The median is an observed value whose rank is within ``relative_error * n_values`` of
    ``ceil(n_values / 2)``.  ``relative_error = 0`` gives the exact lower median.  A column
    without any value raises an error naming it.
    """
    if relative_error <= 0:
        return fit_medians_exact(df, cols)
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    types = column_types(df)
    entries = ",".join(
        f"named_struct('column_name', {literal(c)}, "
        f"'n_values', count({clean_value_sql(c, types[c])}), "
        f"'median', CAST(percentile_approx(CAST({clean_value_sql(c, types[c])} AS DOUBLE), 0.5, {accuracy}) AS DOUBLE))"
        for c in cols)
    # One row per column: bounded by the column count, so it is materialised on the driver.
    rows = df.select(F.expr(f"inline(array({entries}))")).collect()
    _check_counts(rows)
    return df.sparkSession.createDataFrame(rows, "column_name string, n_values long, median double")


def fit_medians_exact(df: DataFrame, cols: Sequence[str], accuracy: int = 10000, default: float | None = None) -> DataFrame:
    """Exact lower median per column: the smallest m with at least half the values <= m.

    Distributed selection that never holds a whole column in one task: one pass finds, per column,
    the value count and an approximate bracket around the middle rank; a second pass counts values
    below the bracket and the distinct values inside it (a small share of the column), and a window
    over the bracketed values picks the exact one.  Columns whose bracket missed the middle rank
    are recomputed with an open bracket.  A column without any value gets ``default``; without a
    default it raises an error naming it.
    """
    cols = list(cols)
    spread = min(0.5, 3.0 / accuracy)
    types = column_types(df)
    entries = ",".join(
        f"named_struct('column_name', {literal(c)}, "
        f"'n_values', count({clean_value_sql(c, types[c])}), "
        f"'b', percentile_approx(CAST({clean_value_sql(c, types[c])} AS DOUBLE), "
        f"array({0.5 - spread}, {0.5 + spread}), {accuracy}))"
        for c in cols)
    # One row per column (bounded by the column count): materialise it once on the driver.
    rows = (df.select(F.expr(f"inline(array({entries}))"))
            .select("column_name", "n_values", F.col("b")[0].cast("double").alias("lo"),
                    F.col("b")[1].cast("double").alias("hi"))
            .collect())
    if default is None:
        _check_counts(rows)
    empty = [(r["column_name"], 0, default) for r in rows if not r["n_values"]]
    rows = [r for r in rows if r["n_values"]]
    spark = df.sparkSession
    schema = "column_name string, n_values long, lo double, hi double"
    result = _select_in_bracket(df, cols, types, spark.createDataFrame(rows, schema))
    found = result.where("median IS NOT NULL").collect()
    missed = sorted({r["column_name"] for r in rows} - {r["column_name"] for r in found})
    if missed:
        open_rows = [(r["column_name"], r["n_values"], float("-inf"), float("inf"))
                     for r in rows if r["column_name"] in missed]
        found += _select_in_bracket(df, missed, types, spark.createDataFrame(open_rows, schema)).collect()
    return spark.createDataFrame([(r["column_name"], r["n_values"], r["median"]) for r in found] + empty,
                                 "column_name string, n_values long, median double")


def _select_in_bracket(df: DataFrame, cols: Sequence[str], types: dict, stats: DataFrame) -> DataFrame:
    pairs = ",".join(
        f"named_struct('column_name', {literal(c)}, 'value', CAST({clean_value_sql(c, types[c])} AS DOUBLE))"
        for c in cols)
    values = df.select(F.expr(f"inline(array({pairs}))")).where("value IS NOT NULL")
    # The statistics table has one row per column, so broadcasting it is bounded.
    joined = values.join(F.broadcast(stats), "column_name")
    side = F.when(F.col("value") < F.col("lo"), -1).when(F.col("value") > F.col("hi"), 1).otherwise(0)
    grouped = (joined
               .select("column_name", "n_values", side.alias("side"),
                       F.when(side == 0, F.col("value")).alias("value"))
               .groupBy("column_name", "n_values", "side", "value")
               .agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("column_name").orderBy("side", "value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = grouped.withColumn("cum", F.sum("cnt").over(w))
    target = F.ceil(F.col("n_values") / 2)
    hit = ranked.where((F.col("cum") >= target) & (F.col("cum") - F.col("cnt") < target))
    return hit.select("column_name", "n_values", F.when(F.col("side") == 0, F.col("value")).alias("median"))
