"""Transaction-table profiling, medians and the model-ready recipe."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillage.operators import prep, profile
from tillage.plans import transactions
from helpers import duck, same_rows


def test_missing_profile_matches_sql(spark, sf001):
    got = transactions.transaction_missing_profile(spark, sf001).collect()
    assert len(got) == 402
    assert same_rows(got, duck(sf001, transactions.MISSING_PROFILE_SQL))


def test_missing_by_row_matches_sql(spark, sf001):
    got = transactions.transaction_missing_by_row(spark, sf001).collect()
    assert same_rows(got, duck(sf001, transactions.MISSING_BY_ROW_SQL))


def test_exact_medians_match_sql(spark, sf001):
    got = transactions.transaction_medians_exact(spark, sf001).collect()
    assert len(got) == 353
    assert same_rows(got, duck(sf001, transactions.MEDIANS_EXACT_SQL))


def test_approx_medians_within_rank_error(spark, sf001):
    df = spark.read.parquet(f"{sf001}/card_txn.parquet")
    got = {r["column_name"]: r for r in transactions.transaction_medians_approx(spark, sf001).collect()}
    pdf = df.select(*prep.IMPUTED_COLUMNS[:40]).toPandas()
    for c in prep.IMPUTED_COLUMNS[:40]:
        values = pdf[c].dropna().sort_values().tolist()
        n, m = len(values), got[c]["median"]
        assert got[c]["n_values"] == n and m in values
        lo_rank, hi_rank = values.index(m) + 1, len(values) - values[::-1].index(m)
        target = -(-n // 2)
        assert lo_rank - 0.001 * n <= target <= hi_rank + 0.001 * n


def test_hand_worked_impute_and_indicator(spark):
    # Values 1, 2, 3, 4, NULL, NaN: indicators flag only NULL, and both gaps get the lower median 2.
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None, float("nan")])],
                               "id int, x double")
    med = profile.fit_medians_exact(df, ["x"]).collect()[0]
    assert (med["n_values"], med["median"]) == (4, 2.0)
    out = prep.prepare_transactions(df, {"x": med["median"]}, tristate=(), flags=()).orderBy("id").collect()
    assert [r["x_indicator"] for r in out] == [0, 0, 0, 0, 1, 0]
    assert [r["x_imputed"] for r in out] == [1.0, 2.0, 3.0, 4.0, 2.0, 2.0]


def test_all_missing_column_names_it(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, empty_col double")
    with pytest.raises(ValueError, match="empty_col"):
        profile.fit_medians_exact(df, ["empty_col"])
    with pytest.raises(ValueError, match="empty_col"):
        profile.fit_medians_approx(df, ["empty_col"])


def test_tristate_and_flags(spark):
    df = spark.createDataFrame([("T", "true"), ("F", "false"), ("t", "True"), (None, "untrue"), (" T", None)],
                               "m1 string, card2_indicator string")
    out = prep.prepare_transactions(df, {}).collect()
    assert [(r.m1_indicator, r.m1_T, r.m1_F) for r in out] == [(0, 1, 0), (0, 0, 1), (1, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert [r.card2_indicator for r in out] == ["1", "0", "True", "un1", None]


def test_prepare_transactions_shape(spark, sf001):
    out = transactions.prepare_transactions(spark, sf001)
    assert len(out.columns) == 402 + 8 * 2 + 353
    imputed = [f"{c}_imputed" for c in prep.IMPUTED_COLUMNS[:20]]
    assert out.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in imputed)).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/card_txn.parquet").count()


def test_exact_median_survives_ties_and_negative(spark):
    rows = [(float(v),) for v in [-5, -5, -5, 3, 3, 7, 9, 9]]
    df = spark.createDataFrame(rows, "x double")
    assert profile.fit_medians_exact(df, ["x"]).collect()[0]["median"] == 3.0
    assert profile.fit_medians_exact(df.where(F.col("x") < 0), ["x"]).collect()[0]["median"] == -5.0
