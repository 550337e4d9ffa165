"""The fraud model: its split and medians against plain counts, its loss, and scoring with the saved release."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillage.operators import prep
from tillage.plans import fraud_model, identity
from tillage.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_release(spark, request, folder, scratch):
    base, out = request.getfixturevalue(folder), f"{scratch}/release"
    scores = {r["transactionid"]: r for r in fraud_model.fraud_model_release(spark, base, out).collect()}
    txns = read_table(spark, base, "card_txn")
    rows = {r["transactionid"]: r for r in txns.select("transactionid", "transactiondt", "isfraud", "v5").collect()}
    times = sorted(r["transactiondt"] for r in rows.values())
    cut = times[-(-len(times) * 4 // 5) - 1]
    assert set(scores) == {i for i, r in rows.items() if r["transactiondt"] > cut}
    assert all(0 <= r["fraud_score"] <= 1 and r["isfraud"] == rows[i]["isfraud"] for i, r in scores.items())

    known = sorted(r["v5"] for r in rows.values() if r["transactiondt"] <= cut and r["v5"] is not None and not math.isnan(r["v5"]))
    medians = {r["column_name"]: r["median"] for r in spark.read.parquet(f"{out}/medians").collect()}
    assert medians["v5"] == known[(len(known) - 1) // 2] and len(medians) == len(prep.IMPUTED_COLUMNS)

    report = spark.read.parquet(f"{out}/report").first()
    share = report["train_fraud_share"]
    assert report["train_log_loss"] < -share * math.log(share) - (1 - share) * math.log(1 - share)
    assert report["cut"] == cut and report["n_test"] == len(scores) and 0 <= report["test_auc"] <= 1

    again = fraud_model.score_transactions(spark, out, txns.where(F.col("transactiondt") > cut), identity.identity_risk_prep(spark, base)).collect()
    assert {r["transactionid"]: r["fraud_score"] for r in again} == pytest.approx({i: r["fraud_score"] for i, r in scores.items()})


def test_one_class_empty_features_and_no_rows(spark, sf001, scratch):
    few = read_table(spark, sf001, "card_txn").orderBy("transactionid").limit(20).withColumns({"isfraud": F.lit(0), "v5": F.lit(None).cast("double")})
    identities = identity.identity_risk_prep(spark, sf001)
    scores = fraud_model.release_fraud_model(few, identities, f"{scratch}/one").collect()
    assert scores and all(r["fraud_score"] == 0 for r in scores)
    assert spark.read.parquet(f"{scratch}/one/medians").where("column_name = 'v5'").first()["median"] == 0
    same_time = fraud_model.release_fraud_model(few.withColumn("transactiondt", F.lit(5).cast("long")), identities, f"{scratch}/same")
    assert same_time.count() == 0
    assert fraud_model.release_fraud_model(few.where("false"), identities, f"{scratch}/none").count() == 0
