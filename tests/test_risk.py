"""The fraud training set against reference SQL, on regular and on odd rows."""

from __future__ import annotations

import duckdb
import pytest

from helpers import duck, same_rows
from tillage.plans import identity, risk


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_training_set_matches_sql(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    risk.write_risk_training_set(spark, base, scratch)
    identity.identity_risk_prep(spark, base).write.parquet(f"{scratch}/identities")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_txn AS FROM read_parquet('{base}/card_txn.parquet')")
    con.execute(f"CREATE VIEW identities AS FROM read_parquet('{scratch}/identities/*.parquet')")
    written = spark.read.parquet(f"{scratch}/training_set").collect()
    assert same_rows(written, con.execute(risk.TRAINING_SET_SQL).fetchall())
    assert spark.read.parquet(f"{scratch}/medians").count() == 353


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_card_history_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    rounded = lambda rows: [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows]
    assert same_rows(rounded(risk.card_history_features(spark, base).collect()), rounded(duck(base, risk.CARD_HISTORY_SQL)))
