"""A fraud model trained on earlier card transactions and tested on later ones, saved with all that scoring needs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.operators import metrics, prep, profile
from tillage.plans import identity, risk
from tillage.session import job_folder
from tillage.tables import read_table

DAY = 86_400
CATEGORIES = ["devicetype", "device", "proxy_indicator"]
N_NUMBERS = 2 * len(prep.IMPUTED_COLUMNS) + 3 * len(prep.TRISTATE_COLUMNS) + 2  # see model_input
SCORES = "transactionid long, transactiondt long, isfraud int, fraud_score double"


def time_cut(rows: DataFrame, time: str, percent: int = 80) -> int | None:
    """The smallest time by which at least ``percent`` of the rows lie; None without rows.

    The day is found first and then the second, so the driver sees one count a day and one for each second of a day.
    """

    def reach(counts: list, before: int, wanted: int) -> tuple[int, int]:
        for at, n in sorted(map(tuple, counts)):
            if (before + n) * 100 >= wanted:
                return at, before
            before += n
        raise AssertionError("the counts do not add up to the rows")

    day = F.floor(F.col(time) / DAY)
    days = rows.groupBy(day.alias("day")).count().collect()
    if not days:
        return None
    wanted = percent * sum(r["count"] for r in days)
    last_day, before = reach(days, 0, wanted)
    return reach(rows.where(day == last_day).groupBy(time).count().collect(), before, wanted)[0]


def model_input(examples: DataFrame) -> DataFrame:
    """``examples`` with all numbers in the vector ``numbers``; a missing amount counts as 0."""
    amount = F.coalesce(F.nanvl("transactionamt", F.lit(0.0)), F.lit(0.0))
    parts = [F.col("features"), *(F.transform(c, lambda x: x.cast("double")) for c in ("missing", "flags")), F.array(amount, F.col("has_identity").cast("double"))]
    return examples.withColumn("numbers", array_to_vector(F.concat(*parts)))


def log_loss(margin: Column, label: Column) -> Column:
    """Logistic loss; also defined for the infinite margins of a model that saw one class only."""
    wrong = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def score_transactions(spark: SparkSession, release_dir: str, txns: DataFrame, identities: DataFrame) -> DataFrame:
    """Fraud probabilities of new transactions by a saved release, which brings its own medians."""
    medians = {r["column_name"]: r["median"] for r in spark.read.parquet(f"{release_dir}/medians").collect()}
    return score_examples(PipelineModel.load(f"{release_dir}/model"), risk.training_rows(txns, identities, medians)).drop("margin")


def score_examples(model: PipelineModel, examples: DataFrame) -> DataFrame:
    second = lambda column: vector_to_array(F.col(column))[1]
    return model.transform(model_input(examples)).select(
        "transactionid", "transactiondt", "isfraud", second("probability").alias("fraud_score"), second("rawPrediction").alias("margin"))


def release_fraud_model(txns: DataFrame, identities: DataFrame, out_dir: str, strength: float = 0.01) -> DataFrame:
    """Trains on the earliest 80% of the transactions and returns the scores of all later ones.

    ``out_dir`` gets the ``medians`` of the training examples, the ``examples``, the ``model``, the test
    ``scores`` as the reloaded model gives them, and a ``report`` with the loss of both parts and the AUC.
    The model is a logistic regression with ``strength`` as its L2 penalty.  Rows that repeat a
    transaction count once.  Without transactions there is nothing to save and no scores.
    """
    spark = txns.sparkSession
    columns = ["isfraud", "transactiondt", "transactionamt", *prep.IMPUTED_COLUMNS, *prep.TRISTATE_COLUMNS]
    once = txns.select("transactionid", F.struct(*columns).alias("row")).dropDuplicates(["transactionid"]).select("transactionid", "row.*")
    once.write.mode("errorifexists").parquet(f"{out_dir}/transactions")
    once = spark.read.schema(once.schema).parquet(f"{out_dir}/transactions")
    cut = time_cut(once, "transactiondt")
    if cut is None:
        return spark.createDataFrame([], SCORES)

    profile.fit_medians_exact(once.where(F.col("transactiondt") <= cut), prep.IMPUTED_COLUMNS, default=0.0).write.parquet(f"{out_dir}/medians")
    medians = {r["column_name"]: r["median"] for r in spark.read.parquet(f"{out_dir}/medians").collect()}
    risk.with_identity(risk.filled_features(once, medians), identities).write.parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    train, test = examples.where(F.col("transactiondt") <= cut), examples.where(F.col("transactiondt") > cut)

    stages = [VectorSizeHint(inputCol="numbers", size=N_NUMBERS),
              FeatureHasher(inputCols=CATEGORIES, outputCol="categories", numFeatures=256),
              VectorAssembler(inputCols=["numbers", "categories"], outputCol="vector"),
              LogisticRegression(featuresCol="vector", labelCol="isfraud", regParam=strength, maxIter=50)]
    Pipeline(stages=stages).fit(model_input(train)).write().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")

    score_examples(model, test).write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    mean_loss = F.avg(log_loss(F.col("margin"), F.col("isfraud")))
    share = F.avg("isfraud")
    report = (metrics.auc_exact(scores, "fraud_score", "isfraud").select(F.col("auc").alias("test_auc"))
              .crossJoin(scores.agg(F.count(F.lit(1)).alias("n_test"), mean_loss.alias("test_log_loss")))
              .crossJoin(score_examples(model, train).agg(F.count(F.lit(1)).alias("n_train"), share.alias("train_fraud_share"), mean_loss.alias("train_log_loss"))))
    report.withColumn("cut", F.lit(cut)).write.parquet(f"{out_dir}/report")
    return scores.drop("margin")


def fraud_model_release(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A release over all card transactions; returns the scores of its test examples."""
    return release_fraud_model(read_table(spark, base_dir, "card_txn"), identity.identity_risk_prep(spark, base_dir), out_dir or job_folder(spark, "fraud-model"))
