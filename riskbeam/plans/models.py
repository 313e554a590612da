"""Model jobs: default probability, customer segments and transaction anomaly scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import models
from riskbeam.operators import transactions as tx
from riskbeam.sources.storage import join_path, new_work_dir
from riskbeam.sources.tables import read_table


def default_risk_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the default flag, save the model, and score every customer with flags.

    The model is saved under ``model_dir`` (by default a fresh folder in the
    shared checkpoint folder) and loaded back for scoring, as a later run
    would. IDs divisible by 5 never reach training.
    """
    customers = read_table(spark, tables_dir, "customer_details")
    balances = read_table(spark, tables_dir, "loan_balances")
    flags = read_table(spark, tables_dir, "loan_details")
    features = models.customer_features(customers, balances)
    model = models.train_default_model(features, models.default_labels(flags))
    path = join_path(model_dir or new_work_dir(spark, "default-model"), "model")
    model.save(path)
    scorer = PipelineModel.load(path)
    wanted = (
        customers.select("ID").filter(F.col("ID").isNotNull()).distinct()
        .join(flags.select("ID").filter(F.col("ID").isNotNull()).distinct(), "ID", "left_semi")
    )
    return models.score_default(scorer, features.join(wanted, "ID", "left_semi"))


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Behavioural segments of customers by income, age, balances and activity."""
    features = models.segment_features(
        read_table(spark, tables_dir, "customer_details"),
        read_table(spark, tables_dir, "loan_balances"),
        tx.dedup(read_table(spark, tables_dir, "account_txns"), "ID", "CURRENCY", "AMOUNT_MINOR"),
    )
    return models.segment_customers(features, k)


def txn_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction scored against its customer's own history."""
    txns = read_table(spark, tables_dir, "account_txns")
    return models.anomaly_scores(tx.dedup(txns, "ID", "CURRENCY", "DIRECTION", "AMOUNT_MINOR", "TXN_TS"))
