"""Learned scores: default probability, behavioural segments and transaction anomalies.

Features are built per customer with grouped aggregations (partial
aggregation absorbs the busiest customer) and joined on ID; model fitting
and scoring use Spark ML, which trains on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.text import as_number, clean_text, is_finite_number
from riskbeam.sources.storage import stored

# Customers whose ID is divisible by this number are held out of training.
HOLDOUT_MODULUS = 5


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _missing(c: Column) -> Column:
    return F.when(c.isNull(), 1.0).otherwise(0.0)


def customer_features(customers: DataFrame, balances: DataFrame) -> DataFrame:
    """Numeric features per customer ID from demographics and balances (never the flags).

    Repeated deliveries of a customer are averaged; balances rows are summed.
    Missing values become 0 with a missing-indicator column.
    """
    age = F.when(is_finite_number("AGE_IN_YEARS"), F.abs(as_number("AGE_IN_YEARS")))
    demo = customers.filter(F.col("ID").isNotNull()).groupBy("ID").agg(
        F.avg("AMT_INCOME_TOTAL").alias("income"),
        F.avg(age).alias("age"),
        F.avg("AGE_IN_DAYS").alias("age_days"),
        F.avg(F.when(F.col("DAYS_EMPLOYED") == 365243, None).otherwise(F.col("DAYS_EMPLOYED"))).alias("employed_days"),
        F.avg(F.when(F.col("DAYS_EMPLOYED") == 365243, 1.0).otherwise(0.0)).alias("not_employed"),
        F.avg("CNT_CHILDREN").alias("children"),
        F.avg("CNT_FAM_MEMBERS").alias("family"),
        F.avg(F.when(clean_text("FLAG_OWN_CAR") == "Y", 1.0).otherwise(0.0)).alias("own_car"),
        F.avg(F.when(clean_text("FLAG_OWN_REALTY") == "Y", 1.0).otherwise(0.0)).alias("own_realty"),
        F.avg(F.when(clean_text("CODE_GENDER") == "F", 1.0).otherwise(0.0)).alias("female"),
    )
    money = balances.filter(F.col("ID").isNotNull()).groupBy("ID").agg(
        F.sum("FD_AMT").alias("fd"),
        F.sum("RD_BALANCE").alias("rd"),
        F.sum("SB_CURRENT_BALANCE").alias("sb"),
        F.sum("SB_QUARTELY_BALANCE").alias("sb_avg"),
        F.sum("OD_CURRENT_OUTSTANDING").alias("od"),
        F.sum("OD_LIMIT").alias("od_limit"),
        F.sum("PERSONAL_LOAN_BALANCE").alias("loan"),
        F.count(F.lit(1)).alias("balance_rows"),
    )
    j = demo.join(money, "ID", "full_outer")
    numeric = [c for c in j.columns if c != "ID"]
    return j.select(
        "ID",
        *[_num(F.col(c)).alias(c) for c in numeric],
        *[_missing(F.col(c)).alias(f"{c}_missing") for c in ["income", "age", "sb", "employed_days"]],
        _num(F.col("sb") < 0).alias("negative_balance"),
        _num(F.when(F.col("od_limit") > 0, F.col("od") / F.col("od_limit"))).alias("od_use"),
    )


def default_labels(flags: DataFrame) -> DataFrame:
    """1 if every readable default flag of the ID says Y, 0 if every one says N; else no label."""
    flag = clean_text("FLAG_LOAN_DEFAULT")
    return (
        flags.filter(F.col("ID").isNotNull() & flag.isin("Y", "N"))
        .groupBy("ID")
        .agg(F.min(flag).alias("lo"), F.max(flag).alias("hi"))
        .filter(F.col("lo") == F.col("hi"))
        .select("ID", F.when(F.col("hi") == "Y", 1.0).otherwise(0.0).alias("label"))
    )


def _feature_names(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("ID", "label")]


def train_default_model(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Logistic regression on scaled features, trained on labelled IDs outside the holdout."""
    train = features.join(labels, "ID").filter(F.col("ID") % HOLDOUT_MODULUS != 0)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_feature_names(features), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def score_default(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``p_default`` per ID: the model's probability of the positive class."""
    return model.transform(features).select("ID", vector_to_array(F.col("probability"))[1].alias("p_default"))


def segment_features(customers: DataFrame, balances: DataFrame, txns: DataFrame) -> DataFrame:
    """Per-customer behaviour: income, age, balances and transaction activity."""
    ids = customers.select("ID").filter(F.col("ID").isNotNull()).distinct()
    base = customer_features(customers, balances).join(ids, "ID", "left_semi").select(
        "ID", "income", "age", "sb", "fd", "rd", "od", "loan"
    )
    activity = txns.groupBy("ID").agg(
        F.count(F.lit(1)).cast("double").alias("txns"),
        F.sum("AMOUNT_MINOR").cast("double").alias("volume"),
        F.avg("AMOUNT_MINOR").alias("avg_amount"),
        F.count_distinct("CURRENCY").cast("double").alias("currencies"),
    )
    j = base.join(activity, "ID", "left")
    cols = [c for c in j.columns if c != "ID"]
    return j.select("ID", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols]).withColumn(
        "log_volume", F.log1p(F.greatest(F.col("volume"), F.lit(0.0)))
    ).withColumn("log_txns", F.log1p("txns"))


def segment_customers(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments on standardised behaviour features."""
    cols = [c for c in features.columns if c not in ("ID", "volume", "txns")]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    ).fit(features)
    return model.transform(features).select("ID", F.col("segment").cast("int"), "income", "age", "txns", "volume")


def anomaly_scores(txns: DataFrame) -> DataFrame:
    """How unusual each transaction is against its customer's own history.

    Per customer, currency and direction the mean and spread of log amounts
    are aggregated (partially, so the busiest customer is summed on every
    executor) and joined back; the score is the absolute z-score of the
    transaction's log amount. Histories of fewer than two rows score 0.
    """
    direction = clean_text("DIRECTION")
    logged = txns.select(
        "TXN_ID", "ID", "CURRENCY", direction.alias("dir"), "AMOUNT_MINOR", "TXN_TS",
        F.log1p(F.greatest(F.col("AMOUNT_MINOR"), F.lit(0))).alias("x"),
    )
    stats = logged.groupBy("ID", "CURRENCY", "dir").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd")
    )
    # A stored side lets Spark split a customer with very many transactions.
    j = logged.join(stored(stats, "txn-histories"), ["ID", "CURRENCY", "dir"])
    z = F.when((F.col("n") >= 2) & (F.col("sd") > 0), (F.col("x") - F.col("mean")) / F.col("sd")).otherwise(F.lit(0.0))
    return j.select(
        "TXN_ID", "ID", "CURRENCY", F.col("dir").alias("DIRECTION"), "AMOUNT_MINOR", "TXN_TS",
        F.col("n").alias("history_txns"), z.alias("z_score"), F.abs(z).alias("anomaly_score"),
    )
