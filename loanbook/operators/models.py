"""Learned risk scores: probability of going past 30 days, and next-month bands.

The portfolio-at-risk model is a Spark ML pipeline (logistic regression over
one-hot encoded categories and scaled numbers), trained and applied on the
executors.  Features are facts known at disbursement only - the loan's terms
and date, its branch's region and its borrower's age, gender and risk
segment - never repayment data.  An unregularised logistic regression with an
intercept matches its mean prediction to the base rate on the data it was
fitted on, which keeps the scores calibrated for pricing and provisioning.

The bucket forecast is a first-order Markov chain: month-end to month-end
transition frequencies (a 5 x 5 table) are estimated from the book's own
history and applied to each loan's latest band.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.bands import PAR_DAYS
from loanbook.functions.measures import repayment_totals
from loanbook.operators.history import bucket_changes, roll_rate_matrix
from loanbook.session import checkpoint_dir

CATEGORICAL = ["region", "gender", "risk_segment", "term_bucket"]
NUMERIC = ["loan_amount_d", "term_weeks_d", "interest_rate_d", "disbursement_day", "age_d", "age_missing"]
SEED = 17


def _text(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit("<null>"))


def par_features(loans: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per loan with the disbursement-time features (text as stored, NULLs kept)."""
    cust = customers.select("customer_id", "age", "gender", "risk_segment")
    reg = branches.select("branch_id", "region")
    base = loans.join(cust, "customer_id", "left").join(reg, "branch_id", "left")
    return base.select(
        "loan_id",
        _text("region").alias("region"),
        _text("gender").alias("gender"),
        _text("risk_segment").alias("risk_segment"),
        F.coalesce(F.col("term_weeks").cast("string"), F.lit("<null>")).alias("term_bucket"),
        F.col("loan_amount").cast("double").alias("loan_amount_d"),
        F.col("term_weeks").cast("double").alias("term_weeks_d"),
        F.col("interest_rate").cast("double").alias("interest_rate_d"),
        F.datediff(F.col("disbursement_date"), F.lit("2000-01-01")).cast("double").alias("disbursement_day"),
        F.col("age").cast("double").alias("age_d"),
        F.col("age").isNull().cast("double").alias("age_missing"),
    )


def par_labels(repayments: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Label 1 when a loan's worst recorded days past due exceeds 30, 0 otherwise; unlabelled if none."""
    t = totals if totals is not None else repayment_totals(repayments)
    return t.where(F.col("max_days_past_due").isNotNull() & F.col("loan_id").isNotNull()).select(
        "loan_id", (F.col("max_days_past_due") > PAR_DAYS).cast("double").alias("label")
    )


def _pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    numbers = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC], outputCol="numbers")
    scaler = StandardScaler(inputCol="numbers", outputCol="numbers_s", withMean=True, withStd=True)
    features = VectorAssembler(
        inputCols=["numbers_s"] + [f"{c}_oh" for c in CATEGORICAL], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.0, tol=1e-9)
    return Pipeline(stages=[*indexers, encoder, imputer, numbers, scaler, features, lr])


def par_training_rows(loans: DataFrame, customers: DataFrame, branches: DataFrame, repayments: DataFrame) -> DataFrame:
    """Features and label of every labelled loan, checkpointed, as each step of a fit reads them again."""
    checkpoint_dir(loans.sparkSession)
    return par_features(loans, customers, branches).join(par_labels(repayments), "loan_id", "inner").checkpoint()


def fit_par_model(data: DataFrame) -> PipelineModel:
    """The model fitted on all rows of ``par_training_rows``."""
    return _pipeline().fit(data)


def evaluate_par_model(data: DataFrame, holdout: float = 0.2, seed: int = SEED) -> DataFrame:
    """One row on how a model fitted on part of ``data`` does on the rest: AUC, base rate and mean score.

    A hash of the loan id chooses the loans that are held out.  The model is
    stored and read back before use: a freshly fitted one keeps its training
    summary and with it the session, which cannot be sent to tasks once the
    session has observed a query.
    """
    in_holdout = F.pmod(F.xxhash64(F.col("loan_id"), F.lit(seed)), F.lit(1000)) < int(holdout * 1000)
    train, test = data.where(~in_holdout), data.where(in_holdout)
    path = f"{checkpoint_dir(data.sparkSession)}/model-{uuid.uuid4().hex}"
    _pipeline().fit(train).write().save(path)
    held = PipelineModel.load(path)
    scored = held.transform(test).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("holdout_loans"),
        F.avg("label").alias("holdout_base_rate"),
        F.avg("score").alias("holdout_mean_score"),
    ).first()
    return data.sparkSession.createDataFrame(
        [
            (
                "logistic_regression",
                float(auc),
                int(test_stats["holdout_loans"]),
                float(test_stats["holdout_base_rate"] or 0.0),
                float(test_stats["holdout_mean_score"] or 0.0),
            )
        ],
        "model string, holdout_auc double, holdout_loans bigint, holdout_base_rate double, holdout_mean_score double",
    )


def score_par(model: PipelineModel, loans: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Every loan with its probability of ever going more than 30 days past due."""
    scored = model.transform(par_features(loans, customers, branches))
    return scored.select("loan_id", vector_to_array("probability")[1].cast("double").alias("par_probability"))


def delinquency_forecast(loans: DataFrame, repayments: DataFrame, dates: list) -> DataFrame:
    """Most likely five-band bucket of each loan at the month end after the last date.

    Transition frequencies come from the roll-rate matrix over ``dates``; each
    loan's band at the last date selects a row of that matrix.  The matrix has
    at most 25 rows, so it is broadcast with a proven bound.
    """
    ordered = sorted(dates)
    rolls = roll_rate_matrix(loans, repayments, ordered)
    counts = rolls.groupBy("from_bucket", "to_bucket").agg(F.sum("number_of_loans").alias("_n"))
    from_total = Window.partitionBy("from_bucket")
    best = Window.partitionBy("from_bucket").orderBy(F.col("_n").desc(), F.col("to_bucket"))
    transitions = (
        counts.withColumn("probability", F.col("_n") / F.sum("_n").over(from_total))
        .withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select(F.col("from_bucket").alias("current_bucket"), F.col("to_bucket").alias("forecast_bucket"), "probability")
    )
    last = ordered[-1]
    current = bucket_changes(loans, repayments, [last]).select(
        "loan_id", F.col("snapshot_date").alias("as_of_date"), F.col("delinquency_bucket").alias("current_bucket")
    )
    return current.join(F.broadcast(transitions), "current_bucket", "left").select(
        "loan_id",
        "as_of_date",
        "current_bucket",
        F.last_day(F.date_add(F.col("as_of_date"), 1)).alias("forecast_date"),
        F.coalesce(F.col("forecast_bucket"), F.col("current_bucket")).alias("forecast_bucket"),
        F.coalesce(F.col("probability"), F.lit(1.0)).cast("double").alias("probability"),
    )
