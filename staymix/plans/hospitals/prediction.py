"""Mortality and length-of-stay models, trained on earlier years and used to score the latest year.

All features are categorical, so stays with identical features are aggregated into weighted rows before fitting. The
optimizer's input size is then bounded by feature cardinality, and individual stays are read only to aggregate and score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from staymix.functions.stays import MAX_REPORTED_STAY_DAYS, died, stay_days
from staymix.operators.convergence import ConvergenceError
from staymix.operators.distributions import histogram, histogram_median
from staymix.operators.joins import lookup_join, null_safe_join
from staymix.operators.projections import filter_not_null
from staymix.sources.tables import read_discharges
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

RISK_FEATURES = [
    "age_group",
    "gender",
    "apr_drg_code",
    "apr_severity_of_illness_code",
    "apr_risk_of_mortality",
]
STAY_FEATURES = [*RISK_FEATURES, "ccs_procedure_code"]

MAX_ITERATIONS = 1000
_TOLERANCE = 1e-5
_NUM_HASH_FEATURES = 1 << 14
_CELLS_PER_TASK = 50_000
_MIN_RISK = 1e-6

# L2 penalties on the summed loss. They shrink rare categories towards the mean and matter less as the sample grows.
_RISK_PENALTY = 4.0
_STAY_PENALTY = 8.0


def fit_risk_model(
    counts: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a logistic regression on a histogram of ``died`` by ``RISK_FEATURES``."""
    labelled = counts.withColumn("label", col("died").cast("double"))
    estimator = LogisticRegression(maxIter=max_iterations)
    return _fit(
        labelled, RISK_FEATURES, estimator, _RISK_PENALTY, prior_labels=[0.0, 1.0]
    )


def predict_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return ``predicted_risk`` for each distinct combination of ``RISK_FEATURES``."""
    risk = _clamp(vector_to_array("probability")[1], _MIN_RISK, 1 - _MIN_RISK)
    return model.transform(df.select(*RISK_FEATURES).distinct()).select(
        *RISK_FEATURES, risk.alias("predicted_risk")
    )


def fit_stay_model(
    counts: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a linear regression of log length of stay on a histogram of ``days`` by ``STAY_FEATURES``.

    Length of stay is right-skewed. Fitting on the log scale approximates the median, which represents a typical stay.
    """
    weight = col("rows")
    log_days = log1p(least("days", lit(MAX_REPORTED_STAY_DAYS)))
    aggregates = [
        (F.sum(weight * log_days) / F.sum(weight)).alias("label"),
        F.sum(weight).alias("rows"),
    ]
    labelled = filter_not_null(counts, "days").groupBy(*STAY_FEATURES).agg(*aggregates)
    estimator = LinearRegression(solver="l-bfgs", maxIter=max_iterations)
    return _fit(
        labelled, STAY_FEATURES, estimator, _STAY_PENALTY, prior_labels=[1.0, 2.0]
    )


def predict_days(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return ``predicted_days``, rounded to whole days, for each distinct combination of ``STAY_FEATURES``."""
    days = _clamp(F.round(expm1("prediction")), 0.0, float(MAX_REPORTED_STAY_DAYS))
    return model.transform(df.select(*STAY_FEATURES).distinct()).select(
        *STAY_FEATURES, days.alias("predicted_days")
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _fit(
    labelled: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    penalty: float,
    prior_labels: list[float],
) -> PipelineModel:
    """Fit ``estimator`` to ``label``, weighted by ``rows``, until convergence.

    Adds one pseudo-observation with null features for each of ``prior_labels``. This smoothing keeps the fit defined
    when the training data is empty or has a constant label.
    """
    prior = labelled.sparkSession.range(1, numPartitions=1).select(
        explode(lit(prior_labels)).alias("label")
    )
    observed = labelled.select(*features, "label", "rows")
    training = materialize(
        observed.unionByName(prior.withColumn("rows", lit(1)), allowMissingColumns=True)
    )
    total_weight, row_count = training.agg(F.sum("rows"), count("*")).first()
    estimator.setParams(
        weightCol="rows",
        regParam=penalty / total_weight,
        standardization=False,
        tol=_TOLERANCE,
    )
    hasher = FeatureHasher(
        inputCols=features,
        categoricalCols=features,
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )
    model = Pipeline(stages=[hasher, estimator]).fit(
        training.coalesce(1 + row_count // _CELLS_PER_TASK)
    )
    if _iterations(model) >= estimator.getMaxIter():
        raise ConvergenceError(
            f"The loss was still falling after {estimator.getMaxIter()} iterations."
        )
    return model


def _iterations(model: PipelineModel) -> int:
    return model.stages[-1].summary.totalIterations


def _split_at_latest_year(
    stays: DataFrame, features: Sequence[str], label_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the training (earlier years) and test (latest year) label histograms, plus the latest year's stays."""
    is_latest = col("discharge_year") == lit(
        stays.agg(F.max("discharge_year")).first()[0]
    )
    counts = materialize(
        histogram(stays, [is_latest.alias("is_latest"), *features], label_col)
    )
    return (
        counts.where(~col("is_latest")),
        counts.where(col("is_latest")),
        stays.where(is_latest),
    )


def _mean_per_stay(loss: Column) -> Column:
    return F.sum(col("rows") * loss) / F.sum("rows")


def mortality_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a mortality risk model on earlier years and score each stay in the latest year.

    Saves the ``model`` and a ``report`` comparing its log loss with a baseline of the death rate per risk class.
    """
    stays = read_discharges(spark, data_dir).withColumn("died", died())
    train_counts, test_counts, test_stays = _split_at_latest_year(
        stays, RISK_FEATURES, "died"
    )

    def log_loss(risk: Column) -> Column:
        return _mean_per_stay(-log(when(col("died"), risk).otherwise(1 - risk)))

    class_rate = (F.sum(col("rows") * col("died").cast("int")) + 1) / (
        F.sum("rows") + 2
    )
    baseline = train_counts.groupBy("apr_risk_of_mortality").agg(
        class_rate.alias("class_rate")
    )
    with new_run(spark, output_dir) as run_dir:
        model = fit_risk_model(train_counts, max_iterations)
        model.save(f"{run_dir}/model")
        predictions = materialize(
            predict_risk(PipelineModel.load(f"{run_dir}/model"), test_counts)
        )
        test_with_baseline = null_safe_join(
            test_counts, baseline, ["apr_risk_of_mortality"], "left"
        )
        null_safe_join(test_with_baseline, predictions, RISK_FEATURES).agg(
            lit(_iterations(model)).alias("iterations"),
            F.sum("rows").alias("stays"),
            log_loss(col("predicted_risk")).alias("log_loss"),
            log_loss(coalesce("class_rate", lit(0.5))).alias("baseline_log_loss"),
        ).write.json(f"{run_dir}/report")
    return lookup_join(test_stays, predictions, RISK_FEATURES).select(
        "row_id", "facility_id", "died", "predicted_risk"
    )


def stay_length_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a length-of-stay model on earlier years and score each stay in the latest year.

    Saves the ``model`` and a ``report`` comparing its mean absolute error with a baseline of the training median.
    """
    stays = read_discharges(spark, data_dir).withColumn("days", stay_days())
    train_counts, test_counts, test_stays = _split_at_latest_year(
        stays, STAY_FEATURES, "days"
    )
    median = lit(train_counts.agg(histogram_median("days")).first()[0]).cast("double")
    with new_run(spark, output_dir) as run_dir:
        model = fit_stay_model(train_counts, max_iterations)
        model.save(f"{run_dir}/model")
        predictions = materialize(
            predict_days(PipelineModel.load(f"{run_dir}/model"), test_counts)
        )
        null_safe_join(
            filter_not_null(test_counts, "days"), predictions, STAY_FEATURES
        ).agg(
            lit(_iterations(model)).alias("iterations"),
            F.sum("rows").alias("stays"),
            _mean_per_stay(F.abs(col("days") - col("predicted_days"))).alias(
                "mean_absolute_error"
            ),
            _mean_per_stay(F.abs(col("days") - median)).alias(
                "baseline_mean_absolute_error"
            ),
        ).write.json(
            f"{run_dir}/report"
        )
    return lookup_join(test_stays, predictions, STAY_FEATURES).select(
        "row_id", "facility_id", "days", "predicted_days"
    )
