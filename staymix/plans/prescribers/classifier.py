"""Classification of prescriber specialties from drug mixes."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, get, lit, when

from staymix.operators.bounded import distinct_values, create_indexed_table
from staymix.operators.mix_models import collect_vocabulary
from staymix.operators.mixes import mean_mixes, nearest_anchors
from staymix.plans.prescribers.claims import MIX_COLUMN_NAMES, build_pooled_mixes
from staymix.plans.prescribers.styles import build_claim_vectors
from staymix.session import run_concurrently
from staymix.sources.files import save_parquet
from staymix.sources.tables import read_prescriptions
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

_TEST_SPLIT_MODULUS = 5
_SMOOTHING = 0.5


def _train_test_split() -> Column:
    """Deterministically assign each prescriber to the ``train``, ``test`` or ``unlabelled`` split."""
    is_held_out = col("id") % _TEST_SPLIT_MODULUS == 0
    return (
        when(col("label").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _accuracy(prediction_col: str) -> Column:
    return avg(col("label").eqNullSafe(col(prediction_col)).cast("int"))


def _predict_naive_bayes(
    mixes: DataFrame, specialties: list[str], run_dir: str
) -> DataFrame:
    spark = mixes.sparkSession
    vocabulary = collect_vocabulary(mixes)
    labels = lit(specialties)
    vectors = build_claim_vectors(mixes, vocabulary)
    training = vectors.where(_train_test_split() == "train").withColumn(
        "class", array_position(labels, col("label")) - 1
    )
    model = NaiveBayes(labelCol="class", smoothing=_SMOOTHING).fit(training)

    model.save(f"{run_dir}/model")
    create_indexed_table(spark, "position", generic_name=vocabulary).write.parquet(
        f"{run_dir}/vocabulary"
    )
    create_indexed_table(spark, "position", specialty_desc=specialties).write.parquet(
        f"{run_dir}/specialties"
    )
    return model.transform(vectors).select(
        "id", get(labels, col("prediction").cast("int")).alias("naive_bayes")
    )


def _predict_nearest_centroid(mixes: DataFrame, run_dir: str) -> DataFrame:
    centroids = save_parquet(
        mean_mixes(mixes.where(_train_test_split() == "train")), f"{run_dir}/mean_mixes"
    )
    return materialize(
        nearest_anchors(mixes, centroids).select(
            "id", "label", col("anchor").alias("nearest_mean")
        )
    )


def classify_specialties(mixes: DataFrame, run_dir: str) -> DataFrame:
    """Predict every prescriber's specialty, using an 80/20 train/test split of the labeled prescribers.

    Multinomial naive Bayes relies mostly on which generics are prescribed. The nearest-centroid baseline relies on
    their proportions, and is used instead if its training accuracy is higher. Saves the ``model`` with its
    ``vocabulary`` and ``specialties``, the centroids (``mean_mixes``), and a ``report`` of test accuracy.
    """
    specialties = distinct_values(mixes.where(_train_test_split() == "train"), "label")
    if specialties:
        bayes_predictions, centroid_predictions = run_concurrently(
            mixes.sparkSession,
            lambda: _predict_naive_bayes(mixes, specialties, run_dir),
            lambda: _predict_nearest_centroid(mixes, run_dir),
        )
        predictions = materialize(centroid_predictions.join(bayes_predictions, "id"))
    else:
        predictions = mixes.withColumns(
            dict.fromkeys(["naive_bayes", "nearest_mean"], lit(None).cast("string"))
        )

    comparison = predictions.where(_train_test_split() == "train").agg(
        _accuracy("nearest_mean") > _accuracy("naive_bayes")
    )
    method = "nearest_mean" if comparison.first()[0] else "naive_bayes"
    predictions.where(_train_test_split() == "test").agg(
        lit(method).alias("method"),
        count("*").alias("test_prescribers"),
        _accuracy(method).alias("accuracy"),
        _accuracy("nearest_mean").alias("baseline_accuracy"),
    ).write.json(f"{run_dir}/report")
    renamed = predictions.withColumn("split", _train_test_split()).withColumnsRenamed(
        {**MIX_COLUMN_NAMES, method: "predicted_specialty"}
    )
    return renamed.select("npi", "split", "specialty_desc", "predicted_specialty")


def specialty_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a specialty classifier on prescribers' drug mixes and predict specialties, including missing ones."""
    with new_run(spark, output_dir) as run_dir:
        return classify_specialties(
            build_pooled_mixes(read_prescriptions(spark, data_dir)), run_dir
        )
