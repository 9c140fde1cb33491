"""Models of prescribing style: clustering, PCA projection and LDA topic modelling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    get,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
)

from staymix.functions.vectors import sparse_vector
from staymix.operators.bounded import create_indexed_table
from staymix.operators.joins import lookup_join
from staymix.operators.mix_models import (
    MAX_PASSES,
    assign_clusters,
    project_onto_components,
    fit_clusters,
    fit_pca,
    collect_vocabulary,
    weights_table,
)
from staymix.operators.mixes import explode_mixes
from staymix.operators.partitioning import deal_by
from staymix.operators.topics import fit_topics, infer_topic_distributions
from staymix.plans.prescribers.claims import MIX_COLUMN_NAMES, build_pooled_mixes
from staymix.sources.tables import read_prescriptions
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

LDA_PASSES = 30
_GENERICS_PER_TOPIC_LABEL = 3
_TOPIC_SCHEMA = "npi long, specialty_desc string, theme int, theme_generics string, weight double, is_main boolean"


def build_bag_of_words(mixes: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return ``id``, ``label``, vocabulary indices as ``words``, and log-scaled claim counts as ``counts``.

    Refills inflate claim counts, so without log scaling a single drug could dominate.
    """
    vocabulary_df = create_indexed_table(
        mixes.sparkSession, "position", feature=vocabulary
    )
    entry = struct("position", log1p(col("share") * col("total")).alias("value"))
    return (
        lookup_join(
            explode_mixes(mixes, "id", "label", "total"), vocabulary_df, ["feature"]
        )
        .groupBy("id", "label")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .transform(deal_by, ["id"])
        .select(
            "id",
            "label",
            col("entries.position").alias("words"),
            col("entries.value").alias("counts"),
        )
    )


def build_claim_vectors(mixes: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return ``id``, ``label`` and the output of :func:`build_bag_of_words` as a sparse ML ``features`` vector."""
    vector = sparse_vector(col("words"), col("counts"), len(vocabulary))
    return materialize(
        build_bag_of_words(mixes, vocabulary).select(
            "id", "label", vector.alias("features")
        )
    )


def cluster_mixes(
    mixes: DataFrame, run_dir: str, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Cluster prescribers, initialising from their specialties, and save the centroids as ``centres``."""
    model = fit_clusters(mixes, max_passes=max_passes)
    members = materialize(assign_clusters(mixes, model))
    cluster_ids = materialize(
        members.groupBy("cluster").agg(F.min("id").alias("cluster_npi"))
    )
    centroids = weights_table(mixes.sparkSession, model.centres, model.vocabulary)
    centroids = centroids.toDF("cluster", "generic_name", "share")
    cluster_ids.join(centroids, "cluster").drop("cluster").write.parquet(
        f"{run_dir}/centres"
    )
    joined = lookup_join(members, cluster_ids, ["cluster"]).withColumnsRenamed(
        {**MIX_COLUMN_NAMES, "distance": "centre_distance"}
    )
    return joined.select("npi", "specialty_desc", "cluster_npi", "centre_distance")


def project_mixes(
    mixes: DataFrame,
    run_dir: str,
    num_components: int = 2,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Project prescribers onto the top principal components, and save the component ``weights`` and ``variances``."""
    spark = mixes.sparkSession
    model = fit_pca(mixes, num_components, max_passes=max_passes)
    weights = weights_table(spark, model.axes, model.vocabulary).withColumn(
        "row", col("row") + 1
    )
    weights.toDF("component", "generic_name", "weight").write.parquet(
        f"{run_dir}/weights"
    )
    variances = spark.createDataFrame(
        list(enumerate(model.variances.tolist(), 1)), "component long, variance double"
    )
    variances.write.parquet(f"{run_dir}/variances")
    scores = (
        col("scores")[index].alias(f"component_{index + 1}")
        for index in range(num_components)
    )
    return (
        project_onto_components(mixes, model)
        .withColumnsRenamed(MIX_COLUMN_NAMES)
        .select("npi", "specialty_desc", *scores)
    )


def fit_topic_model(
    mixes: DataFrame,
    run_dir: str,
    num_topics: int = 12,
    passes: int = LDA_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Fit an LDA topic model with prescribers as documents and generics as words, and save the topics as ``themes``.

    Each of the ``passes`` processes as many rows as the full table. Returns one row per prescriber and topic, with
    weights summing to 1 per prescriber. ``theme_generics`` labels each topic with its highest-weighted generics.
    """
    spark = mixes.sparkSession
    vocabulary = collect_vocabulary(mixes)
    if not vocabulary:
        return spark.createDataFrame([], _TOPIC_SCHEMA)
    documents = materialize(
        build_bag_of_words(mixes, vocabulary).sortWithinPartitions(size("words"), "id")
    )
    model = fit_topics(documents, len(vocabulary), num_topics, passes, seed)

    weights = model / model.sum(axis=1, keepdims=True)
    weights_table(spark, weights, vocabulary).toDF(
        "theme", "generic_name", "share"
    ).write.parquet(f"{run_dir}/themes")
    topic_labels = [
        " / ".join(vocabulary[i] for i in np.argsort(-row)[:_GENERICS_PER_TOPIC_LABEL])
        for row in weights
    ]

    topic_distributions = infer_topic_distributions(documents, model)
    is_dominant = col("theme") + 1 == array_position("blend", array_max("blend"))
    return (
        topic_distributions.select("*", posexplode("blend").alias("theme", "weight"))
        .select(
            "id",
            "label",
            "theme",
            get(lit(topic_labels), "theme"),
            "weight",
            is_dominant,
        )
        .toDF("npi", "specialty_desc", "theme", "theme_generics", "weight", "is_main")
    )


def prescriber_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Cluster all prescribers by generic mix, to compare prescribing styles with declared specialties."""
    with new_run(spark, output_dir) as run_dir:
        return cluster_mixes(
            build_pooled_mixes(read_prescriptions(spark, data_dir)),
            run_dir,
            max_passes=max_passes,
        )


def prescriber_mix_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Project each prescriber's drug mix onto the first two principal components."""
    with new_run(spark, output_dir) as run_dir:
        return project_mixes(
            build_pooled_mixes(read_prescriptions(spark, data_dir)),
            run_dir,
            max_passes=max_passes,
        )


def prescribing_themes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    themes: int = 12,
    passes: int = LDA_PASSES,
) -> DataFrame:
    """Fit topics of co-prescribed generics and return each prescriber's topic distribution."""
    with new_run(spark, output_dir) as run_dir:
        return fit_topic_model(
            build_pooled_mixes(read_prescriptions(spark, data_dir)),
            run_dir,
            themes,
            passes,
        )
