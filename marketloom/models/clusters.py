"""K-means clustering of customers on RFM features, for comparison with the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.marketplace import Marketplace
from marketloom.plans import rfm
from marketloom.plans.sales import CUSTOMER_KEY
from marketloom.runtime import run_concurrently, new_scratch_path
from marketloom.sources.parquet import replace_table

NUM_CLUSTERS = 6
# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 3

# SQL expressions for the customer features, before standardisation.
FEATURE_EXPRS = {
    "recency_z": "double(recency)",
    "frequency_z": "ln(frequency)",
    "monetary_z": "log1p(monetary)",
}


def with_standardized_features(customers: DataFrame) -> DataFrame:
    """Add the ``FEATURE_EXPRS`` columns as z-scores over ``customers``. Constant features are set to 0."""
    stats = customers.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in FEATURE_EXPRS.values())
    ).first()
    return customers.withColumns(
        {
            name: (
                (F.expr(expr) - mean) / stddev
                if stddev and stddev > 1e-12
                else F.lit(0.0)
            )
            for (name, expr), (mean, stddev) in zip(
                FEATURE_EXPRS.items(), stats, strict=True
            )
        }
    )


def cluster_customers(
    segmented: DataFrame, n_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add standardised features and a ``cluster`` to customers with non-null recency and non-negative spend.

    K-means is fitted on all of these customers. Clusters are numbered from 1 in descending order of centroid spend.
    """
    customers = with_standardized_features(
        segmented.filter(F.col("recency").isNotNull() & (F.col("monetary") >= 0))
    )
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(1))

    model = _fit_best_kmeans(customers, n_clusters, seed)
    centroids = model.clusterCenters()
    indices_by_spend = sorted(
        range(len(centroids)), key=lambda index: -centroids[index][-1]
    )
    cluster_id = F.array_position(F.lit(indices_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(_with_features(customers)).select(
        *customers.columns, cluster_id.alias("cluster")
    )


def _with_features(customers: DataFrame) -> DataFrame:
    return customers.withColumn("features", array_to_vector(F.array(*FEATURE_EXPRS)))


def _fit_best_kmeans(customers: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    train_df = _with_features(customers).select("features")

    def fit_kmeans(restart: int) -> KMeansModel:
        # Each initialisation step adds at least one centroid, so even small inputs populate every cluster.
        params = {
            "k": n_clusters,
            "initSteps": n_clusters - 1,
            "maxIter": 100,
            "tol": 3e-3,
        }
        return KMeans(seed=seed * NUM_RESTARTS + restart, **params).fit(train_df)

    models = run_concurrently(
        customers.sparkSession, fit_kmeans, range(NUM_RESTARTS)
    ).values()
    return max(
        models,
        key=lambda model: (
            _count_non_empty_clusters(model),
            -model.summary.trainingCost,
        ),
    )


def _count_non_empty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, its standardised centroid and its means in the original units."""
    means = (
        F.avg(F.col(name).cast("double")).alias(name)
        for name in (*FEATURE_EXPRS, "recency", "frequency", "monetary")
    )
    return clustered.groupBy("cluster").agg(F.count("*").alias("customers"), *means)


def run_customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each customer to one of six clusters and write the cluster sizes and centroids."""
    clustered = cluster_customers(
        rfm.get_segmented_customers(Marketplace.from_parquet(spark, data_dir))
    )
    replace_table(
        cluster_centres(clustered),
        f"{output_dir or new_scratch_path(spark, 'clusters')}/cluster_centres",
    )
    return rfm.to_output_schema(clustered).select(
        CUSTOMER_KEY, "recency", "frequency", "monetary", "segment", "cluster"
    )
