"""Customer segmentation by purchasing behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, ln, struct

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.times import is_night
from tillwatch.jobs import job
from tillwatch.models.features import charged_amount
from tillwatch.parallel import map_concurrently
from tillwatch.plans.transactions import fraud_flags, purchases
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

# K-means finds only a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


@job
def customer_segments(spark: SparkSession, data: Data, segments: int = 5) -> DataFrame:
    """Cluster customers by purchase count, mean amount and night share, and report fraud counts."""
    sources = Sources.open(spark, data)
    customers = materialize(
        purchases(sources, sources.amounts, fraud_flags(sources))
        .filter(charged_amount().isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            avg("transaction_amount").alias("mean_amount"),
            avg(is_night("transaction_ts").cast("int")).alias("night_share"),
            count_if(is_fraud()).alias("frauds"),
        )
    )
    log_features = {"log_purchases": ln("purchases"), "log_amount": ln("mean_amount")}
    features_df = customers.withColumns(log_features)
    feature_struct = struct(*log_features, "night_share")
    if not features_df.agg(F.min(feature_struct) < F.max(feature_struct)).first()[0]:
        return customers.withColumn("segment", lit(0))

    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=[*log_features, "night_share"], outputCol="traits"
            ),
            StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        ]
    )
    scaled = scaling_pipeline.fit(features_df).transform(features_df)
    trials = (
        KMeans(k=segments, seed=n, maxIter=40, tol=1e-2)
        for n in range(_NUM_INITIALIZATIONS)
    )
    models = map_concurrently(spark, lambda kmeans: kmeans.fit(scaled), trials)
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(scaled).select(
        *customers.columns, col("prediction").alias("segment")
    )
