"""Buyer segmentation by recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, log1p, stddev_pop, struct

from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts
from cartlake.plans.buyers.rfm import buyer_measures
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Scratch

MEASURES = ("recency_days", "order_count", "spend")


def assign_segments(
    buyers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column using k-means on the standardised, log-transformed measures.

    The model is fitted to distinct feature vectors weighted by buyer count, as there are far fewer of them than buyers.
    """
    log_features = {f"{name}_point": log1p(greatest(name, lit(0))) for name in MEASURES}
    stats = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
        for col in log_features.values()
    ]
    scaled_columns = {
        name: (col - mean) / stddev
        for (name, col), (mean, stddev, has_variance) in zip(
            log_features.items(), buyers.agg(*stats).first()
        )
        if has_variance
    }
    if not scaled_columns:
        return buyers.withColumn("segment", lit(0))

    features = buyers.withColumns(scaled_columns)
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="buyers", predictionCol="segment", tol=0.01
    )
    with Scratch(buyers.sparkSession, "points") as scratch:
        model = kmeans.fit(
            assembler.transform(
                scratch.hold(
                    deduplicate_with_counts(features.select(*scaled_columns), "buyers")
                )
            )
        )
    return model.transform(assembler.transform(features)).select(
        *buyers.columns, "segment"
    )


@job
def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return assign_segments(buyer_measures(Lake.open(spark, data_dir)))
