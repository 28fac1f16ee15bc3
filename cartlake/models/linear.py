"""Shared training pipeline for Spark ML linear models."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartlake.sources.storage import Scratch

log = logging.getLogger(__name__)

# Categorical features are hashed, so the model size does not depend on their cardinality.
_HASHED_FEATURES = 2**13


def fit_linear(
    estimator_cls: type[Estimator],
    train_df: DataFrame,
    labels: Sequence[str],
    numbers: Sequence[str],
    max_steps: int = 200,
) -> PipelineModel:
    """Fit a model that predicts ``label`` from the categorical features ``labels`` and numeric features ``numbers``.

    Two dummy rows (labels 0 and 1) with near-zero weight are added so that fitting works on any input, even an
    empty one. Logs a warning if the fit does not converge.
    """
    spark = train_df.sparkSession
    dummy_rows = spark.range(2, numPartitions=1).select(
        col("id").alias("label"), lit(1e-6).alias("weight")
    )
    dummy_rows = dummy_rows.withColumns({name: lit(0) for name in numbers})
    weighted = train_df.select(*labels, *numbers, "label", lit(1.0).alias("weight"))
    with Scratch(spark, "examples") as scratch:
        materialized = scratch.hold(
            weighted.unionByName(dummy_rows, allowMissingColumns=True)
        )
        hasher = FeatureHasher(
            inputCols=[*labels, *numbers],
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        reg_param = 1 / materialized.count()
        estimator = estimator_cls(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=max_steps,
            tol=1e-4,
        )
        model = Pipeline(stages=[hasher, estimator]).fit(materialized)
    if model.stages[-1].summary.totalIterations >= max_steps:
        log.warning(
            "%s did not converge in %d steps. Its predictions may be poor.",
            estimator_cls.__name__,
            max_steps,
        )
    return model
