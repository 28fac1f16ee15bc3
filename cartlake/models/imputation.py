"""Product category imputation from listing and size measures.

The model is Gaussian naive Bayes on log-transformed measures, with one pooled variance per measure. It needs
only counts and sums, so training is a single aggregation, missing measures are ignored, and leave-one-out
is a subtraction. Each product is predicted by the model fitted to all other products.

The model is kept in a DataFrame. A product's known category is scored with a join, and the other categories
are scored block by block, so the number of categories is not limited.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    lit,
    log,
    pandas_udf,
    pmod,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from cartlake.entities import DOUBLE, PRODUCTS, UNSPECIFIED
from cartlake.functions.numbers import finite_or_null, or_zero
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.plans.views import merge_by_id
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize

MEASURES = PRODUCTS.columns_of(DOUBLE)

_MIN_VARIANCE = 1e-4
_MAX_SCORES_PER_BATCH = 2**22
_VOTE_COLUMNS = [f"vote_{measure}" for measure in MEASURES]


def _build_product_features(lake: Lake) -> DataFrame:
    """Return each product's ``known_category`` and log-transformed measures, null where undefined."""
    category_name = col("product_category_name")
    return merge_by_id(lake, PRODUCTS).select(
        "product_id",
        when(~category_name.isin("", UNSPECIFIED), category_name).alias(
            "known_category"
        ),
        *(log(finite_or_null(measure)).alias(measure) for measure in MEASURES),
    )


def _compute_category_moments(features: DataFrame) -> DataFrame:
    """Compute each known category's product count and the ``count``, ``mean`` and ``scatter`` of each measure.

    ``scatter`` is the sum of squared deviations from the mean.
    """
    measure_moments = (
        struct(
            F.count(measure).alias("count"),
            or_zero(avg(measure)).alias("mean"),
            or_zero(var_pop(measure) * F.count(measure)).alias("scatter"),
        )
        for measure in MEASURES
    )
    by_category = features.dropna(subset="known_category").groupBy("known_category")
    return by_category.agg(
        F.count("*").alias("products"), array(*measure_moments).alias("moments")
    )


def _with_leave_one_out_scores(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add each product's leave-one-out measure weights and known-category cost.

    ``_VOTE_COLUMNS`` hold the inverse-variance weights, and ``best`` holds the known category with its cost.
    """
    weights, score = {}, log(col("products") - 1)
    sums = (
        or_zero(F.sum(col("moments")[i][stat]))
        for i in range(len(MEASURES))
        for stat in ("count", "scatter")
    )
    totals = model.agg(*sums).first()
    for i, (measure, count, scatter) in enumerate(
        zip(MEASURES, totals[::2], totals[1::2])
    ):
        value = col(measure)
        moments = col("moments")[i]
        mean = or_zero(
            try_divide(moments["mean"] * moments["count"] - value, moments["count"] - 1)
        )
        row_scatter = (value - moments["mean"]) * (value - mean)
        variance = (scatter - or_zero(row_scatter)) / greatest(
            count - row_scatter.isNotNull().cast("int"), lit(1)
        )
        weights[_VOTE_COLUMNS[i]] = value.isNotNull().cast("int") / (
            variance + _MIN_VARIANCE
        )
        score += or_zero(col(_VOTE_COLUMNS[i]) * mean * (value - mean / 2))
    best = when(
        score.isNotNull(),
        struct((-score).alias("cost"), col("known_category").alias("category")),
    )
    joined = join_skewed(features, model, "known_category", "left")
    return (
        joined.withColumns(weights).withColumn("best", best).drop("products", "moments")
    )


def _best_other_category(block: Sequence[Row]) -> Column:
    """Return the ``category`` with the lowest ``cost`` in a block of model rows, excluding the product's own."""
    categories = pd.Index([row.known_category for row in block])
    log_priors = np.log([row.products for row in block])
    means = np.array([[moments["mean"] for moments in row.moments] for row in block])

    def predict(batch: pd.DataFrame) -> pd.DataFrame:
        weights = batch[_VOTE_COLUMNS].to_numpy()
        values = batch[MEASURES].fillna(0.0).to_numpy()
        costs = weights @ (means**2).T / 2 - (weights * values) @ means.T - log_priors
        known_indices = categories.get_indexer(batch["known_category"])
        costs[np.flatnonzero(known_indices >= 0), known_indices[known_indices >= 0]] = (
            np.inf
        )
        min_costs = costs.min(axis=1)
        best_categories = categories[costs.argmin(axis=1)]
        return pd.DataFrame(
            {
                "cost": min_costs,
                "category": np.where(min_costs < np.inf, best_categories, None),
            }
        )

    @pandas_udf("cost double, category string")
    def predict_in_chunks(batch: pd.DataFrame) -> pd.DataFrame:
        chunk_size = _MAX_SCORES_PER_BATCH // len(categories)
        return pd.concat(
            [
                predict(batch.iloc[start : start + chunk_size])
                for start in range(0, len(batch), chunk_size)
            ]
        )

    return predict_in_chunks(struct("known_category", *MEASURES, *_VOTE_COLUMNS))


def suggested_categories(lake: Lake, block_size: int = 50_000) -> DataFrame:
    """Return each product's known category, if any, and its leave-one-out predicted category.

    Tasks score about ``block_size`` categories at a time. The block size does not affect the result.
    """
    features = materialize(_build_product_features(lake), "products")
    model = materialize(_compute_category_moments(features), "categories")
    scored = _with_leave_one_out_scores(features, model)
    num_blocks = math.ceil(model.count() / block_size)
    for block_id in range(num_blocks):
        if block := sorted(
            model.where(
                pmod(xxhash64("known_category"), num_blocks) == block_id
            ).collect()
        ):
            scored = scored.withColumn(
                "best", least("best", _best_other_category(block))
            )
    return scored.select(
        "product_id", "known_category", col("best.category").alias("predicted_category")
    )


@job
def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its measures, to reduce uncategorised revenue."""
    return suggested_categories(Lake.open(spark, data_dir))
