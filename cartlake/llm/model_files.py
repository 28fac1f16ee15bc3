"""Model array persistence on any Spark-supported file system. Pickle is not used, so loading executes no code."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: np.typing.ArrayLike) -> None:
    """Write the arrays as a single-row Parquet table. Raises if the path already exists."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    spark.createDataFrame(pa.table({"arrays": [archive.getvalue()]})).write.parquet(
        path
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first()["arrays"])))
