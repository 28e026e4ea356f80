"""An inverted file (IVF) vector index: k-means centroids partition the vectors into cells."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.execution import materialize
from matinee.kernels.arrays import to_list_array
from matinee.kernels.nearest import search_centroids

NUM_CELLS = 128
NUM_PROBES = 10

_KMEANS_ITERATIONS = 10


def fit_centroids(
    vectors: DataFrame, num_cells: int = NUM_CELLS, seed: int = 0
) -> np.ndarray:
    """Return ``num_cells`` centroids as matrix rows, or one per distinct vector if there are fewer.

    Duplicate vectors are merged into one weighted point, so they cannot dominate initialisation.
    """
    points = materialize(vectors.groupBy("embedding").count())
    if points.count() <= num_cells:
        return np.array(
            sorted(point.embedding for point in points.collect()), dtype=np.float64
        )
    kmeans = KMeans(
        k=num_cells, weightCol="count", maxIter=_KMEANS_ITERATIONS, seed=seed
    )
    features = points.select(array_to_vector("embedding").alias("features"), "count")
    return np.array(kmeans.fit(features).clusterCenters())


def with_nearest_cells(vectors: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    """Add the ``k`` nearest ``cells``, closest first, and the ``squared_distance`` to the first."""
    unassigned = vectors.selectExpr(
        "*", "CAST(NULL AS array<int>) AS cells", "DOUBLE(NULL) AS squared_distance"
    )
    if not len(centroids):
        return unassigned
    return vectors.mapInArrow(
        lambda batches: search_centroids(batches, centroids, k), unassigned.schema
    )


def assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each vector's ``cell`` and its ``squared_distance`` to that cell's centroid."""
    assigned = with_nearest_cells(vectors, centroids, 1)
    return assigned.select(
        *vectors.columns, col("cells")[0].alias("cell"), "squared_distance"
    )


def centroids_to_df(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """Convert a centroid matrix to a DataFrame of ``cell`` and ``centre`` for storage."""
    cell_ids = np.arange(len(centroids))
    return spark.createDataFrame(
        pa.table({"cell": cell_ids, "centre": to_list_array(centroids)})
    )


def centroids_from_df(df: DataFrame) -> np.ndarray:
    """Collect the stored centroids, one per cell, into a matrix ordered by cell."""
    return np.array(
        [row.centre for row in sorted(df.select("cell", "centre").collect())]
    )
