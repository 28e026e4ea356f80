"""Jobs that retrain the model and publish it for serving."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matinee.execution import run_concurrently, temporary_steps
from matinee.functions.vectors import VECTOR_DIM, get_vector_error
from matinee.model import cells
from matinee.model.factorization import TrainingConfig, fit, training_set
from matinee.model.scoring import usable
from matinee.sources.warehouse import Snapshot, Transaction, Warehouse
from matinee.tables import MOVIE_EMBEDDINGS, RATINGS, USER_EMBEDDINGS, Table

logger = logging.getLogger(__name__)

REJECTED_VECTORS = Table(
    "refused_vectors",
    {"side": "string", "id": "bigint", "embedding": "array<float>", "status": "string"},
)

_VECTOR_DIM_KEY = "vector width"


@dataclass(frozen=True)
class ModelSide:
    """The user or movie side of the factorization model and the tables that store it."""

    name: str
    vectors: Table

    @property
    def key(self) -> str:
        """The name of the id column."""
        return f"{self.name}_id"

    @property
    def indexed(self) -> Table:
        """The vector table with cell assignments, which are null if published without an index."""
        return self.vectors.extended(cell="int", squared_distance="double")

    @property
    def centres(self) -> Table:
        """The table of cell centroids."""
        return Table(f"{self.name}_centres", {"cell": "int", "centre": "array<double>"})

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return ``df`` keyed by ``side`` and ``id``, so that both sides share one schema."""
        return df.withColumnRenamed(self.key, "id").select(
            lit(self.name).alias("side"), "*"
        )


USER_SIDE, MOVIE_SIDE = SIDES = (
    ModelSide("user", USER_EMBEDDINGS),
    ModelSide("movie", MOVIE_EMBEDDINGS),
)


@dataclass(frozen=True)
class TrainingReport:
    """Training set counts and the model's mean squared error on that set."""

    ratings: int
    users: int
    movies: int
    loss: float


class NoTrainingDataError(RuntimeError):
    """Raised when there are no valid ratings. The published model is left unchanged."""


def load_published_model(snapshot: Snapshot) -> list[DataFrame]:
    """Return the valid user and movie vectors. Both are empty if no model is published."""
    width = snapshot.mark(_VECTOR_DIM_KEY, VECTOR_DIM)
    return [usable(snapshot.read(side.indexed), width) for side in SIDES]


def retrain(
    warehouse: Warehouse,
    config: TrainingConfig = TrainingConfig(),
    *,
    indexed: bool = True,
) -> TrainingReport:
    """Train from scratch on all stored ratings, index the vectors and publish them."""
    with temporary_steps(), training_set(warehouse.read(RATINGS)) as data:
        if not data.rows:
            raise NoTrainingDataError(
                f"No rating in {warehouse.root} can be trained on"
            )
        model = fit(data, config)
        publish_model(
            warehouse, model.users, model.movies, indexed=indexed, width=config.width
        )
        loss = model.losses.filter(col("epoch") == config.passes).first().mse
        report = TrainingReport(data.rows, data.users, data.movies, loss)
    logger.info("Published a new model: %s", report)
    return report


def publish_model(
    warehouse: Warehouse,
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    *,
    indexed: bool = True,
    width: int = VECTOR_DIM,
) -> None:
    """Atomically overwrite both vector tables and their indexes, quarantining invalid vectors."""
    vectors_by_side = {USER_SIDE.name: user_vectors, MOVIE_SIDE.name: movie_vectors}
    with warehouse.transaction() as txn:

        def write_vectors(side: ModelSide) -> DataFrame:
            vectors = vectors_by_side[side.name].select(side.key, "embedding")
            if indexed:
                build_and_store_index(txn, side, usable(vectors, width))
            else:
                txn.replace(side.vectors, usable(vectors, width))
                txn.clear(side.centres)
            return side.labelled(vectors)

        all_vectors = DataFrame.union(
            *run_concurrently(warehouse.spark, write_vectors, SIDES)
        )
        validated_df = all_vectors.withColumn(
            "status", get_vector_error(col("embedding"), width)
        )
        txn.replace(REJECTED_VECTORS, validated_df.filter(col("status").isNotNull()))
        txn.set_mark(_VECTOR_DIM_KEY, width)


def build_and_store_index(
    txn: Transaction, side: ModelSide, vectors: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Cluster one side's vectors, then store and return the indexed vectors and the centroids."""
    centroids = cells.fit_centroids(vectors)
    txn.replace(side.centres, cells.centroids_to_df(txn.spark, centroids).coalesce(1))
    return txn.replace(side.indexed, cells.assign_cells(vectors, centroids)), centroids
