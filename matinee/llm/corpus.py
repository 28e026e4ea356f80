"""Readers for the corpus tables, and shared helpers for working with documents."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from matinee.llm.kernels.texts import chunk_slices

CHUNK_BYTES = 2**20
BATCH_BYTES = 3 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    Also limits the session's Arrow batches to ``BATCH_BYTES``. By default a batch holds thousands
    of texts, and an executor keeps several copies of it off-heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 labels ``quality`` and ``toxic``, which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped, since no result could reference them. Among rows with the same
    id, the one whose text sorts last is kept. Ids are checked for duplicates first, to avoid
    shuffling the texts when the ids are already unique.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row)))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("chosen")).select("chosen.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a non-null ``text``, deduplicated with :func:`deduplicate_by_id`."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), text))


def filter_documents_by_id(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id`, then semi-join with ``ids_to_keep`` on ``doc_id``."""
    unique_docs = deduplicate_by_id(docs).alias("rows")
    ids = ids_to_keep.select("doc_id").alias("ids")
    return unique_docs.join(ids, col("rows.doc_id") == col("ids.doc_id"), "left_semi")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test if ``doc_id`` hashes to ``fold``. Folds are stable and balanced; null ids match none."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform(*keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``keys``."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks that never split a text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    # Nondeterministic so the optimizer does not duplicate the costly UDF in filters on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()("text")
