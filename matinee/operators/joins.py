"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

# Maximum number of keys to salt. Less frequent keys are left to adaptive query execution (AQE).
_MAX_HOT_KEYS = 1000
# Number of 64-bit words in the prefilter bitmap; at most 32 MB including the word indices.
_BITMAP_WORDS = 2**21


def filter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on ``key``. Duplicate or unmatched keys add no rows."""
    return join_summary(rows, keys_df.select(key).distinct(), key, "left_semi").select(
        rows.columns
    )


def prefilter_by_bitmap(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep all ``rows`` whose ``key`` is in ``keys_df``, plus some false positives.

    The keys are hashed into a bounded-size bitmap, which is broadcast to avoid shuffling ``rows``.
    With a million keys the false positive rate is under 1%, so a subsequent join shuffles little.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, INT(xxhash64(`{key}`) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(broadcast(bitmap), "_word")
    return probed.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(rows.columns)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that is already grouped, ranked or joined by ``keys``.

    AQE broadcasts the summary if it is small at runtime, and otherwise splits the skewed
    partitions of ``rows`` across tasks. Skew handling requires a shuffle on both sides of the
    join, but Spark skips it for a side that is already partitioned by the join keys. Wrapping the
    keys in an identity expression forces that shuffle.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(
        summary.withColumns({k: greatest(k, k) for k in join_keys}), join_keys, how
    )


def skew_aware_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join with :func:`spread_join`, unless ``other`` can be broadcast or ``rows`` is streaming."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = other._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if rows.isStreaming or estimated_bytes <= broadcast_threshold:
        return rows.join(other, key, how)
    return spread_join(rows, other, key, how, like)


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``other``, salting hot keys to distribute them across all partitions.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. This
    finds the hot keys in one pass over ``rows``, or over the cheaper proxy table ``like`` if given,
    and replicates only the matching rows of ``other``.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_source = rows if like is None else like
    key_hashes = key_source.select(xxhash64(key).alias("key"))
    [hot_hashes] = key_hashes.freqItems(
        ["key"], 1 / min(max(num_partitions, 2), _MAX_HOT_KEYS)
    ).first()
    hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_hashes) or "NULL"
    num_salts = expr(
        f"IF(xxhash64(`{key}`) IN ({hot_hashes_sql}), {num_partitions}, 1)"
    )
    salted = rows.withColumn("_copy", pmod(F.hash(*key_source.columns), num_salts))
    replicated = other.withColumn("_copy", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_copy"], how).drop("_copy")
