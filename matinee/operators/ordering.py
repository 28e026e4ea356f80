"""Ranking, row numbering and running aggregates without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    ifnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from matinee.execution import materialize

SLICE_ID = "_slice"
ROW_OFFSET = "_place"

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
MAX_ROWS_PER_PARTITION = 2**33

# Bits of the 64-bit key allocated to each level of number_by_key, least significant first.
_LEVEL_BITS = (16, 24, 24)
_PRECEDING = (Window.unboundedPreceding, -1)

SortOrder = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """Consecutively numbered rows and their total count."""

    rows: DataFrame
    total: int


def top_rows(df: DataFrame, order: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the first ``limit`` rows in ``order``, prepending a 1-based ``rank_col``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias(rank_col), "*")


def top_rows_per_key(
    df: DataFrame, key: str, order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per ``key`` in ``order``, with a 1-based ``rank_col``.

    A hot key is never ranked entirely in one task. Spark also applies small limits before the
    shuffle. For larger limits, rows are salted and only each bucket's top rows are ranked together.
    """
    if limit > window_group_limit_threshold(df.sparkSession):
        salt = expr(
            salt_bucket_sql(df.sparkSession, *(f"`{column}`" for column in df.columns))
        )
        bucket_rank = F.row_number().over(Window.partitionBy(key, salt).orderBy(*order))
        df = df.withColumn(rank_col, bucket_rank).filter(col(rank_col) <= limit)
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest row number limit that Spark pushes below the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def salt_bucket_sql(spark: SparkSession, *columns: str) -> str:
    """Build SQL that hashes ``columns`` evenly into salt buckets, one per shuffle partition."""
    return f"pmod(hash({', '.join(columns)}), {spark.conf.get('spark.sql.shuffle.partitions')})"


def slice_by_range(
    df: DataFrame, order: SortOrder, num_slices: int | None = None
) -> DataFrame:
    """Range-partition ``df`` into evenly sized slices by a unique ``order``.

    Adds ``SLICE_ID``, the partition id, and ``ROW_OFFSET``, the row's 0-based offset within it.
    Range boundaries are sampled, so the result is materialized to give every consumer the same
    slices. Spark sizes the slices by bytes unless ``num_slices`` is given.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *order)
        if num_slices
        else df.repartitionByRange(*order)
    )
    return materialize(_with_row_offsets(partitioned.sortWithinPartitions(*order)))


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``, sorted by a unique ``order``."""
    return _offsets_to_row_numbers(slice_by_range(df, order), output_col, start)


def number_by_key(
    df: DataFrame, key: str, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, sorted by a unique integer ``key``.

    Uses a hierarchical prefix sum and materializes nothing. Rows are ranked within groups of keys
    that share their high bits, then group sizes are summed at each higher level. Keys are unique,
    so ``_LEVEL_BITS`` bounds the size of every window partition.
    """

    def with_prefix_sum(counts: DataFrame, bits: int, *parent_bits: int) -> DataFrame:
        """Add ``_preceding``, the sum of ``_size`` over all rows with a smaller ``_key``."""
        grouped = counts.withColumn(
            "_group", shiftright("_key", bits) if parent_bits else lit(0)
        )
        window = Window.partitionBy("_group").orderBy("_key").rowsBetween(*_PRECEDING)
        local_sums = grouped.withColumn(
            "_preceding", ifnull(F.sum("_size").over(window), lit(0))
        )
        if not parent_bits:
            return local_sums
        group_counts = grouped.groupBy(col("_group").alias("_key")).agg(
            F.sum("_size").alias("_size")
        )
        offsets = with_prefix_sum(group_counts, *parent_bits).selectExpr(
            "_key AS _group", "_preceding AS _base"
        )
        return local_sums.join(offsets, "_group").withColumn(
            "_preceding", expr("_preceding + _base")
        )

    counts = df.withColumns({"_key": col(key).cast("bigint"), "_size": lit(1)})
    numbered = with_prefix_sum(counts, *_LEVEL_BITS).withColumn(
        output_col, col("_preceding") + start
    )
    return numbered.select(*dict.fromkeys([*df.columns, output_col]))


def number_without_shuffle(
    df: DataFrame, output_col: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``, in arbitrary order and without a shuffle.

    ``df`` is read twice, so its partitioning must be deterministic, as it is for a
    micro-batch.
    """
    return _offsets_to_row_numbers(_with_row_offsets(df), output_col, start)


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if ``df`` is empty."""
    return df.agg(coalesce(F.max("id"), lit(0))).first()[0]


def with_running_min_max(
    sliced: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    least: Mapping[str, Column],
    greatest: Mapping[str, Column] | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Add running minimums and maximums over the preceding rows with the same ``keys``.

    ``sliced`` must come from :func:`slice_by_range` on ``order_col``. Set ``backwards`` to use the
    following rows instead. Windows run within each slice and only per-slice aggregates are
    combined, so a hot key stays distributed across slices.
    """
    direction = desc if backwards else asc
    preceding = Window.rowsBetween(*_PRECEDING)
    slice_window = preceding.partitionBy(*keys, SLICE_ID).orderBy(direction(order_col))
    cross_slice_window = preceding.partitionBy(*keys).orderBy(direction(SLICE_ID))
    agg_specs = [(name, value, F.min, F.least) for name, value in least.items()]
    agg_specs += [
        (name, value, F.max, F.greatest) for name, value in (greatest or {}).items()
    ]

    prior_slice_aggs = (
        sliced.groupBy(*keys, SLICE_ID)
        .agg(*(agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs))
        .withColumns(
            {
                name: agg_fn(name).over(cross_slice_window)
                for name, _, agg_fn, _ in agg_specs
            }
        )
    )
    return sliced.join(prior_slice_aggs, [*keys, SLICE_ID]).withColumns(
        {
            name: merge_fn(name, agg_fn(value).over(slice_window))
            for name, value, agg_fn, merge_fn in agg_specs
        }
    )


def partition_row_offset() -> Column:
    """Return the row's 0-based offset within its partition."""
    return monotonically_increasing_id() % MAX_ROWS_PER_PARTITION


def _with_row_offsets(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {SLICE_ID: spark_partition_id(), ROW_OFFSET: partition_row_offset()}
    )


def _offsets_to_row_numbers(
    sliced: DataFrame, output_col: str, start: int
) -> NumberedRows:
    """Convert offsets within slices to global row numbers, collecting only one count per slice."""
    sizes = dict(sliced.groupBy(SLICE_ID).count().collect())
    slice_starts = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    starts_array = split(lit(",".join(map(str, slice_starts))), ",").cast(
        "array<bigint>"
    )
    row_number = starts_array[col(SLICE_ID)] + col(ROW_OFFSET)
    return NumberedRows(
        sliced.withColumn(output_col, row_number).drop(SLICE_ID, ROW_OFFSET),
        sum(sizes.values()),
    )
