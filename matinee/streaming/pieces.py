"""Segmented summary tables that keep streaming writes roughly proportional to batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee.sources.warehouse import Transaction
from matinee.tables import Table


def append_segment(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Append ``merge(df)`` as a new segment of ``table``. Segments must also be merged on read.

    Once a segment is no larger than all later segments combined, it and they are compacted into the
    new one. Segment count and write amplification therefore grow logarithmically with table size.
    """
    segments = txn.segments(table)
    sizes = [(txn.root / segment).size() for segment in segments]
    eligible_indices = (
        i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
    )
    segments_to_compact = segments[next(eligible_indices, len(segments)) :]
    df = table.conform(df)
    if segments_to_compact:
        df = df.union(txn.read(table, segments_to_compact))
    txn.rewrite(table, segments_to_compact, table.conform(merge(df)))
