"""Maintenance operations for large, growing tables that avoid full rewrites."""

import math
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace

from matinee.sources.filesystem import HadoopPath
from matinee.sources.warehouse import Snapshot, Transaction
from matinee.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


def delete_where(txn: Transaction, table: Table, condition: Column) -> int:
    """Delete matching rows and return the deleted count. Only affected segments are rewritten."""
    if not txn.segments(table):
        return 0
    counts_by_file = (
        txn.read(table).filter(condition).groupBy("_metadata.file_path").count()
    )
    dir_stats = (
        counts_by_file.groupBy(regexp_replace("file_path", r"/[^/]*\z", ""))
        .agg(F.min("file_path").alias("file"), F.sum("count").alias("rows"))
        .collect()
    )
    if affected_segments := _find_segments_for_files(
        txn, table, [row.file for row in dir_stats]
    ):
        remaining_df = txn.read(table, affected_segments).filter(
            ~condition.eqNullSafe(True)
        )
        txn.rewrite(table, affected_segments, remaining_df)
    return sum(row.rows for row in dir_stats)


def compact(txn: Transaction, table: Table) -> int:
    """Compact the small segments created by frequent appends and return the number merged."""
    sizes = {s: HadoopPath(txn.spark, txn.path(s)).size() for s in txn.segments(table)}
    small_segments = [
        segment for segment, size in sizes.items() if size < TARGET_FILE_BYTES
    ]
    if table.stored_by:
        partition_counts = Counter(
            segment.rpartition("/")[2] for segment in small_segments
        )
        small_segments = [
            s for s in small_segments if partition_counts[s.rpartition("/")[2]] > 1
        ]
    if len(small_segments) < 2:
        return 0
    # Merge the file schemas, since other jobs may write more columns than ``table`` declares.
    df = txn.spark.read.parquet(*map(txn.path, small_segments), mergeSchema=True)
    num_files = math.ceil(
        sum(sizes[segment] for segment in small_segments) / TARGET_FILE_BYTES
    )
    txn.rewrite(table, small_segments, df.coalesce(num_files))
    return len(small_segments)


def find_orphaned_dirs(snapshot: Snapshot, written_before: datetime) -> list[str]:
    """List directories their table no longer references, for an operator to archive or delete."""

    def find_orphans(
        directory: str, segments: set[str], parent_dirs: set[str]
    ) -> Iterator[str]:
        expired_names = set((snapshot.root / directory).children(written_before))
        for name in (snapshot.root / directory).children():
            if (child := f"{directory}/{name}") in parent_dirs:
                yield from find_orphans(child, segments, parent_dirs)
            elif child not in segments and name in expired_names:
                yield snapshot.path(child)

    orphaned_dirs = []
    for table in snapshot.root.children():
        segments = set(snapshot.segments(table))
        orphaned_dirs += find_orphans(
            table, segments, {s.rpartition("/")[0] for s in segments}
        )
    return orphaned_dirs


def _find_segments_for_files(
    snapshot: Snapshot, table: Table, file_uris: list[str]
) -> list[str]:
    """Return the segments that match one of the given files or contain one at any depth."""
    files = (str(HadoopPath(snapshot.spark, unquote(uri))) for uri in file_uris)
    prefixes = {
        prefix
        for file in files
        for prefix in accumulate(file.split("/"), "{}/{}".format)
    }
    return [
        segment
        for segment in snapshot.segments(table)
        if snapshot.path(segment) in prefixes
    ]
