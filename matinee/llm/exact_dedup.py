"""Incremental exact deduplication of new batches against immutable snapshots of earlier ones.

Texts are compared after collapsing each run of ASCII whitespace to one space. A snapshot
hash-partitions the SHA-256 digests of its texts into buckets, each with a binary fuse filter. A new
digest probes only its bucket's filter. The few candidates that pass are joined to the bucket's
entries and verified by comparing the texts byte by byte. Duplicates within a batch are grouped by
digest first, so each distinct digest is looked up only once.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    lower,
    percentile_approx,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from matinee.execution import materialize
from matinee.llm.corpus import get_texts_by_id
from matinee.llm.kernels.fuse_filter import FuseFilter, build_filter
from matinee.operators.blocks import hash_block_id, explode_block_ids
from matinee.operators.joins import prefilter_by_bitmap, spread_join

BUCKET_DIGESTS = 2**15

# Matches any run of ASCII whitespace except a single space, which needs no replacement. The
# alternation comes after the first character, so one check rejects any non-whitespace position.
_IRREGULAR_SPACE = r"\s(?:\s|(?<! ))\s*"
_FILTER_SCHEMA = "bucket int, seed int, segment_length int, slots binary"


class Snapshot(NamedTuple):
    """Immutable index of the texts that one batch added to the corpus."""

    texts: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int

    def save(self, path: str) -> None:
        """Write the snapshot to a new directory. Filters go last, as the completion marker."""
        canonical_texts = self.texts.join(
            self.entries, col("doc_id") == col("keep_id"), "left_semi"
        )
        canonical_texts.write.parquet(f"{path}/texts")
        self.entries.write.parquet(f"{path}/entries")
        self.filters.withColumn("buckets", lit(self.buckets)).write.parquet(
            f"{path}/filters"
        )


class DeduplicatedBatch(NamedTuple):
    """Deduplication result for one batch, including its ``texts`` and their ``digests``.

    ``groups`` has one row per digest, with its ``keep_id`` and number of ``copies`` in the batch.
    ``fresh`` holds the groups not found in any snapshot. ``repeated`` holds those found in a
    snapshot or with multiple copies, along with the number of copies ``dropped``.
    """

    texts: DataFrame
    digests: DataFrame
    groups: DataFrame
    fresh: DataFrame
    repeated: DataFrame

    def verdicts(self) -> DataFrame:
        """Return every ``doc_id`` in the batch with the columns of its duplicate group.

        Only repeated groups are joined; any other document is unique and is its own ``keep_id``.
        """
        groups = self.repeated.select("digest", "keep_id", "copies")
        return spread_join(self.digests, groups, "digest", "left").withColumns(
            {
                "keep_id": coalesce("keep_id", "doc_id"),
                "copies": coalesce("copies", lit(1)),
            }
        )


def load_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Load a snapshot written by :meth:`Snapshot.save`."""
    texts, entries, filters = (
        spark.read.parquet(f"{path}/{table}")
        for table in ("texts", "entries", "filters")
    )
    num_buckets = filters.agg(F.max("buckets")).first()[0] or 1
    return Snapshot(texts, entries, filters.drop("buckets"), num_buckets)


def find_exact_duplicates(
    docs: DataFrame, bucket_digests: int = BUCKET_DIGESTS
) -> DataFrame:
    """Find duplicates in a whole table by checking its newer half against a snapshot of the older.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256``. A null text is treated as empty. Rows with a null
    id are dropped, and rows that share an id count once. Texts are never truncated, other
    columns are ignored, and empty input gives no rows.
    """
    median_id = docs.agg(percentile_approx("doc_id", 0.5, 100)).first()[0] or 0
    older = deduplicate_batch(docs.filter(col("doc_id") <= median_id))
    snapshot = create_snapshot(older, bucket_digests)
    newer = deduplicate_batch(
        docs.filter(col("doc_id") > median_id), [snapshot], bucket_digests
    )
    totals = (
        older.repeated.withColumn("is_newer", lit(False))
        .unionByName(newer.repeated.withColumn("is_newer", lit(True)))
        .groupBy("digest", "keep_id")
        .agg(
            (F.sum("dropped") + 1).alias("copies"),
            bool_or("is_newer").alias("in_newer"),
        )
    )
    batches_with_totals = (
        older._replace(repeated=totals.filter(col("keep_id") <= median_id)),
        newer._replace(repeated=totals.filter("in_newer")),
    )
    return reduce(
        DataFrame.unionByName, map(DeduplicatedBatch.verdicts, batches_with_totals)
    ).select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_batch(
    docs: DataFrame,
    snapshots: Sequence[Snapshot] = (),
    bucket_digests: int = BUCKET_DIGESTS,
) -> DeduplicatedBatch:
    """Assign each document in ``docs`` to its canonical document.

    This is the snapshot document with an equal text if any, else the batch's lowest-id copy.
    """
    texts = get_texts_by_id(docs)
    digest = unhex(sha2(_normalise_whitespace("text"), 256))
    digests = materialize(texts.select("doc_id", digest.alias("digest")))
    aggregates = (F.min("doc_id").alias("keep_id"), count("*").alias("copies"))
    new_groups = materialize(digests.groupBy("digest").agg(*aggregates))
    snapshot_matches = []
    for snapshot in snapshots:
        candidates = materialize(
            _find_candidate_digests(new_groups, snapshot, bucket_digests)
        )
        snapshot_matches.append(
            materialize(_verify_candidates(candidates, texts, snapshot))
        )
        new_groups = new_groups.join(snapshot_matches[-1], "digest", "left_anti")
    groups = reduce(DataFrame.unionByName, snapshot_matches, new_groups)
    batch_duplicates = new_groups.filter(col("copies") > 1).withColumn(
        "dropped", col("copies") - 1
    )
    snapshot_duplicates = (
        matches.withColumn("dropped", col("copies")) for matches in snapshot_matches
    )
    return DeduplicatedBatch(
        texts,
        digests,
        groups,
        new_groups,
        reduce(DataFrame.unionByName, snapshot_duplicates, batch_duplicates),
    )


def create_snapshot(
    batch: DeduplicatedBatch, bucket_digests: int = BUCKET_DIGESTS
) -> Snapshot:
    """Build a snapshot of the new texts in ``batch``, with about ``bucket_digests`` per bucket."""

    def build_bucket_filter(keys: pa.Table) -> pa.Table:
        fuse_filter = build_filter(keys["key"].to_numpy())
        row = {"bucket": keys["bucket"][0].as_py(), **fuse_filter._asdict()}
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        return pa.Table.from_pylist([row], pa.schema(zip(row, types)))

    num_buckets = max(math.ceil(batch.fresh.count() / bucket_digests), 1)
    entries = batch.fresh.drop("copies").withColumn(
        "bucket", hash_block_id("digest", num_buckets)
    )
    keys = entries.select("bucket", xxhash64("digest").alias("key"))
    filters = materialize(
        keys.groupBy("bucket").applyInArrow(build_bucket_filter, _FILTER_SCHEMA)
    )
    return Snapshot(batch.texts, entries, filters, num_buckets)


def _normalise_whitespace(text: str) -> Column:
    return regexp_replace(text, _IRREGULAR_SPACE, " ")


def _find_candidate_digests(
    new_groups: DataFrame, snapshot: Snapshot, bucket_digests: int
) -> DataFrame:
    """Return digests that may be in ``snapshot``. Large batches are salted over filter replicas."""

    def probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
        if not len(filters):
            return digests.slice(0, 0)
        fuse_filter = FuseFilter(**filters.select(FuseFilter._fields).to_pylist()[0])
        return digests.filter(fuse_filter.may_contain(digests["key"].to_numpy()))

    num_salts = max(
        math.ceil(new_groups.count() / snapshot.buckets / bucket_digests), 1
    )
    probes = new_groups.withColumns(
        {
            "bucket": hash_block_id("digest", snapshot.buckets),
            "turn": hash_block_id("keep_id", num_salts),
            "key": xxhash64("digest"),
        }
    )
    filters = snapshot.filters.withColumn("turn", explode_block_ids(num_salts)).groupBy(
        "bucket", "turn"
    )
    return (
        probes.groupBy("bucket", "turn")
        .cogroup(filters)
        .applyInArrow(probe_filter, probes.schema)
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the candidates whose text is in ``snapshot``, with the snapshot's ``keep_id``.

    Entries and texts are prefiltered map-side, so few irrelevant rows are shuffled. Texts from both
    sides are grouped by normalised content, which compares them in a single shuffle. A pair holds
    the smallest id for its text on each side, so it is confirmed if one group has both ids.
    """
    probes = candidates.selectExpr("bucket", "digest", "keep_id AS doc_id", "copies")
    entries = prefilter_by_bitmap(snapshot.entries, "digest", probes)
    pairs = materialize(probes.join(entries, ["bucket", "digest"]))
    batch_texts = prefilter_by_bitmap(texts, "doc_id", pairs)
    snapshot_texts = prefilter_by_bitmap(
        snapshot.texts.toDF("keep_id", "text"), "keep_id", pairs
    )
    text_groups = (
        batch_texts.unionByName(snapshot_texts, allowMissingColumns=True)
        .groupBy(_normalise_whitespace("text"))
        .agg(F.min("doc_id").alias("doc_id"), F.min("keep_id").alias("keep_id"))
    )
    confirmed = pairs.join(text_groups, ["doc_id", "keep_id"], "left_semi")
    return confirmed.select("digest", "keep_id", "copies")
