"""Exact substring deduplication across documents, using a distributed suffix array.

Suffixes are range-partitioned into buckets by their leading bytes, using sampled splitters. Each
bucket is sorted by one task with multikey quicksort, which makes duplicates adjacent. A frequent
prefix spans several buckets, so the first occurrences in each are then compared across buckets.

The suffix array is sparse, but the result is exact: see :mod:`matinee.llm.kernels.suffixes`.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from matinee.execution import materialize, releasing_shuffles, staged
from matinee.llm.corpus import CHUNK_BYTES, get_texts_by_id, uniform
from matinee.llm.kernels.suffixes import (
    RANGE_KEY,
    Suffixes,
    SuffixLayout,
    deserialize_blocks,
    concat_suffixes,
    serialize_blocks,
)
from matinee.llm.kernels.texts import chunk_slices
from matinee.llm.spans import gaps, with_spans
from matinee.operators.blocks import compute_block_count
from matinee.operators.joins import join_summary
from matinee.operators.ordering import number_rows

PASSAGE_BYTES = 50
BUCKET_SUFFIXES = 150_000
# The splitters for this many buckets take 32 MB. A larger corpus gets larger buckets.
MAX_BUCKETS = 2**21
FAN_OUT = 4096
WAVES = 16

_BLOCKS = "bucket int, keys binary, places binary"
_VERDICTS = "doc_id bigint, start int, end int, passage binary"
_TASK_BUCKETS = (1, 8)
_SAMPLES_PER_BUCKET = 128
_HELD_SUFFIXES = 400_000

# Extracts the suffixes from a record batch.
_SuffixReader = Callable[[pa.RecordBatch], Iterator[Suffixes]]


def remove_repeated_passages(
    docs: DataFrame,
    passage_bytes: int = PASSAGE_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove substrings of ``passage_bytes`` UTF-8 bytes that also occur in a smaller ``doc_id``.

    Substrings may overlap, never span documents, and are matched against the original input.
    Duplicates within a single document are kept. Returns one row per document with ``doc_id``,
    ``n_bytes``, the removed byte ranges ``spans`` and the remaining bytes ``kept``. A removal may
    split a multi-byte character.

    Null texts are treated as empty. Rows with a null id are dropped, and the rest are deduplicated
    by id. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    layout = SuffixLayout(passage_bytes)
    texts = get_texts_by_id(docs).withColumn("text", col("text").cast("binary"))
    splitters = _sample_splitters(texts, layout, bucket_suffixes)
    bucket_results = _sort_in_passes(texts, layout, splitters)
    within_bucket = bucket_results.filter(col("passage").isNull()).drop("passage")
    cross_bucket = _find_cross_bucket_duplicates(
        bucket_results.filter(col("passage").isNotNull())
    )

    text = col("text")
    num_bytes = octet_length("text")
    kept_segments = transform(
        gaps(col("spans"), num_bytes),
        lambda gap: text.substr(gap["start"] + 1, gap["length"]).cast("string"),
    )
    return with_spans(texts, within_bucket.unionByName(cross_bucket)).select(
        "doc_id",
        num_bytes.cast("bigint").alias("n_bytes"),
        "spans",
        array_join(kept_segments, "").cast("binary").alias("kept"),
    )


def _sample_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> np.ndarray:
    """Sample random excerpts to choose range keys about ``bucket_suffixes`` suffixes apart."""

    def extract_range_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffixes in layout.suffixes(*batch.columns):
                keys = pa.array(suffixes.range_keys().tolist(), pa.binary())
                yield pa.record_batch({"key": keys})

    samples_per_bucket = min(_SAMPLES_PER_BUCKET, bucket_suffixes)
    stride = 4 * layout.length
    num_windows = ceil(octet_length("text") / stride)
    num_samples = floor(
        num_windows * samples_per_bucket / bucket_suffixes + uniform("doc_id")
    )
    start = (floor(uniform("doc_id", "draw") * num_windows) * stride + 1).cast("int")
    keys = (
        texts.withColumn(
            "draw", explode(when(num_samples > 0, sequence(lit(1), num_samples)))
        )
        .select(
            "doc_id",
            col("text").substr(start, lit(stride + layout.length - 1)).alias("t"),
        )
        .mapInArrow(extract_range_keys, "key binary")
    )
    ranked_keys, num_keys = number_rows(keys.distinct(), ["key"], "rank")
    step = max(samples_per_bucket, math.ceil(num_keys / MAX_BUCKETS))
    splitters = ranked_keys.filter(col("rank") % step == 0).select("key").toArrow()
    return np.sort(np.array(splitters["key"].to_pylist(), RANGE_KEY))


def _sort_in_passes(
    texts: DataFrame, layout: SuffixLayout, splitters: np.ndarray
) -> DataFrame:
    """Sort all buckets and return their materialized duplicates and cross-bucket candidates.

    A task that writes to too many buckets produces blocks too small to compress. Above ``FAN_OUT``
    buckets, the suffixes are therefore first staged in ``WAVES`` coarse ranges. These are sorted
    sequentially, so only a small fraction of the suffixes is on disk twice at any time.
    """

    def extract_suffixes(batch: pa.RecordBatch) -> Iterator[Suffixes]:
        return layout.suffixes(*batch.columns)

    sort = partial(_sort_buckets, layout, splitters)
    buckets = range(len(splitters) + 1)
    if len(buckets) <= FAN_OUT:
        return sort(texts, extract_suffixes, buckets)
    width = math.ceil(len(buckets) / WAVES)
    with staged(
        _partition_suffixes(texts, extract_suffixes, splitters, width), "bucket"
    ) as blocks:
        pass_results = [
            sort(
                blocks.filter(col("bucket") == start),
                _read_suffix_blocks,
                buckets[start : start + width],
            )
            for start in buckets[::width]
        ]
    return reduce(DataFrame.union, pass_results)


def _sort_buckets(
    layout: SuffixLayout,
    splitters: np.ndarray,
    rows: DataFrame,
    reader: _SuffixReader,
    buckets: range,
) -> DataFrame:
    """Shuffle the suffixes in ``rows`` into ``buckets``, sort each, and materialize the results.

    Above ``FAN_OUT`` buckets, the shuffle runs in several levels of progressively narrower ranges.
    """

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        return layout.verdicts(
            deserialize_blocks(blocks), splitters[max(bucket - 1, 0) : bucket + 1]
        )

    widths = [1]
    while widths[0] * FAN_OUT < len(buckets):
        widths.insert(0, widths[0] * FAN_OUT)
    num_tasks = compute_block_count(rows.sparkSession, len(buckets), _TASK_BUCKETS)
    blocks = _partition_suffixes(rows, reader, splitters, widths[0])
    for parent_width, width in pairwise(widths):
        low = greatest("bucket", lit(buckets.start))
        high = least(col("bucket") + parent_width, lit(buckets.stop))
        salted_bucket = low - buckets.start + pmod(xxhash64("places"), high - low)
        repartitioned = blocks.repartitionById(
            num_tasks, (salted_bucket * num_tasks / len(buckets)).cast("int")
        )
        blocks = _partition_suffixes(
            repartitioned, _read_suffix_blocks, splitters, width
        )
    by_bucket = blocks.repartitionById(num_tasks, "bucket").groupBy("bucket")
    with releasing_shuffles(rows.sparkSession):
        return materialize(by_bucket.applyInArrow(sort_bucket, _VERDICTS))


def _partition_suffixes(
    rows: DataFrame, reader: _SuffixReader, splitters: np.ndarray, width: int
) -> DataFrame:
    """Serialize the suffixes in ``rows`` into blocks, each for one range of ``width`` buckets."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for suffixes in chain.from_iterable(map(reader, batches)):
            buffer.append(suffixes)
            num_buffered += len(suffixes.keys)
            if num_buffered >= _HELD_SUFFIXES:
                buffer = [concat_suffixes(buffer)]
                num_buffered = 0
                yield serialize_blocks(buffer.pop(), splitters, width)
        if num_buffered:
            yield serialize_blocks(concat_suffixes(buffer), splitters, width)

    return rows.mapInArrow(partition_batches, _BLOCKS)


def _read_suffix_blocks(batch: pa.RecordBatch) -> Iterator[Suffixes]:
    return (
        deserialize_blocks(batch[chunk])
        for chunk in chunk_slices(batch["keys"], CHUNK_BYTES)
    )


def _find_cross_bucket_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the per-bucket first occurrences that have a smaller ``doc_id`` in another bucket."""
    first_docs = candidates.groupBy("passage").agg(F.min("doc_id").alias("first"))
    duplicates = join_summary(candidates, first_docs, "passage").filter(
        col("doc_id") > col("first")
    )
    return duplicates.select("doc_id", "start", "end")
