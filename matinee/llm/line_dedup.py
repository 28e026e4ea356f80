"""Deduplication of consecutive lines, using only built-in Spark functions.

Each sliding window of lines is hashed, and an aggregation finds the first occurrence of each hash
in the corpus. These are joined back to their documents, where all other windows are duplicates.
The hash is never a join key, which avoids skew: even a window shared by a third of the corpus
costs only one shuffled row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from matinee.llm.corpus import get_texts_by_id
from matinee.llm.spans import gaps, total_length

WINDOW_LINES = 3
_DIGEST_BYTES = 16


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Keep the first occurrence of any ``window_lines`` consecutive lines and remove the rest.

    Lines are split on ``\\n`` and compared exactly. Windows overlap and are ordered by ``doc_id``
    and then by position, so duplicates within a document are also removed. All-blank windows are
    treated as formatting and kept, as are documents shorter than one window.

    Returns one row per document: ``doc_id``, ``n_lines``, ``n_removed``, the removed line ranges
    ``spans`` and the remaining ``text``. Null or empty text has no lines and is returned as empty.
    Rows with a null id are dropped, and duplicate ids count once. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    texts = get_texts_by_id(docs)
    lines = col("lines")
    spans = col("spans")
    duplicate_starts = array_except(
        _window_starts(window_lines), coalesce("firsts", array())
    )
    retained_segments = transform(
        gaps(spans, size(lines)),
        lambda gap: F.slice(lines, gap["start"] + 1, gap["length"]),
    )
    return (
        texts.join(_find_first_occurrences(texts, window_lines), "doc_id", "left")
        .withColumn("lines", _split_lines())
        .withColumn(
            "repeats",
            F.filter(
                duplicate_starts, lambda start: _window_has_text(start, window_lines)
            ),
        )
        .withColumn("spans", _windows_to_spans(col("repeats"), window_lines))
        .select(
            "doc_id",
            size(lines).cast("bigint").alias("n_lines"),
            total_length(spans).alias("n_removed"),
            "spans",
            array_join(flatten(retained_segments), "\n").alias("text"),
        )
    )


def _find_first_occurrences(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return, per ``doc_id``, the start positions (``firsts``) of windows that first occur in it."""

    def hash_window(start: Column) -> Column:
        window = array_join(F.slice("lines", start + 1, window_lines), "\n")
        return when(
            _window_has_text(start, window_lines),
            unhex(sha2(window, 256)).substr(1, _DIGEST_BYTES),
        )

    return (
        texts.select("doc_id", _split_lines().alias("lines"))
        .select(
            "doc_id",
            posexplode(transform(_window_starts(window_lines), hash_window)).alias(
                "start", "digest"
            ),
        )
        .groupBy("digest")
        .agg(F.min(struct("doc_id", "start")).alias("first"))
        .groupBy("first.doc_id")
        .agg(collect_list("first.start").alias("firsts"))
    )


def _windows_to_spans(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into line spans. ``starts`` must be ascending."""

    def find_boundaries(direction: int) -> Column:
        def is_boundary(start: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(starts, index + direction) - start) > window_lines, lit(True)
            )

        return F.filter(starts, is_boundary)

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def _split_lines() -> Column:
    return when(col("text") == "", array()).otherwise(split("text", "\n"))


def _window_starts(window_lines: int) -> Column:
    last_start = size("lines") - window_lines
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _window_has_text(start: Column, window_lines: int) -> Column:
    window = F.slice("lines", start + 1, window_lines)
    return exists(window, lambda line: btrim(line, lit(" \t\r")) != "")
