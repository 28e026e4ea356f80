"""Match search patterns to rows using an inverted n-gram index.

To avoid a cross join, each pattern is assigned an *anchor*: the rarest byte n-gram that its
matches must contain. Rows are indexed once, by the hashes of the n-grams that are candidate
anchors for some pattern. A row's text is fetched only to verify the patterns whose anchor it
contains.

A wildcard-only pattern has no n-grams. It only imposes a minimum length, so it is evaluated
directly on the rows, without a join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    contains,
    explode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_like,
    repeat,
    replace,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from matinee.execution import materialize
from matinee.functions import patterns
from matinee.operators.joins import join_summary, spread_join

# Patterns are broadcast up to this total size and shuffled above it.
BROADCAST_BYTES = 2**24

_BYTES_PER_PATTERN = 64
# Each pattern uses the largest n-gram width that fits in its longest literal.
_GRAM_WIDTHS = (1, 2, 4, 8)
# Any n-gram of a pattern is a valid anchor. The rarest of this many is selective enough.
_ANCHOR_CHOICES = 64


def normalize_pattern(search_text: Column) -> Column:
    """Lowercase the search text and canonicalize equivalent wildcard-only patterns."""
    text = coalesce(lower(search_text), lit(""))
    without_percent = replace(text, lit("%"))
    return (
        when(~text.rlike(r"\A[%_]+\z"), text)
        .when(without_percent == "", "%")
        .otherwise(without_percent)
    )


class PatternMatcher:
    """Match each distinct ``pattern`` in ``queries`` against the ``fields`` of ``rows``.

    A match contains the ``pattern``, its ``anchor``, and the row's unique ``id`` and integer
    ``region_cols``. The empty pattern matches every row, even one whose fields are all null.
    """

    def __init__(
        self,
        queries: DataFrame,
        rows: DataFrame,
        fields: Sequence[str],
        region_cols: Sequence[str] = (),
    ):
        self._fields = fields
        self._region = list(region_cols)
        self._keys = ["id", *region_cols]
        self._rows = rows.select(
            *self._keys, *(lower(field).alias(field) for field in fields)
        )
        candidates = materialize(
            _anchor_candidates(queries.select("pattern").distinct())
        )
        pattern_bytes = octet_length("pattern") + 8 * size("grams") + _BYTES_PER_PATTERN
        wildcard_length = when(col("width").isNull(), _min_match_length(col("pattern")))
        widths, self._bare_lengths, total_bytes = candidates.agg(
            collect_set("width"), collect_set(wildcard_length), F.sum(pattern_bytes)
        ).first()
        self._broadcast = (total_bytes or 0) <= BROADCAST_BYTES
        self._choices = candidates.select("pattern", explode("grams").alias("anchor"))
        anchors = self._choices.select("anchor").distinct()
        self._index = materialize(
            self._join(self._grams(widths or [1]), anchors, "left_semi")
        )

    def matches(self) -> DataFrame:
        """Return all matching (pattern, row) pairs."""
        anchor_counts = self._index.groupBy("anchor").count()
        sort_key = struct(coalesce("count", lit(0)), "anchor")
        anchors = (
            join_summary(self._choices, anchor_counts, "anchor", "left")
            .groupBy("pattern")
            .agg(F.min(sort_key)["anchor"].alias("anchor"))
        )
        return self._tested(self._join(self._index, _with_regex(anchors))).union(
            self._bare()
        )

    def matches_in(self, regions: DataFrame) -> DataFrame:
        """Return the matches whose ``pattern``, ``anchor`` and region appear in ``regions``."""
        region_keys = regions.select("pattern", "anchor", *self._region).distinct()
        candidates = self._index.join(
            _with_regex(region_keys), ["anchor", *self._region]
        )
        wildcard_matches = self._bare().join(
            region_keys, ["pattern", *self._region], "left_semi"
        )
        return self._tested(candidates).unionByName(wildcard_matches)

    def _join(
        self, postings: DataFrame, anchors: DataFrame, how: str = "inner"
    ) -> DataFrame:
        # Force the join strategy: the optimizer assumes the exploded n-grams are no larger than
        # their source rows.
        if self._broadcast:
            return postings.join(broadcast(anchors), "anchor", how)
        return spread_join(postings, anchors.hint("merge"), "anchor", how)

    def _grams(self, widths: list[int]) -> DataFrame:
        """Return each row's keys paired with each of its distinct n-gram hashes.

        Byte n-grams work as well as character n-grams here, and can be sliced without scanning
        from the start of the string.
        """
        text = concat_ws("\n", *self._fields).cast("binary").alias("text")
        hashes = array_distinct(_ngram_hashes(col("text"), col("width")))
        with_width = self._rows.select(*self._keys, text).withColumn(
            "width", explode(lit(widths))
        )
        return with_width.select(*self._keys, explode(hashes).alias("anchor"))

    def _tested(self, candidates: DataFrame) -> DataFrame:
        pattern, regex = col("pattern"), col("regex")
        conditions = (
            when(regex.isNull(), contains(field, pattern)).otherwise(
                regexp_like(field, regex)
            )
            for field in self._fields
        )
        with_text = candidates.join(self._rows.drop(*self._region), "id")
        return with_text.filter(reduce(or_, conditions)).select(
            "pattern", "anchor", *self._keys
        )

    def _bare(self) -> DataFrame:
        min_length = col("least")
        max_field_length = greatest(lit(-1), *map(length, self._fields))
        pattern = (
            when(min_length == 0, "%")
            .otherwise(repeat(lit("_"), min_length))
            .alias("pattern")
        )
        return (
            self._rows.filter(lit(bool(self._bare_lengths)))
            .withColumn("least", explode(lit(self._bare_lengths).cast("array<int>")))
            .filter(max_field_length >= min_length)
            .select(pattern, lit(None).cast("bigint").alias("anchor"), *self._keys)
        )


def _min_match_length(pattern: Column) -> Column:
    """Return the minimum field length for a wildcard-only pattern, or -1 if null also matches."""
    return when(pattern == "", -1).when(pattern == "%", 0).otherwise(length(pattern))


def _ngram_hashes(text: Column, width: Column) -> Column:
    starts = when(length(text) >= width, sequence(lit(1), length(text) - width + 1))
    return transform(starts, lambda start: xxhash64(substring(text, start, width)))


def _anchor_candidates(distinct_patterns: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its n-gram ``width`` and candidate anchor hashes, ``grams``."""
    width = col("width")
    literals = patterns.extract_literals(col("pattern")).cast("array<binary>")
    usable_widths = (when(col("longest") >= n, n) for n in _GRAM_WIDTHS)
    usable_literals = F.filter("runs", lambda literal: length(literal) >= width)
    hashes = flatten(
        transform(usable_literals, lambda literal: _ngram_hashes(literal, width))
    )
    return (
        distinct_patterns.withColumn("runs", literals)
        .withColumn("longest", array_max(transform("runs", length)))
        .withColumn("width", greatest(*usable_widths))
        .select("pattern", "width", F.slice(hashes, 1, _ANCHOR_CHOICES).alias("grams"))
    )


def _with_regex(rows: DataFrame) -> DataFrame:
    """Add a ``regex`` column, null for literal patterns that only need a substring check."""
    pattern = col("pattern")
    return rows.withColumn(
        "regex", when(~patterns.is_literal_pattern(pattern), patterns.to_regex(pattern))
    )
