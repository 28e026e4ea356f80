"""Case-insensitive wildcard search with pagination, for one query or a batch of requests."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    when,
)

from matinee.execution import materialize
from matinee.functions import patterns
from matinee.operators.blocks import compute_block_count
from matinee.operators.joins import join_summary
from matinee.operators.matching import PatternMatcher, normalize_pattern
from matinee.operators.ordering import (
    ROW_OFFSET,
    SLICE_ID,
    slice_by_range,
    top_rows_per_key,
)

PAGE_SIZE = 20
CHUNK_ROWS = 4096

MOVIE_FIELDS = ("title", "genres")
ACCOUNT_FIELDS = ("username", "email")

# Bounds on rows per task: matching a row is far more expensive than reading it.
_SLICE_ROWS = (2_000, 1_000_000)
_PAGE = ["pattern", "skip", "per_page"]
_REGION = [SLICE_ID, "chunk"]
_CHUNK = ["pattern", *_REGION]


class Page(NamedTuple):
    """One page of results, with the total row and page counts."""

    rows: DataFrame
    total: int
    pages: int
    current_page: int


def filter_by_text(
    rows: DataFrame, fields: Sequence[str], text: str | None
) -> DataFrame:
    """Keep rows where any of ``fields`` matches ``text``. A null or empty text keeps all rows."""
    if not text:
        return rows
    regex = (
        rows.sparkSession.range(1)
        .select(patterns.to_regex(lower(lit(text))))
        .first()[0]
    )
    return rows.filter(reduce(or_, (lower(field).rlike(regex) for field in fields)))


def paginate(rows: DataFrame, page: int = 1, per_page: int = PAGE_SIZE) -> Page:
    """Return one page of ``rows`` in id order. A page past the end is empty but includes totals."""
    page = max(page, 1)
    per_page = per_page if per_page >= 1 else PAGE_SIZE
    total = rows.count()
    offset = min((page - 1) * per_page, total)
    page_rows = rows.orderBy("id").offset(offset).limit(min(per_page, total - offset))
    return Page(page_rows, total, (total + per_page - 1) // per_page, page)


def first_matches(
    requests: DataFrame, rows: DataFrame, fields: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` matching rows with the smallest ids for each request.

    ``requests`` has ``request_id`` and ``search_text``; an empty text matches nothing. The result
    has ``request_id``, ``position`` and the columns of ``rows``.
    """
    queries = requests.select("request_id", _search_pattern()).filter(
        col("pattern") != ""
    )
    matches = PatternMatcher(queries, rows, fields).matches().select("pattern", "id")
    top_matches = top_rows_per_key(matches, "pattern", ["id"], limit, "position").join(
        rows, "id"
    )
    return join_summary(queries, top_matches, "pattern").select(
        "request_id", "position", *rows.columns
    )


def paged_matches(
    requests: DataFrame,
    rows: DataFrame,
    fields: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each request's page of matching rows in id order, with totals.

    ``requests`` has ``request_id``, ``search_text``, ``page`` and ``per_page``; an empty text
    matches all rows. The result has ``request_id``, ``position``, the columns of ``rows``,
    ``total`` and ``pages``. An empty page yields one row at position 0 with only the totals.

    A pattern may match the whole table, so its matches are neither materialized nor ranked in a
    single task. They are counted per chunk of ``chunk_rows`` consecutive rows. The counts locate
    each page, and only the chunks that overlap a page are matched again to fetch their ids.
    """
    per_page = (
        when(col("per_page") >= 1, col("per_page")).otherwise(PAGE_SIZE).cast("bigint")
    )
    offset = (greatest("page", lit(1)) - 1) * per_page
    queries = materialize(
        requests.select(
            "request_id",
            _search_pattern(),
            offset.alias("skip"),
            per_page.alias("per_page"),
        )
    )

    num_slices = compute_block_count(rows.sparkSession, rows.count(), _SLICE_ROWS)
    sliced = slice_by_range(rows.select("id", *fields), ["id"], num_slices)
    chunked = sliced.withColumn("chunk", expr(f"{ROW_OFFSET} DIV {chunk_rows}"))
    matcher = PatternMatcher(queries, chunked, fields, _REGION)
    match_counts = (
        matcher.matches().groupBy(*_CHUNK, "anchor").agg(count("*").alias("size"))
    )
    chunks = materialize(match_counts)
    totals = chunks.groupBy("pattern").agg(F.sum("size").alias("total"))
    pages = join_summary(
        queries.select(_PAGE).distinct(), totals, "pattern", "left"
    ).fillna({"total": 0})
    entries = _page_entries(pages, chunks, matcher, chunk_rows).join(rows, "id")
    return join_summary(queries, pages.join(entries, _PAGE, "left"), _PAGE).select(
        "request_id",
        coalesce("position", lit(0)).alias("position"),
        *rows.columns,
        "total",
        expr("(total + per_page - 1) DIV per_page").alias("pages"),
    )


def _search_pattern() -> Column:
    return normalize_pattern(col("search_text")).alias("pattern")


def _page_entries(
    pages: DataFrame, chunks: DataFrame, matcher: PatternMatcher, chunk_rows: int
) -> DataFrame:
    """Return the ``position`` and ``id`` of every match on each page.

    Pages and chunks are both ranges over a pattern's matches. The range join runs as an equi-join
    on bins of ``chunk_rows`` matches, keeping each pair only in the bin where its overlap starts.
    """

    def bin_index(match_offset: Column) -> Column:
        return call_function("div", match_offset, lit(chunk_rows))

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(bin_index(start), bin_index(end - 1)))

    page_start = col("skip")
    chunk_start = col("before")
    match_count = col("size")
    page_end = least(page_start + col("per_page"), col("total"))
    overlap_start = greatest(page_start, chunk_start)
    overlap_end = least(page_end, chunk_start + match_count)

    chunk_window = Window.partitionBy("pattern").orderBy(SLICE_ID, "chunk")
    chunk_offsets = chunks.withColumn(
        "before", F.sum("size").over(chunk_window) - match_count
    )
    chunk_ranges = chunk_offsets.withColumn(
        "stretch", explode_bins(chunk_start, chunk_start + match_count)
    )
    overlaps = materialize(
        pages.filter(page_start < page_end)
        .withColumn("stretch", explode_bins(page_start, page_end))
        .join(chunk_ranges, ["pattern", "stretch"])
        .filter(
            (overlap_start < overlap_end) & (bin_index(overlap_start) == col("stretch"))
        )
    )
    matches_by_chunk = matcher.matches_in(overlaps).groupBy(_CHUNK)
    ids = F.slice(
        "ids",
        (overlap_start - chunk_start + 1).cast("int"),
        (overlap_end - overlap_start).cast("int"),
    )
    return (
        join_summary(
            overlaps,
            matches_by_chunk.agg(sort_array(collect_list("id")).alias("ids")),
            _CHUNK,
        )
        .select(
            *_PAGE, overlap_start.alias("start"), posexplode(ids).alias("index", "id")
        )
        .select(*_PAGE, expr("INT(start - skip + index + 1)").alias("position"), "id")
    )
