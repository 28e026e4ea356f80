"""Half-open position ranges within documents, from ``start`` (inclusive) to ``end`` (exclusive)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def with_spans(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a ``spans`` column to ``texts`` with each document's ``ranges``, merged and sorted.

    ``ranges`` has ``doc_id``, ``start`` and ``end``. Overlapping or adjacent ranges are merged.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = count_if("after_gap").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        ranges.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", run_id)
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return texts.join(merged, "doc_id", "left").withColumn("spans", spans)


def gaps(spans: Column, size: Column) -> Column:
    """Return the ``start`` and ``length`` of the gaps before, between and after sorted ``spans``."""
    return zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(size)),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )


def total_length(spans: Column) -> Column:
    """Return the total number of positions covered by disjoint ``spans``."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
