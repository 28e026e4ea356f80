"""Benchmark decontamination: detect and remove benchmark passages in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Benchmark items are
indexed in a generalised suffix automaton, and each document's words are streamed through it
map-side. A benchmark that is too large for one automaton is sharded. To avoid a corpus scan per
additional shard, one pass with a Bloom filter over many shards' windows selects candidate texts,
and only those are run through the automata. The resulting hits are joined back to the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from matinee.execution import materialize
from matinee.llm.corpus import CHUNK_BYTES, apply_text_udf
from matinee.llm.kernels.automaton import SuffixAutomaton
from matinee.llm.kernels.ragged import find_true_runs
from matinee.llm.kernels.texts import (
    NORMALISATION_TABLE,
    split_normalised_words,
    chunk_slices,
)
from matinee.llm.kernels.window_filter import WindowFilter
from matinee.llm.spans import SPANS_TYPE, total_length
from matinee.operators.joins import skew_aware_join

# The automaton for a shard of this size uses about 150 MB per task.
SHARD_BYTES = 2**20
# A filter is as large as the combined text of its shards: about 32 MB per task.
SHARDS_PER_FILTER = 32
MAX_HIT_SHARE = 0.5

_FINDING_TYPE = (
    f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>, cut_text string"
)
_FINDING = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "item_ids": pa.list_(pa.string()),
        "cut_text": pa.string(),
    }
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match must span at least ``words`` words, or the fraction ``coverage`` of its item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, num_item_words: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return max(min(self.words, math.ceil(self.coverage * num_item_words)), 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report the word spans that match a benchmark item, for every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the word ranges ``spans``, the matched ``item_ids``
    as sorted strings, and ``text`` with the spans removed. Null and empty texts have no words, in
    both documents and items. An item with a null id still matches, but is not listed. Texts are
    never truncated, other columns are ignored, and empty input gives no rows.
    """
    result = col("finding")
    return _with_contamination(
        docs.select("doc_id", "text"), benchmark, thresholds, shard_bytes
    ).select(
        "doc.doc_id",
        result["n_words"].alias("n_words"),
        total_length(result["spans"]).alias("n_hit"),
        result["spans"].alias("spans"),
        result["item_ids"].alias("item_ids"),
        coalesce(result["cut_text"], "doc.text").alias("text"),
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_share: float = MAX_HIT_SHARE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove matches from ``text``; drop rows with a matched word fraction above ``max_hit_share``.

    Matching runs on the original text. If ``n_chars`` is present, it is updated for shortened texts.
    All other columns, and rows without a match, are unchanged.
    """
    result, doc = col("finding"), col("doc")
    cleaned_doc = doc.withField("text", result["cut_text"])
    if "n_chars" in docs.columns:
        length = F.length(result["cut_text"]).cast(docs.schema["n_chars"].dataType)
        cleaned_doc = cleaned_doc.withField("n_chars", length)
    return (
        _with_contamination(docs, benchmark, thresholds, shard_bytes)
        .filter(total_length(result["spans"]) <= max_hit_share * result["n_words"])
        .select(
            when(result["cut_text"].isNull(), doc).otherwise(cleaned_doc).alias("doc")
        )
        .select("doc.*")
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds, shard_bytes: int
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its match result over all shards as ``finding``."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    items = items.withColumn(
        "shard", pmod(xxhash64("item_id", "text"), lit(num_shards))
    )

    def collect_shards(first_shard: int, count: int) -> pa.Table:
        return (
            items.filter(col("shard").between(first_shard, first_shard + count - 1))
            .distinct()
            .toArrow()
        )

    hits = [
        shard_hits
        for first_shard in range(1, num_shards, SHARDS_PER_FILTER)
        for shard_hits in _materialize_shard_hits(
            docs, collect_shards(first_shard, SHARDS_PER_FILTER), thresholds
        )
    ]
    keyed_docs = docs.select(struct("*").alias("doc"), "doc_id", _text_digest())
    previous_result = _null_match_result()
    if hits:
        keyed_docs = skew_aware_join(
            keyed_docs,
            _merge_shard_hits(hits),
            "digest",
            "left",
            like=keyed_docs.drop("doc"),
        )
        previous_result = col("earlier")
    return keyed_docs.select(
        "doc",
        _update_match_result(
            collect_shards(0, 1), thresholds, "doc.text", previous_result
        ),
    )


def _text_digest() -> Column:
    return sha2("text", 256).alias("digest")


def _null_match_result() -> Column:
    return lit(None).cast(f"struct<{_FINDING_TYPE}>")


def _materialize_shard_hits(
    docs: DataFrame, items: pa.Table, thresholds: MatchThresholds
) -> Iterator[DataFrame]:
    """Yield the hits for each shard of ``items``, keyed by ``digest``, scanning ``docs`` once."""
    may_match = apply_text_udf(
        _build_window_filter(items["text"].combine_chunks(), thresholds).passes,
        "boolean",
    )
    candidates = materialize(docs.select("text").filter(may_match).distinct())
    for shard in items["shard"].unique():
        shard_items = items.filter(pc.field("shard") == shard)
        result = _update_match_result(
            shard_items, thresholds, "text", _null_match_result()
        )
        shard_results = candidates.select(_text_digest(), result).select(
            "digest", "finding.*"
        )
        yield materialize(shard_results.drop("cut_text").filter("size(spans) > 0"))


def _build_window_filter(texts: pa.Array, thresholds: MatchThresholds) -> WindowFilter:
    window_filter = WindowFilter(texts.nbytes)
    for chunk in chunk_slices(texts, CHUNK_BYTES):
        words = split_normalised_words(texts[chunk])
        window_filter.add(
            words, np.fromiter(map(thresholds.window, np.diff(words.offsets)), np.int64)
        )
    return window_filter


def _merge_shard_hits(hits: list[DataFrame]) -> DataFrame:
    """Aggregate the hits from all shards by ``digest`` into the struct column ``earlier``."""
    list_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    null_cut_text = lit(None).cast("string").alias("cut_text")
    merged = struct(F.max("n_words").alias("n_words"), *list_aggs, null_cut_text).alias(
        "earlier"
    )
    return materialize(reduce(DataFrame.union, hits).groupBy("digest").agg(merged))


def _update_match_result(
    items: pa.Table, thresholds: MatchThresholds, text: str, previous_result: Column
) -> Column:
    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = _ShardMatcher(items, thresholds)
        for texts, previous_results in batches:
            for chunk in chunk_slices(texts, CHUNK_BYTES):
                yield matcher.findings(texts[chunk], previous_results[chunk])

    return (
        arrow_udf(match_batches, _FINDING_TYPE)
        .asNondeterministic()(text, previous_result)
        .alias("finding")
    )


class _ShardMatcher:
    """Matches texts against the suffix automaton of one benchmark shard."""

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        words = split_normalised_words(items["text"].combine_chunks())
        tokens = [ids.tolist() for ids in np.split(words.ids, words.offsets[1:-1])]
        self._automaton = SuffixAutomaton(
            tokens, [thresholds.window(len(ids)) for ids in tokens]
        )
        self._shortest = min(
            (thresholds.window(len(ids)) for ids in tokens if ids), default=1
        )
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()

    def findings(self, texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        """Merge this shard's matches in ``texts`` into ``previous_results``, which may have nulls."""
        words = split_normalised_words(texts)
        results = [
            result
            or {"n_words": num_words, "spans": [], "item_ids": [], "cut_text": None}
            for result, num_words in zip(
                previous_results.to_pylist(), np.diff(words.offsets).tolist()
            )
        ]
        # Out-of-vocabulary words and the -1 sentinel after each text both reset the automaton.
        # Only runs between resets that are at least as long as the shortest window can match.
        tokens = np.insert(words.numbered_by(self._vocabulary), words.offsets[1:], -1)
        text_offsets = words.offsets + np.arange(len(words.offsets))
        runs = np.column_stack(find_true_runs(tokens >= 0))
        runs = runs[np.diff(runs).ravel() >= self._shortest]
        rows = text_offsets.searchsorted(runs[:, 0], "right") - 1
        hit_mask = np.zeros(len(tokens), bool)
        windows_by_row = defaultdict(set)
        for row, (start, end) in zip(rows.tolist(), runs.tolist()):
            matches = self._automaton.matches(tokens[start:end].tolist())
            for match_end, (state, length) in enumerate(matches, start + 1):
                if length >= self._shortest:
                    for window_state, size in self._automaton.windows(state, length):
                        hit_mask[match_end - size : match_end] = True
                        windows_by_row[row].add((window_state, size))
        for row, result in enumerate(results):
            if row in windows_by_row or result["spans"]:
                text = texts[row].as_buffer().to_pybytes()
                self._record(
                    result,
                    hit_mask[text_offsets[row] : text_offsets[row + 1]],
                    windows_by_row[row],
                    text,
                )
        return pa.array(results, _FINDING)

    def _record(
        self, result: dict, hit_mask: np.ndarray, windows: set, text: bytes
    ) -> None:
        for span in result["spans"]:
            hit_mask[span["start"] : span["end"]] = True
        item_ids = set(result["item_ids"])
        for window in windows:
            item_ids.update(
                self._item_ids[item] for item in self._automaton.items_with(*window)
            )
        starts, ends = find_true_runs(hit_mask)
        result["spans"] = [
            {"start": start, "end": end} for start, end in zip(starts, ends)
        ]
        result["item_ids"] = sorted(item_ids - {None})
        result["cut_text"] = _remove_word_spans(text, starts, ends)


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    """Remove the given word spans from ``text``, including the separators inside each span."""
    word_starts, word_ends = find_true_runs(
        np.frombuffer(text.translate(NORMALISATION_TABLE), np.uint8) != ord(" ")
    )
    retained_ranges = zip([0, *word_ends[ends - 1]], [*word_starts[starts], len(text)])
    return b"".join(text[start:end] for start, end in retained_ranges).decode(
        errors="replace"
    )
