"""Test each corpus query against sample data, edge-case rows and empty tables."""

import math
import os
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from matinee.llm import queries, queries_sql
from matinee.llm.__main__ import main
from matinee.llm.tokenizing import TOKENIZER_FILE
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_packed,
    collect_by_id,
    generate_text,
    read_rows,
    read_texts,
    write_corpus,
)

SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


def assign_fold(doc_id, num_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def assert_one_result_per_row(rows, corpus):
    input_ids = read_rows(corpus, "documents", "doc_id")
    assert Counter((row.doc_id,) for row in rows) == Counter(input_ids)


def test_repeated_passages(spark, corpus):
    expected = brute_force.find_repeated_passages(read_texts(corpus))
    assert collect_by_id(queries.repeated_passages(spark, corpus)) == expected


def test_packed_pieces(spark, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = brute_force.tokenize_into_chunks(read_texts(corpus), tokenizer)
    rows = queries.packed_pieces(spark, corpus).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        key + fields for key, fields in expected.items()
    )
    min_sequences = math.ceil(sum(row.length for row in rows) / 4096)
    assert assert_packed(rows, 4096) <= min_sequences + 1


def test_document_languages(spark, corpus):
    rows = queries.document_languages(spark, corpus).collect()
    assert_one_result_per_row(rows, corpus)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in rows
    )
    texts = read_texts(corpus)
    labels = dict(read_rows(corpus, "documents", "doc_id", "lang"))
    for row in rows:
        if row.doc_id is not None:
            has_letter = any(map(str.isalpha, texts[row.doc_id]))
            assert row.lang_pred in (labels.values() if has_letter else ["und"])
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(is_correct) < 100 or sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize(
    "query, label, threshold, accuracy",
    [
        (queries.toxicity_scores, "toxic", 0.7, 0.95),
        (queries.quality_scores, "quality", 0.5, 0.98),
    ],
)
def test_scores(spark, corpus, query, label, threshold, accuracy):
    rows = query(spark, corpus).collect()
    assert_one_result_per_row(rows, corpus)
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, 3) == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labels = dict(read_rows(corpus, "labels", "doc_id", label))
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) < 100 or sum(is_correct) >= accuracy * len(is_correct)


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.toxicity_scores, queries.quality_scores],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, tmp_path_factory, query
):
    def run_query(perturbed):
        documents, labels = [], []
        for n in range(60)[:: -1 if perturbed else 1]:
            lang = "xx" if perturbed and assign_fold(n, 4) == 2 else ("aa", "bb")[n % 2]
            label = (n + (perturbed and assign_fold(n, 3) == 1)) % 2
            documents.append(
                (
                    n,
                    generate_text(n, 30, ("abcdef", "defghi")[n % 2]),
                    lang,
                    str(perturbed),
                )
            )
            labels.append((n, label, label))
        data_dir = write_corpus(tmp_path_factory.mktemp("folds"), documents, labels)
        return collect_by_id(query(spark, data_dir))

    assert run_query(True) == {
        n: pytest.approx(row, abs=1e-6) for n, row in run_query(False).items()
    }


def test_document_licences(spark, corpus):
    rows = queries.document_licences(spark, corpus).collect()
    assert_one_result_per_row(rows, corpus)
    texts = read_texts(corpus) | {None: ""}
    for row in rows:
        text = texts[row.doc_id]
        expected = sorted(
            family for notice, family in SAMPLE_NOTICES.items() if notice in text
        )
        assert row.families == expected
        assert row.licence in (expected or ["none"])


def test_near_duplicates(spark, corpus):
    expected = brute_force.find_near_duplicates(read_texts(corpus))
    assert collect_by_id(queries.near_duplicates(spark, corpus)) == expected


def test_exact_duplicates(spark, corpus):
    result = queries.exact_duplicates(spark, corpus).collect()
    expected = brute_force.exact_duplicates(read_texts(corpus))
    assert sorted(map(tuple, result)) == [
        (n, *fields) for n, fields in sorted(expected.items())
    ]


def test_deduplicated_lines(spark, corpus):
    result = collect_by_id(
        queries.deduplicated_lines(spark, corpus), "n_lines", "n_removed", "text"
    )
    assert result == brute_force.deduplicate_lines(read_texts(corpus))


def test_benchmark_overlap(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    items = read_rows(corpus, "benchmark", "item_id", "text")
    overlap_by_row = brute_force.benchmark_overlap(
        dict(enumerate(text for _, text in rows)), items
    )
    expected = [(doc_id, *overlap_by_row[n]) for n, (doc_id, _) in enumerate(rows)]
    result = map(tuple, queries.benchmark_overlap(spark, corpus).collect())
    assert sorted(result, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", ["exact_duplicates", "benchmark_overlap"])
def test_cli_output_matches_reference_sql(spark, sample_corpus, tmp_path, name):
    main(
        [name, "--data", sample_corpus, "--target", target := str(tmp_path / "result")]
    )
    result = spark.read.parquet(target).toArrow()
    assert_matches_sql(result, sample_corpus, getattr(queries_sql, name.upper()))
