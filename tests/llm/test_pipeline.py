import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matinee.execution import materialize
from matinee.llm.corpus import read_documents
from matinee.llm.tokenizing import TOKENIZER_FILE
from tests.llm import brute_force
from tests.llm.corpora import (
    QUESTION,
    assert_packed,
    collect_by_id,
    generate_text,
    read_texts,
    write_corpus,
)

# Synthetic phrase that marks a test document as toxic.
INSULT = "snollygoster fopdoodle"


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = {n: f"{generate_text(n, 60)} {INSULT * (n % 4 == 0)}" for n in range(120)}
    texts |= {
        200: generate_text("long", 4000),
        201: texts[1].replace(" ", "\n"),
        202: None,
    }
    texts |= {
        203: f"{texts[200]} more",
        204: f"{generate_text(204, 60)}: {QUESTION}.",
        205: QUESTION,
    }
    documents = [
        (n, text, "en", "web", text and len(text)) for n, text in texts.items()
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(80)]
    data_dir = write_corpus(tmp_path, documents, labels, [(1, QUESTION)])

    docs, remaining_ids = read_documents(spark, data_dir), set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(0, 120, 4), [201], [203], [205]]
    ):
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, data_dir))
        remaining_ids.difference_update(removed_ids)
        assert (docs.dtypes, sorted(row.doc_id for row in docs.collect())) == (
            input_dtypes,
            sorted(remaining_ids),
        )
    expected_texts = {n: texts[n] for n in remaining_ids} | {
        204: f"{generate_text(204, 60)}: ."
    }
    assert collect_by_id(docs, "text", "n_chars") == {
        n: (t, t and len(t)) for n, t in expected_texts.items()
    }

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert_packed(chunks, 4096)
    packed = {(c.doc_id, c.piece): (c.start, c.length, c.ids_crc32) for c in chunks}
    assert packed == brute_force.tokenize_into_chunks(expected_texts, tokenizer)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_corpus, name, stage):
    docs = read_documents(spark, odd_corpus)
    texts = read_texts(odd_corpus)
    result = materialize(stage(spark, docs, odd_corpus))
    assert name == "packing" or result.dtypes == docs.dtypes
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    if name == "exact_dedup":
        assert sorted(ids) == sorted(
            {r[0] for r in brute_force.exact_duplicates(texts).values()}
        )
    elif name == "simhash_dedup":
        assert sorted(ids) == sorted(
            {r[1] for r in brute_force.find_near_duplicates(texts).values()}
        )
    elif name == "packing":
        assert set(ids) == texts.keys()
    else:
        assert [ids.count(n) for n in (None, -1, 0, 8, 19)] == [2, 1, 1, 2, 1]


def test_empty_corpus_produces_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
