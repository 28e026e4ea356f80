import random
import re

import pytest

from matinee.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = {
        2: "x\na\nb\nc\nd\ny\na\nb",
        1: "a\nb\nc\nd",
        3: "z\nz\nz\nz",
        4: "\n\n\n\n",
    }
    assert collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts)), "spans", "text"
    ) == {
        1: ([], texts[1]),
        2: ([(1, 5)], "x\ny\na\nb"),
        3: ([(1, 4)], "z"),
        4: ([], texts[4]),
    }


@pytest.mark.parametrize("size", [1, 3])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_on_random_lines_and_long_document(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a", "a ", "b", "c\r", "é", *"defg"]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randint(0, 12))) for n in range(300)}
    texts[-1] = "\n".join(str(n % 30_000) for n in range(50_000))
    result = collect_by_id(
        remove_repeated_lines(create_documents_df(spark, texts), size),
        "n_lines",
        "n_removed",
        "text",
    )
    assert result == brute_force.deduplicate_lines(texts, size)


def test_plan_has_no_python_operators(spark, odd_corpus, capsys):
    remove_repeated_lines(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    ).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
