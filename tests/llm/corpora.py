"""Small test corpora. All texts are synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label digest spans start end bucket fingerprint keep_id kept doc finding lines "
    "piece length ids rows count chosen held_out toxic node dotted.name"
).split()


def generate_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a text of ``num_words`` random words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 24)
MULTILINE_TEXT = "first line\nsecond line\nthird line"

EDGE_CASE_TEXTS = {
    -(2**62): f"{generate_text(1, 20)} {PASSAGE}",
    -1: None,
    0: "",
    1: " \t\n",
    2: "\n\n\n\n\n",
    3: "1234 5678 !?",
    4: "Two  WORDS",
    5: "Two\x0b\r\nWORDS",
    6: "two words",
    7: f"Ünï ΣΑΣ é 😀\x00\x1c {PASSAGE} 漢字 it's <|endoftext|>",
    8: f"{generate_text(2, 50)}. {QUESTION.upper().replace(' ', ', ')}! {generate_text(3, 50)}",
    9: QUESTION,
    10: f"{MULTILINE_TEXT}\nmiddle\n{MULTILINE_TEXT}\n",
    11: f"opening\n{MULTILINE_TEXT}\nmiddle\nclosing",
    12: "a" * 3000,
    13: "a" * 50,
    14: "a" * 49,
    15: "é" * 40 + "è",
    16: "é" * 40 + "ê",
    17: generate_text(4, 900),
    18: generate_text(4, 900) + " more",
    19: f"{generate_text(5, 200_000)} {PASSAGE}",
    2**62: generate_text(4, 900),
}
EDGE_CASE_BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "two, words"),
    (3, None),
    (4, "?!"),
    (None, "second line"),
]


def create_documents_df(spark, texts):
    """Create a documents DataFrame from a mapping of id to text."""
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


def collect_by_id(df, *columns):
    """Map each non-null ``doc_id`` to a tuple of ``columns`` (default: all other columns)."""
    value_cols = columns or [name for name in df.columns if name != "doc_id"]
    rows = df.select("doc_id", *value_cols).collect()
    return {row[0]: tuple(row[1:]) for row in rows if row[0] is not None}


def assert_packed(chunks, capacity):
    """Assert that chunks are packed without gaps or overflow, and return the sequence count."""
    sequence_lengths = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def write_corpus(data_dir, documents=(), labels=(), items=(), extra_columns=()):
    """Write row tuples as Parquet tables in ``data_dir`` and return its path."""
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
        ("benchmark", BENCHMARK_SCHEMA, items),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in extra_columns:
            if column not in schema.names:
                table = table.append_column(
                    column, pa.array(["x"] * len(table), pa.string())
                )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_corpus(data_dir):
    """Write a corpus based on ``EDGE_CASE_TEXTS``.

    It includes nulls in every schema column, duplicate rows and ids, and conflicting column names.
    """
    documents = [
        (
            n,
            text,
            ("en", "de", None)[n % 3],
            ("web", None)[n % 2],
            text and len(text) or None,
        )
        for n, text in EDGE_CASE_TEXTS.items()
    ]
    documents += [row for row in documents if row[0] == 8]
    documents += [(6, "a lesser text", None, None, None), (None, PASSAGE), (None,)]
    labels = [(n, n % 2, int(n == 3)) for n in range(19)]
    labels += [(3, 1, 1), (-1, None, None), (None, 1, 1), (404, 0, 0)]
    return write_corpus(
        data_dir, documents, labels, EDGE_CASE_BENCHMARK_ITEMS, CONFLICTING_COLUMNS
    )


def read_rows(data_dir, table, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def read_texts(data_dir):
    """Read texts keyed by id, keeping the lexicographically greatest text for duplicate ids."""
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
