"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. Each stage's output is checkpointed to Parquet, so losing an executor
requires recomputing at most one stage. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from matinee.execution import create_scratch_dir, temporary_steps
from matinee.llm.corpus import filter_documents_by_id, read_benchmark, read_documents
from matinee.llm.decontamination import remove_contamination
from matinee.llm.exact_dedup import find_exact_duplicates
from matinee.llm.packing import pack
from matinee.llm.queries import read_training_labels
from matinee.llm.simhash import find_near_duplicates
from matinee.llm.tokenizing import tokenize
from matinee.llm.toxicity import drop_toxic, train_toxicity_model


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop toxic rows.

    Rows are classified by text only, regardless of id. Null and empty texts are kept.
    """
    model = train_toxicity_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id.

    Null and empty texts count as duplicates of each other. Rows with a null id and duplicate rows
    are dropped.
    """
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts without words form one cluster. Rows with a null id and duplicate rows are dropped.
    """
    return filter_documents_by_id(
        docs, find_near_duplicates(docs).filter("doc_id = component_id")
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop rows that are mostly contaminated.

    ``n_chars`` is updated for shortened texts. Other rows, including null texts, are unchanged.
    """
    return remove_contamination(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and assign each chunk of token ``ids`` a position in a sequence.

    A null or empty text becomes a single end-of-document token. Rows with a null id and duplicate
    rows are dropped.
    """
    return pack(tokenize(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, retaining only each stage's output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = create_scratch_dir(spark, name)
        with temporary_steps():
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
