"""Ready-to-run corpus queries that apply each operator to a data folder with production settings.

The classifiers exclude one fold of the documents from training and flag it as ``held_out``, so
that their accuracy can be measured on the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from matinee.llm import quality, toxicity
from matinee.llm.corpus import in_fold, read_benchmark, read_documents, read_labels
from matinee.llm.decontamination import find_contamination
from matinee.llm.exact_dedup import find_exact_duplicates
from matinee.llm.language import identify_languages, train_language_model
from matinee.llm.licences import scan_licences, train_licence_model
from matinee.llm.line_dedup import remove_repeated_lines
from matinee.llm.packing import pack
from matinee.llm.simhash import find_near_duplicates
from matinee.llm.spans import total_length
from matinee.llm.suffix_dedup import remove_repeated_passages
from matinee.llm.tokenizing import tokenize

# The held-out fold, and the number of folds.
LANGUAGE_TEST_FOLD = (2, 4)
LABEL_TEST_FOLD = (1, 3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a hash of the remainder."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its sequence position."""
    pieces = tokenize(read_documents(spark, data_dir))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _apply_threshold(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id and the size of its duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the acceptance threshold."""
    docs = read_documents(spark, data_dir)
    model = quality.train_quality_model(docs, read_training_labels(spark, data_dir))
    return _apply_threshold(quality.score_quality(docs, model), quality.THRESHOLD)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and the paragraphs where they were detected."""
    docs = read_documents(spark, data_dir)
    return scan_licences(docs, train_licence_model(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_labels(spark, data_dir).filter(~in_fold(*LABEL_TEST_FOLD))


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*LABEL_TEST_FOLD).alias("held_out"), "score", predicted
    )
