"""Corpus pipeline: filter out toxic, low-quality, near-duplicate and benchmark-contaminated documents, then tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory, from which it reads
``labels`` or ``benchmark`` if needed. The four filter stages return the retained rows unchanged, including any extra
columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, size

from tallyseal.llm.byte_bpe import encode_documents
from tallyseal.llm.decontamination import drop_contaminated
from tallyseal.llm.near_duplicates import drop_near_duplicates
from tallyseal.llm.quality_rules import drop_low_quality, fit_references
from tallyseal.llm.queries import byte_bpe_vocabulary, read_table, training_labels
from tallyseal.llm.toxicity import drop_toxic, fit_toxicity
from tallyseal.sources.scratch import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labels.

    Null and empty texts never match. Duplicate texts are all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is too short (including null or empty), repetitive or unlike prose.

    Duplicate texts are all kept or all dropped.
    """
    return drop_low_quality(docs, fit_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match. Duplicate texts are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and the decoded length ``n_bytes``.

    Null and empty texts produce no token ids.
    """
    vocabulary = byte_bpe_vocabulary()
    n_bytes = octet_length(vocabulary.decode(col("ids"))).cast("long").alias("n_bytes")
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encode_documents(docs, vocabulary).select("doc_id", n_tokens, "ids", n_bytes)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
