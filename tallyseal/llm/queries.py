"""Queries that run each operator on a directory of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, regexp_extract, sha2, size

from tallyseal.llm.byte_bpe import ByteBpe, encode_documents
from tallyseal.llm.columns import held_out
from tallyseal.llm.decontamination import find_contamination
from tallyseal.llm.exact_duplicates import exact_duplicate_groups
from tallyseal.llm.language_model import score_texts, train_language_model
from tallyseal.llm.lexical_index import build_index
from tallyseal.llm.lexical_search import search
from tallyseal.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES
from tallyseal.llm.licenses import scan_licenses
from tallyseal.llm.near_duplicates import find_near_duplicate_clusters
from tallyseal.llm.quality_classifier import co_train, extract_views, score_quality
from tallyseal.llm.quality_rules import fit_references, evaluate_quality
from tallyseal.llm.tasks import map_batches
from tallyseal.llm.token_files import read_token_files, write_token_files
from tallyseal.llm.toxicity import fit_toxicity, score_toxicity
from tallyseal.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.tables import create_literal_df

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# One in every N documents is held out from training for model evaluation.
_LABEL_FOLDS = 5
_TEXT_FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the label column ``name`` as (doc_id, label), excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out(_LABEL_FOLDS))
        .selectExpr("doc_id", f"{name} AS label")
    )


def byte_bpe_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.from_rank_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and filter decision."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and CRC-32 of its 32-bit ids."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids, spans = batch["ids"].values.to_numpy(), pairwise(
                batch["ids"].offsets.to_numpy()
            )
            digests = [zlib.crc32(ids[start:end].astype("<u4")) for start, end in spans]
            yield {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
                "ids_crc32": digests
            }

    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_file = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file, end_id=0
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(read_token_files(spark, output_dir), compute_checksums, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, ``kept`` flag and distances from language references fitted on the corpus."""
    documents = read_table(spark, data_dir, "documents")
    quality_df = evaluate_quality(documents, fit_references(documents))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "closest_lang",
        "char_distance",
        "word_distance",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and comma-separated benchmark item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(array_max(leaks.containment), 0) AS containment",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"),
        create_literal_df(spark, TEMPLATES, TEMPLATE_SCHEMA),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labeled documents that are not ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    )
    return scored_df.select(
        "doc_id", held_out(_LABEL_FOLDS).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by co-training. Pages join to documents on the id at the end of the URL path."""
    doc_id = (
        regexp_extract("url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    pages = read_table(spark, data_dir, "pages").select(doc_id, "url", "html")
    views = extract_views(read_table(spark, data_dir, "documents"), pages)
    return score_quality(
        views, co_train(views, training_labels(spark, data_dir, "quality"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its decimal token ids and decoded bytes."""
    vocabulary = byte_bpe_vocabulary(tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(vocabulary.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and trigram log10 probabilities. Training excludes ``held_out`` documents."""
    documents = read_table(spark, data_dir, "documents")
    model_dir = new_scratch_path(spark, "language-model")
    train_language_model(documents.filter(~held_out(_TEXT_FOLDS)), model_dir)
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_texts(documents, model_dir).select(
        "doc_id", held_out(_TEXT_FOLDS).alias("held_out"), *metric_cols
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and rank the top ten matches for each benchmark item."""
    index = build_index(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "lexical-index"),
    )
    return search(index, read_table(spark, data_dir, "benchmark"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group, and whether deduplication keeps it."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
