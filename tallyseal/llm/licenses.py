"""Detect license text in documents by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is joined to the template n-grams on its hash. A match votes for its diagonal: the
document position minus the template position, i.e. the offset at which the template would start. An exact copy puts
all votes on one diagonal, while insertions and deletions shift the remaining votes to a nearby one.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are 0-based.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    size,
    xxhash64,
)

from tallyseal.llm.columns import ascii_lower, sanitize_text
from tallyseal.sources.scratch import stored

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class MatchConfig:
    """Template matching settings.

    ``gram_words`` is the n-gram size; shorter templates never match. Diagonals at most ``max_shift`` apart are merged
    into one span, which is kept if its score is at least ``min_score``. The template index is broadcast if it fits in
    ``max_broadcast_bytes``; otherwise a shuffle join is used.
    """

    gram_words: int = 3
    max_shift: int = 5
    min_score: float = 0.8
    max_broadcast_bytes: int = 64 << 20


def license_spans(
    documents: DataFrame, templates: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document span that matches one of the ``templates`` (label, text, is_base).

    The columns are ``doc_id``, ``label``, ``is_base``, the span's ``start`` and exclusive ``end`` word offsets, and
    ``score``: the number of matched template words divided by the template or span length, whichever is greater.
    Base templates must match exactly, and their spans are always kept. Other overlapping spans are kept only if their
    label has the highest score in the overlap, including ties. Templates without a label or text are ignored, and
    the rest are deduplicated.
    """
    return _resolve_overlapping_spans(
        _verified_spans(_match_ngrams(documents, templates, config), config)
    ).drop("row")


def scan_licenses(
    documents: DataFrame, templates: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate the spans from :func:`license_spans` into one row per input document, including duplicates.

    ``n_base`` counts base template matches, and ``first_word`` and ``last_word`` are their minimum and maximum start
    offsets, or null if there are none. ``base_labels`` and ``labels`` are the sorted, comma-separated distinct labels
    of base spans and all spans respectively, and ``score`` is the highest span score. A null or empty text has no
    labels, and its ``n_words`` and score are 0. Long texts are scanned in full, in linear time. Only ``doc_id`` and
    ``text`` are read.
    """
    matches = _match_ngrams(documents, templates, config)
    span_summary = (
        _resolve_overlapping_spans(_verified_spans(matches, config))
        .groupBy("row")
        .agg(
            expr("count_if(is_base) AS n_base"),
            expr("min(start) FILTER (WHERE is_base) AS first_word"),
            expr("max(start) FILTER (WHERE is_base) AS last_word"),
            expr(
                "array_join(sort_array(collect_set(label) FILTER (WHERE is_base)), ',') AS base_labels"
            ),
            expr("array_join(sort_array(collect_set(label)), ',') AS labels"),
            expr("max(score) AS score"),
        )
    )
    all_documents = (
        matches.filter("position = 0")
        .select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return all_documents.join(span_summary, "row", "left").fillna(defaults).drop("row")


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(sanitize_text()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_ngrams(rows: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``words`` into ``gram``, ``hash`` and ``position``. A row with no n-grams yields one null ``gram``."""
    ngram_count = greatest(size("words") - (ngram_size - 1), lit(0))
    ngrams = arrays_zip(
        *(
            F.slice("words", i + 1, ngram_count).alias(f"word{i}")
            for i in range(ngram_size)
        )
    )
    with_word_count = rows.withColumn("n_words", size("words").cast("long"))
    return (
        with_word_count.select("*", posexplode_outer(ngrams).alias("position", "gram"))
        .withColumns(
            {
                "hash": xxhash64("gram"),
                "position": coalesce("position", lit(0)).cast("long"),
            }
        )
        .drop("words")
    )


def _build_template_index(templates: DataFrame, config: MatchConfig) -> DataFrame:
    is_base = expr("any(is_base <=> true) AS is_base")
    unique_templates = (
        templates.dropna(subset="label").groupBy("label", _words()).agg(is_base)
    )
    index = stored(
        _explode_ngrams(
            unique_templates.withColumn("template", xxhash64("label", "words")),
            config.gram_words,
        )
        .dropna(subset="gram")
        .withColumnsRenamed(
            {"gram": "expected", "position": "place", "n_words": "length"}
        )
    )
    (estimated_bytes,) = index.selectExpr(
        "coalesce(sum(octet_length(to_json(expected) || label) + 64), 0)"
    ).first()
    return (
        broadcast(index)
        if estimated_bytes <= config.max_broadcast_bytes
        else index.hint("merge")
    )


def _match_ngrams(
    documents: DataFrame, templates: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return n-grams that match a template, plus the first n-gram of every ``row`` to avoid rescanning the input."""
    with_row_id = documents.select(
        monotonically_increasing_id().alias("row"), "doc_id", _words()
    )
    return stored(
        _explode_ngrams(with_row_id, config.gram_words)
        .join(_build_template_index(templates, config), "hash", "left")
        .filter("template IS NOT NULL OR position = 0")
        .withColumn("same_words", expr("gram = expected"))
        .drop("hash", "gram", "expected")
    )


def _verified_spans(matches: DataFrame, config: MatchConfig) -> DataFrame:
    ngram_size = config.gram_words
    group_keys = ["row", "doc_id", "template", "label", "is_base", "length"]
    diagonals = (
        matches.filter("same_words")
        .groupBy(*group_keys, expr("position - place AS diagonal"))
        .agg(collect_list("place").alias("places"))
        .withColumn("verbatim", size("places") == col("length") - (ngram_size - 1))
        .filter("verbatim OR NOT is_base")
    )
    # An exact match always forms its own span, however close the next match is.
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    within_max_shift = (
        col("diagonal") - lag("diagonal").over(window) <= config.max_shift
    )
    extends_span = within_max_shift & ~col("verbatim") & ~lag("verbatim").over(window)
    matched_words_sql = f"size(array_distinct(flatten(transform(places, place -> sequence(place, place + {ngram_size - 1})))))"
    return (
        diagonals.withColumn("opens", ~coalesce(extends_span, lit(False)))
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*group_keys, "span")
        .agg(
            expr("min(diagonal + array_min(places)) AS start"),
            expr(f"max(diagonal + array_max(places)) + {ngram_size} AS end"),
            expr("flatten(collect_list(places)) AS places"),
        )
        .withColumn(
            "score", expr(f"{matched_words_sql} / greatest(length, end - start)")
        )
        .filter(col("score") >= config.min_score)
        .select("row", "doc_id", "label", "is_base", "start", "end", "score")
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all base spans, plus the spans of the highest-scoring labels in each group of overlapping spans.

    Related licenses have nearly identical notices, so one passage may match several of their templates.
    """
    window = Window.partitionBy("row").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    grouped_spans = spans.withColumn("opens", col("start") >= prev_max_end).withColumn(
        "at", count_if("opens").over(window)
    )
    max_score, label_score = (
        F.max("score").over(Window.partitionBy("row", "at", *keys))
        for keys in ((), ["label"])
    )
    return (
        grouped_spans.withColumn("wins", label_score == max_score)
        .filter("wins OR is_base")
        .select(*spans.columns)
    )
