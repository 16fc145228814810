"""Document quality classifier based on co-training (Blum and Mitchell, 1998).

Two logistic models use separate feature views of a document: one its text, the other its page and metadata. In each
round, both score every unlabelled document, and each model's confident predictions become pseudo-labels for the
other. Finally, both models are calibrated on held-out labels and combined.

Features are extracted once and materialized. All scoring runs in Spark; only model fitting runs on the driver, on a
bounded number of rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    length,
    lit,
    log10,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    tanh,
)

from tallyseal.llm.arrays import matrix_to_list_array, run_sums
from tallyseal.llm.labels import bounded_sample, sample_labels
from tallyseal.llm.logistic import Logistic
from tallyseal.llm.tasks import per_text
from tallyseal.llm.text_statistics import (
    CHARACTER_CLASSES,
    compute_basic_counts,
    character_histograms,
    shares,
)
from tallyseal.llm.words import split_words
from tallyseal.operators.combine import union_by_name
from tallyseal.operators.skew import salted_lookup
from tallyseal.sources.scratch import stored

_VIEWS = ("text_view", "page_view")

# Categorical values such as host and source are hashed into this many indicator features.
_HASH_BUCKETS = 32
_NUM_PAGE_FEATURES = 8
_FEATURE_DIMS = {
    "text_view": len(CHARACTER_CLASSES) + 7,
    "page_view": _NUM_PAGE_FEATURES + _HASH_BUCKETS,
}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Settings for co-training.

    At most ``max_examples`` labels are used, with one in ``calibration_folds`` held out for calibration. In each of
    the ``rounds``, a view produces up to ``labels_per_round`` additional pseudo-labels. These follow the class balance
    of the true labels and require a confidence of at least ``min_confidence``.
    """

    max_examples: int = 50_000
    calibration_folds: int = 4
    rounds: int = 3
    labels_per_round: int = 5_000
    min_confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """The calibrated per-view models, the model that combines their logits, and pseudo-label counts per view."""

    views: Mapping[str, Logistic]
    combination: Logistic
    pseudo_labels: Mapping[str, int]


def extract_views(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Return a materialized feature table with each row's ``doc_id``, ``text_view`` and ``page_view``.

    Only ``doc_id``, ``text``, ``source`` and ``lang`` are read from ``documents``, and only ``doc_id``, ``url`` and
    ``html`` from ``pages``. A document with no page has only its source and language in the page view, and one with
    several uses the page whose features sort highest. Nulls are treated as empty strings. Very long texts and pages
    are processed in full, in linear time.
    """
    categories = array(
        *(_hash_feature(name, col(name)) for name in ("source", "lang"))
    ).alias("names")
    texts = stored(
        documents.select(
            "doc_id",
            categories,
            per_text(_extract_text_features, "array<float>").alias("text_view"),
        )
    )
    page_features = stored(
        pages.groupBy("doc_id").agg(F.max(_extract_page_features()).alias("page"))
    )
    page_view = f"""concat(
        coalesce(page.measures, array_repeat(0D, {_NUM_PAGE_FEATURES})),
        transform(sequence(0, {_HASH_BUCKETS - 1}),
            slot -> double(array_contains(names, slot) OR array_contains(page.names, slot) <=> true)))"""
    joined = salted_lookup(texts, page_features, ["doc_id"], ["text_view"])
    return stored(
        joined.selectExpr(
            "doc_id", "text_view", f"CAST({page_view} AS array<float>) AS page_view"
        )
    )


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train both views on ``labels`` (doc_id, label), where 1 is good quality. With no labels, all scores are 0.5."""
    joined = views.join(sample_labels(labels, config.max_examples), "doc_id", "left")
    deduped = (
        joined.dropna(subset="label")
        .groupBy("doc_id", "label")
        .agg(F.min(struct(*_VIEWS)).alias("views"))
    )
    is_holdout = (pmod(F.hash("doc_id"), lit(config.calibration_folds)) == 0).alias(
        "calibrates"
    )
    examples = (
        deduped.select("doc_id", "views.*", "label", is_holdout)
        .toArrow()
        .sort_by("doc_id")
    )
    train = examples.filter(~pc.field("calibrates"))
    holdout = examples.filter(pc.field("calibrates"))
    positive_rate = (np.sum(train["label"].to_numpy()) + 1) / (len(train) + 2)

    def fit_view(view: str, *datasets: pa.Table) -> Logistic:
        features = np.concatenate(
            [_to_feature_matrix(dataset, view) for dataset in datasets]
        )
        targets = np.concatenate([dataset["label"].to_numpy() for dataset in datasets])
        return Logistic((0.0,) * _FEATURE_DIMS[view], 0.0).refitted(features, targets)

    models, pseudo_labels = {
        view: fit_view(view, train) for view in _VIEWS
    }, dict.fromkeys(_VIEWS, ())
    for round_number in range(1, config.rounds + 1):
        quota = round_number * config.labels_per_round
        quotas = {
            1: round(quota * positive_rate),
            0: round(quota * (1 - positive_rate)),
        }
        predictions = _sample_pseudo_labels(
            joined.filter("label IS NULL"), models, quotas, config.min_confidence
        )
        pseudo_labels = {
            view: predictions.filter(pc.field("teacher") != view) for view in _VIEWS
        }
        models = {view: fit_view(view, train, pseudo_labels[view]) for view in _VIEWS}

    targets = holdout["label"].to_numpy()
    calibrated = {
        view: model.then(
            Logistic((1.0,), 0.0).refitted(
                model.logits(_to_feature_matrix(holdout, view)), targets
            )
        )
        for view, model in models.items()
    }
    logits = np.column_stack(
        [calibrated[view].logits(_to_feature_matrix(holdout, view)) for view in _VIEWS]
    )
    # Summing the logits of independent views counts the base rate twice, so subtract it once.
    combination = Logistic((1.0, 1.0), -_log_odds(positive_rate)).refitted(
        logits, targets
    )
    return QualityModel(
        calibrated,
        combination,
        {view: len(rows) for view, rows in pseudo_labels.items()},
    )


def score_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], ``kept`` flag (score >= 0.5) and per-view scores.

    Empty texts are scored like any other, and duplicate rows get identical scores.
    """

    def sigmoid(logit: Column) -> Column:
        return 0.5 + 0.5 * tanh(logit / 2)

    logits = views.select(
        "doc_id",
        array(*(model.views[view].logit_column(view) for view in _VIEWS)).alias(
            "logits"
        ),
    )
    scored = logits.select(
        "doc_id",
        sigmoid(model.combination.logit_column("logits")).alias("score"),
        sigmoid(col("logits")[0]).alias("text_score"),
        sigmoid(col("logits")[1]).alias("page_score"),
    )
    return scored.selectExpr(
        "doc_id", "score", "score >= 0.5 AS kept", "text_score", "page_score"
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, Logistic],
    quotas: Mapping[int, int],
    min_confidence: float,
) -> pa.Table:
    """Sample confident predictions for each ``teacher`` view and ``label``, up to that label's quota."""
    is_confident = {
        (view, label): model.logit_column(view) * (2 * label - 1)
        >= _log_odds(min_confidence)
        for view, model in models.items()
        for label in quotas
    }
    totals = unlabelled.agg(*map(count_if, is_confident.values())).first()

    def sample(view: str, label: int, total: int) -> DataFrame:
        sampled = bounded_sample(
            unlabelled.filter(is_confident[view, label]),
            ["doc_id", *_VIEWS],
            total,
            quotas[label],
        )
        return sampled.select(
            *_VIEWS, lit(view).alias("teacher"), lit(label).alias("label")
        )

    return union_by_name(
        sample(*key, total) for key, total in zip(is_confident, totals, strict=True)
    ).toArrow()


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _to_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return (
        pc.list_flatten(table[view]).to_numpy().reshape(len(table), _FEATURE_DIMS[view])
    )


def _extract_text_features(texts: pa.Array) -> pa.ListArray:
    """Compute text features, each scaled to roughly [0, 4].

    The features are the fractions of each character class, of duplicate lines and of repeated, distinct and short
    words, plus the word count and mean word length.
    """
    words = split_words(texts)
    counts = compute_basic_counts(texts, words)
    n_words = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    rates = [
        *shares(character_histograms(texts)).T,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / (1 + pc.count_substring(texts, "\n").to_numpy()),
        np.bincount(words.per_text()[1], minlength=len(texts)) / n_words,
        run_sums(word_lengths == 1, words.offsets) / n_words,
        run_sums((word_lengths == 2) | (word_lengths == 3), words.offsets) / n_words,
    ]
    features = np.column_stack(
        [
            *(4 * np.sqrt(rates)),
            np.log10(n_words),
            np.log1p(counts["word_chars"] / n_words),
        ]
    )
    return matrix_to_list_array(features.astype(np.float32))


def _extract_page_features() -> Column:
    """Build features from a page's URL, title, size and markup, excluding its body text."""
    url = coalesce("url", lit(""))
    html = coalesce("html", lit(""))
    host = lower(regexp_extract(url, "://([^/?#]*)", 1))
    title = regexp_extract(html, "(?i)<title[^<>]*>([^<]*)", 1)
    title_words = split(title, r"\s+")

    def scaled_title_ratio(pattern: str) -> Column:
        return 4 * sqrt(regexp_count(title, lit(pattern)) / (length(title) + 1))

    def count_occurrences(substring: str) -> Column:
        return (octet_length(html) - octet_length(replace(html, lit(substring)))) / len(
            substring
        )

    numeric_features = array(
        lit(1.0),
        log10(1 + octet_length(html)),
        log10(1 + count_occurrences("<")),
        log10(1 + count_occurrences("href=")),
        url.contains("?").cast("double"),
        scaled_title_ratio(r"\p{Lu}"),
        scaled_title_ratio(r"[^\p{L}\p{N}\s.,]"),
        4 * (1 - size(array_distinct(title_words)) / size(title_words)),
    )
    categories = array(
        _hash_feature("host", host),
        _hash_feature("domain", substring_index(host, ".", -2)),
    )
    return struct(numeric_features.alias("measures"), categories.alias("names"))


def _hash_feature(feature_name: str, value: Column) -> Column:
    return pmod(
        F.hash(lit(feature_name), coalesce(value.cast("string"), lit(""))),
        lit(_HASH_BUCKETS),
    )
