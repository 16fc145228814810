"""Quality filters for documents that are too short, too repetitive, or unlike prose in their language.

A language reference holds the language's character class distribution and the frequencies of its most common words.
All-caps text, symbol noise, menus and keyword lists have a large Jensen-Shannon distance from it. Words are split on
ASCII whitespace.

Shrinkage lets one rule cover all sample sizes: a reference fitted on n texts has a weight (``trust``) of n / (n + 10).
The expected character distribution gives the remaining weight to a language-independent prose prior, and the word
distance limit is divided by the reference's weight. Results for one language therefore never depend on rows of another.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, make_valid_utf8, row_number, struct

from tallyseal.llm.arrays import indices_by_key, struct_array
from tallyseal.llm.tasks import map_slices, per_text_with
from tallyseal.llm.text_statistics import (
    CHARACTER_CLASSES,
    compute_basic_counts,
    character_histograms,
    jensen_shannon_distance,
    shares,
)
from tallyseal.llm.words import Words, split_words

# Exceeds the number of language codes. References are sent to every task, so a higher cardinality is rejected.
_MAX_LANGUAGES = 10_000

_MEASURES_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, closest_lang string, char_distance double, word_distance double, diverges boolean"""

# Sample size at which a reference has a weight of 0.5.
_SHRINKAGE_PRIOR_TEXTS = 10

# Approximate character class proportions in prose. The remainder is lowercase or caseless letters.
_PROSE_SHARES = {"upper": 0.025, "digit": 0.005, "space": 0.16, "punctuation": 0.025}


@dataclass(frozen=True)
class LanguageReference:
    """Reference character and word distributions for one language.

    ``word_shares`` bins the ``common_words`` by rank (1, 2-3, 4-7, ...), with a final bin for all other words.
    By Zipf's law the rank bins have roughly equal mass, so even a short text gives a stable histogram.
    """

    lang: str
    texts: int
    char_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]

    @property
    def trust(self) -> float:
        return self.texts / (self.texts + _SHRINKAGE_PRIOR_TEXTS)


@dataclass(frozen=True)
class QualityLimits:
    """Quality thresholds. Both distance limits are relaxed for short texts to allow for sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.33
    max_word_distance: float = 0.22


def fit_references(
    documents: DataFrame,
    common_words: int = 31,
    min_words: int = QualityLimits.min_words,
) -> list[LanguageReference]:
    """Return one reference per non-null ``lang``, sorted by language, fitted on texts of at least ``min_words`` words.

    Common words are ranked by document frequency, with ties broken alphabetically, and all proportions are medians
    across documents. This makes a reference robust to long texts and to a minority of junk or duplicates, so it can
    be fitted on the corpus being filtered.
    """
    texts = documents.select(_language(), "text").filter("lang IS NOT NULL")
    lang_rows = (
        _find_most_common_words(texts, common_words, min_words)
        .filter("documents > 0")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values, so it cannot be a language code"
        )
    doc_counts, top_words = (
        {row.lang: row[name] for row in lang_rows} for name in ("documents", "words")
    )

    references = []
    for lang, medians in sorted(
        _compute_median_shares(texts, top_words, min_words).collect()
    ):
        char_shares, word_shares = (
            tuple(shares(part).tolist())
            for part in np.split(medians, [len(CHARACTER_CLASSES)])
        )
        references.append(
            LanguageReference(
                lang, doc_counts[lang], char_shares, tuple(top_words[lang]), word_shares
            )
        )
    return references


def evaluate_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by repeated trigrams.
    ``base_failed`` flags texts with too few words or too much repetition, including null and empty texts.

    A text that ``diverges`` from the reference for ``closest_lang`` is rejected. ``closest_lang`` is the row's ``lang``
    or, if that is null, the language with the highest ``trust``-weighted common word coverage (the first on a tie).
    Without a reference, only the character distance is checked. ``char_distance`` and ``word_distance`` are null for
    texts below the minimum length.

    Long texts are processed in linear time, without truncation. Duplicate rows get the same result, and only
    ``doc_id``, ``text`` and ``lang`` are read.
    """
    metrics_df = documents.select("doc_id", _compute_measures(references, limits))
    return metrics_df.select(
        "doc_id", "measures.*", _passes_quality_rules().alias("kept")
    )


def drop_low_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return (
        documents.select(
            struct("*").alias("row"), _compute_measures(references, limits)
        )
        .filter(_passes_quality_rules())
        .select("row.*")
    )


def _language() -> Column:
    return make_valid_utf8(col("lang").cast("string")).alias("lang")


def _passes_quality_rules() -> Column:
    return ~col("measures.base_failed") & ~col("measures.diverges")


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, Words]]:
    for lang in batch["lang"].unique().to_pylist():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        yield lang, texts, _lowercase_words(split_words(texts))


def _find_most_common_words(texts: DataFrame, top_n: int, min_words: int) -> DataFrame:
    """Return each language's top ``words`` and its ``documents`` count, tracked with an empty-string sentinel word."""

    def count_documents(batch: pa.RecordBatch) -> Iterator[dict]:
        for lang, _, words in _group_by_language(batch):
            word_ids, text_ids, _ = words.per_text()
            doc_freqs = np.bincount(
                word_ids[words.counts[text_ids] >= min_words],
                minlength=len(words.vocabulary),
            )
            yield {
                "lang": pa.repeat(lang, len(doc_freqs)),
                "word": words.vocabulary,
                "documents": doc_freqs,
            }
            yield {
                "lang": [lang],
                "word": [""],
                "documents": [np.sum(words.counts >= min_words)],
            }

    # Spark also applies the rank limit before the shuffle, so no single task receives a language's full vocabulary.
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("documents"), "word")
    )
    return (
        map_slices(texts, count_documents, "lang string, word string, documents bigint")
        .groupBy("lang", "word")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("rank", rank)
        .filter(col("rank") <= top_n + 1)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, word, documents))) AS top"))
        .selectExpr(
            "lang",
            "top[0].documents AS documents",
            f"slice(top.word, 2, {top_n}) AS words",
        )
    )


def _compute_median_shares(
    texts: DataFrame, top_words: Mapping[str, Sequence[str]], min_words: int
) -> DataFrame:
    """Return each language's median proportions: character classes first, then word bins.

    Proportions are rounded to thousandths, so an exact median needs only one counter per rounded value.
    """

    def count_shares(batch: pa.RecordBatch) -> Iterator[dict]:
        for lang, lang_texts, words in _group_by_language(batch):
            histograms = character_histograms(lang_texts), _common_word_histograms(
                words, top_words[lang]
            )
            rounded = np.rint(
                1000
                * np.hstack(list(map(shares, histograms)))[words.counts >= min_words]
            ).astype(int)
            keys, doc_counts = np.unique(
                rounded * rounded.shape[1] + np.arange(rounded.shape[1]),
                return_counts=True,
            )
            share, bin_index = np.divmod(keys, rounded.shape[1])
            yield {
                "lang": pa.repeat(lang, len(keys)),
                "bin": bin_index,
                "share": share,
                "documents": doc_counts,
            }

    schema = "lang string, bin int, share int, documents bigint"
    return (
        map_slices(
            texts.filter(col("lang").isin(list(top_words))), count_shares, schema
        )
        .groupBy("lang", "bin")
        .agg(expr("percentile(share, 0.5, documents) AS median"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(bin, median))).median"))
    )


def _lowercase_words(words: Words) -> Words:
    return words.respelled(pc.utf8_lower(words.vocabulary))


def _compute_measures(
    references: Sequence[LanguageReference], limits: QualityLimits
) -> Column:
    def compute_metrics(texts: pa.Array, langs: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        ref_langs = pa.array([reference.lang for reference in references], langs.type)
        counts = compute_basic_counts(texts, words)
        char_counts = character_histograms(texts)
        lowercased = _lowercase_words(words)
        too_short = words.counts < limits.min_words
        repetitive = (
            100 * counts["n_repeat_words"] > limits.max_repeat_percent * words.counts
        )

        ref_indices = (
            pc.index_in(langs, ref_langs).fill_null(len(references)).to_numpy().copy()
        )
        if references and len(null_lang_rows := np.flatnonzero(langs.is_null())):
            ref_indices[null_lang_rows] = _select_best_references(
                lowercased.of_texts(null_lang_rows), references
            )
        char_distance, word_distance, limit_ratio = distances = np.empty(
            (3, len(texts))
        )
        for ref_index, rows in indices_by_key(ref_indices):
            reference = references[ref_index] if ref_index < len(references) else None
            distances[:, rows] = _compute_distances(
                char_counts[rows], lowercased.of_texts(rows), reference, limits
            )

        unmatched = too_short | (ref_indices == len(references))
        return struct_array(
            **counts,
            base_failed=too_short | repetitive,
            closest_lang=ref_langs.take(pa.array(ref_indices, mask=unmatched)),
            char_distance=pa.array(char_distance, mask=too_short),
            word_distance=pa.array(word_distance, mask=unmatched),
            diverges=(limit_ratio > 1) & ~too_short,
        )

    return per_text_with(_language(), compute_metrics, _MEASURES_SCHEMA).alias(
        "measures"
    )


def _select_best_references(
    words: Words, references: Sequence[LanguageReference]
) -> np.ndarray:
    best_index = np.zeros(len(words.counts), int)
    best_score = np.zeros(len(words.counts))
    for ref_index, reference in enumerate(references):
        score = reference.trust * _common_word_histograms(
            words, reference.common_words
        )[:, :-1].sum(axis=1)
        best_index = np.where(score > best_score, ref_index, best_index)
        best_score = np.maximum(score, best_score)
    return best_index


def _compute_distances(
    char_counts: np.ndarray,
    words: Words,
    reference: LanguageReference | None,
    limits: QualityLimits,
) -> np.ndarray:
    """Return three rows: character distance, word distance, and the larger of the two distance-to-limit ratios."""
    expected, (word_distance, word_ratio) = _get_expected_prose_shares(
        char_counts
    ), np.zeros((2, len(char_counts)))
    if reference is not None:
        expected += reference.trust * (reference.char_shares - expected)
        bin_counts = _common_word_histograms(words, reference.common_words)
        word_distance = jensen_shannon_distance(
            shares(bin_counts), np.array(reference.word_shares)
        )
        word_ratio = (
            reference.trust
            * word_distance
            / _adjust_limit_for_sample_size(limits.max_word_distance, bin_counts)
        )
    char_distance = jensen_shannon_distance(shares(char_counts), expected)
    char_ratio = char_distance / _adjust_limit_for_sample_size(
        limits.max_char_distance, char_counts
    )
    return np.array([char_distance, word_distance, np.maximum(char_ratio, word_ratio)])


def _get_expected_prose_shares(char_counts: np.ndarray) -> np.ndarray:
    """Return each text's prose prior, for a cased or caseless script depending on which it mostly uses."""
    lower, caseless = map(CHARACTER_CLASSES.index, ("lower", "caseless"))
    expected = np.tile(
        [_PROSE_SHARES.get(name, 0.0) for name in CHARACTER_CLASSES],
        (len(char_counts), 1),
    )
    letter_class = np.where(
        char_counts[:, caseless] > char_counts[:, lower], caseless, lower
    )
    expected[np.arange(len(char_counts)), letter_class] = 1 - sum(
        _PROSE_SHARES.values()
    )
    return expected


def _common_word_histograms(words: Words, common_words: Sequence[str]) -> np.ndarray:
    n_bins = len(common_words).bit_length() + 1
    rank_bins = np.array(
        [
            *(rank.bit_length() - 1 for rank in range(1, len(common_words) + 1)),
            n_bins - 1,
        ]
    )
    word_bins = rank_bins[
        pc.index_in(words.vocabulary, pa.array(common_words, pa.large_string()))
        .fill_null(-1)
        .to_numpy()
    ]
    return np.bincount(
        words.owners * n_bins + word_bins[words.ids],
        minlength=len(words.counts) * n_bins,
    ).reshape(-1, n_bins)


def _adjust_limit_for_sample_size(limit: float, histograms: np.ndarray) -> np.ndarray:
    """Relax a distance limit to allow for sampling noise.

    A sample of n draws over k bins diverges from its source distribution by about (k - 1) / (8 n ln 2) bits, and
    rarely by three times that.
    """
    sampling_noise = (histograms.shape[1] - 1) / (
        8 * math.log(2) * np.maximum(histograms.sum(axis=1), 1)
    )
    return np.sqrt(limit**2 + 3 * sampling_noise)
