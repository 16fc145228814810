import math
from collections import Counter
from dataclasses import replace
from statistics import median

import numpy as np
import pytest

from tallyseal.llm.logistic import Logistic, sigmoid
from tallyseal.llm.quality_classifier import (
    CoTrainingConfig,
    co_train,
    extract_views,
    score_quality,
)
from tallyseal.llm.quality_rules import fit_references, evaluate_quality
from tallyseal.llm.text_statistics import jensen_shannon_distance
from tests.llm.corpus import collect_sorted_by_id, documents, prose
from tests.support import collect_sorted_rows, table


def junk(seed):
    """Generate synthetic low-quality text: all caps, symbol-heavy, or formatted as a navigation menu."""
    words = prose(seed).split()
    menu = " | ".join(word for word in words if len(word) > 4)
    return ["!! ".join(words).upper(), "### ".join(words), menu][seed % 3]


@pytest.fixture(scope="module")
def references(spark):
    """Fit reference distributions on a corpus where a third of the rows, and nearly all words, are junk."""
    spam_texts = ["buy now " * 5000] * 9
    return fit_references(
        documents(
            spark, [*map(prose, range(30)), *map(junk, range(6)), *spam_texts, None, ""]
        )
    )


def test_js_distance_ranges_from_zero_when_equal_to_one_when_disjoint():
    distances = jensen_shannon_distance(
        np.array([[1, 0], [0.5, 0.5], [0, 1]]), np.array([1, 0])
    )
    assert distances == pytest.approx([0, (1.5 - 0.75 * np.log2(3)) ** 0.5, 1])


def test_divergence_filter_rejects_junk_and_keeps_prose_of_any_length(
    spark, references
):
    clean_texts = [
        prose(seed, n_words) for seed in range(100, 130) for n_words in (50, 3000)
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(
            documents(spark, [*clean_texts, *map(junk, range(10, 16))]), references
        )
    )
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * 6
    assert not any(row.base_failed for row in rows)


def test_computes_text_statistics_and_applies_base_rules(spark, references):
    texts = [
        "a b c a b c d",
        "é# <x>\n\né# <x>\n \n \né# <x>",
        None,
        prose(1, 49),
        f"{prose(2, 40)} " * 2,
    ]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = collect_sorted_by_id(evaluate_quality(documents(spark, texts), references))
    assert [[row[name] for name in columns] for row in rows[:3]] == [
        [7, 7, 0, 0, 6],
        [6, 15, 9, 2, 6],
        [0] * 5,
    ]
    assert [(row.base_failed, row.kept) for row in rows] == [(True, False)] * 5
    assert [row.closest_lang for row in rows] == [None] * 4 + ["en"]


def test_language_without_reference_is_not_compared_to_other_languages(
    spark, references
):
    russian_texts = [
        " ".join(
            f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(200)
        )
    ]
    result_df = evaluate_quality(documents(spark, russian_texts, "ru"), references)
    assert collect_sorted_rows(result_df, "closest_lang", "word_distance", "kept") == [
        (None, None, True)
    ]
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, russian_texts), []), "diverges", "kept"
    ) == [(False, True)]


def test_language_without_reference_is_still_filtered_by_character_distribution(
    spark, references
):
    # Synthetic text: prose mapped letter by letter to a caseless script (Hebrew).
    caseless_text = prose(1).translate(
        {ord("a") + offset: 0x5D0 + offset for offset in range(26)}
    )
    rows = collect_sorted_by_id(
        evaluate_quality(
            documents(spark, [prose(1), caseless_text, junk(0), junk(1)], "xx"),
            references,
        )
    )
    assert [(row.base_failed, row.kept) for row in rows] == [(False, True)] * 2 + [
        (False, False)
    ] * 2


@pytest.mark.parametrize("count", [9, 10, 1000])
def test_junk_with_other_or_null_language_does_not_affect_english_results(spark, count):
    english_df = documents(spark, list(map(prose, range(30))))
    junk_texts = [junk(3 * seed) for seed in range(count)]
    references = fit_references(
        english_df.union(documents(spark, junk_texts, "zz")).union(
            documents(spark, junk_texts, None)
        )
    )
    assert [reference.lang for reference in references] == ["en", "zz"] and references[
        0
    ].texts == 30

    eval_df = documents(spark, [*map(junk, range(30)), *map(prose, range(40, 50))])
    rows = collect_sorted_by_id(evaluate_quality(eval_df, references))
    assert [row.kept for row in rows] == [False] * 30 + [True] * 10
    assert rows == collect_sorted_by_id(evaluate_quality(eval_df, references[:1]))


def test_null_language_uses_first_reference_on_tie(spark, references):
    (english,) = references
    candidates = [
        replace(english, lang="few", texts=1),
        replace(english, lang="first"),
        english,
    ]
    result_df = evaluate_quality(
        documents(spark, [prose(1), junk(2)], None), candidates
    )
    assert collect_sorted_rows(result_df, "doc_id", "closest_lang", "kept") == [
        (0, "first", True),
        (1, "first", False),
    ]


def reference_histograms(text, common_words):
    """Return the character-class and binned word-rank histograms of an ASCII text."""
    predicates = [
        str.islower,
        str.isupper,
        "".count,
        str.isdigit,
        str.isspace,
        "!".count,
        "#|".count,
        "".count,
    ]
    bins = Counter(
        (common_words.index(word) + 1).bit_length() if word in common_words else 6
        for word in text.lower().split()
    )
    return [sum(map(predicate, text)) for predicate in predicates], [
        bins[i] for i in range(1, 7)
    ]


def reference_js_distance(counts, expected_probs, threshold):
    """Return the Jensen-Shannon distance and the threshold, widened to allow for small sample sizes."""
    pairs = [
        (count / sum(counts), expected_prob)
        for count, expected_prob in zip(counts, expected_probs, strict=True)
    ]
    divergence = (
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )
    return math.sqrt(divergence), math.sqrt(
        threshold**2 + 3 * (len(counts) - 1) / (8 * math.log(2) * sum(counts))
    )


def test_distances_and_filter_decisions_match_reference_implementation(spark):
    mixed_texts = [
        f"{prose(seed, 60 + seed % 3 * 20)} {junk(seed + 50)[: 90 * seed]}"
        for seed in range(20)
    ]
    texts = [*(prose(seed, 50 + 9 * seed) for seed in range(25)), *mixed_texts]
    doc_freqs = Counter(word for text in texts for word in set(text.lower().split()))
    common_words = sorted(doc_freqs, key=lambda word: (-doc_freqs[word], word))[:31]
    histograms = [reference_histograms(text, common_words) for text in texts]

    def median_distribution(index):
        per_mille = (
            [round(1000 * (count / sum(pair[index]))) for count in pair[index]]
            for pair in histograms
        )
        medians = np.array(list(map(median, zip(*per_mille, strict=True))))
        return medians / medians.sum()

    corpus_weight = len(texts) / (len(texts) + 10)
    char_distribution = corpus_weight * median_distribution(0) + (
        1 - corpus_weight
    ) * np.array([0.785, 0.025, 0, 0.005, 0.16, 0.025, 0, 0])
    corpus_df = documents(spark, texts)
    rows = collect_sorted_by_id(evaluate_quality(corpus_df, fit_references(corpus_df)))
    for row, (char_counts, word_counts) in zip(rows, histograms, strict=True):
        char_distance, char_threshold = reference_js_distance(
            char_counts, char_distribution, 0.33
        )
        word_distance, word_threshold = reference_js_distance(
            word_counts, median_distribution(1), 0.22
        )
        assert (row.char_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance)
        )
        assert row.kept == (
            char_distance <= char_threshold
            and word_distance <= word_threshold / corpus_weight
        )
    assert 25 < sum(row.kept for row in rows) < 45


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    model = Logistic((0.0, 0.0), 0.0).refitted(features, labels.astype(int))
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_co_training_generalizes_from_few_labels_to_held_out_documents(spark):
    is_good = [doc_id % 4 > 0 for doc_id in range(400)]
    texts = [
        prose(doc_id) if good else junk(doc_id) for doc_id, good in enumerate(is_good)
    ]
    # Synthetic pages. The spam host has no labeled documents, so it can only be identified through the text view.
    hosts = [
        "news.example.org" if good or doc_id < 60 else "spam.example.net"
        for doc_id, good in enumerate(is_good)
    ]
    pages_df = table(
        spark,
        "doc_id bigint, url string, html string",
        *((doc_id, f"http://{host}/") for doc_id, host in enumerate(hosts)),
    )
    labels_df = table(
        spark,
        "doc_id bigint, label int",
        *((doc_id, int(is_good[doc_id])) for doc_id in range(60)),
    )

    views_df = extract_views(documents(spark, texts), pages_df)
    model = co_train(
        views_df, labels_df, CoTrainingConfig(labels_per_round=60, min_confidence=0.8)
    )
    held_out_rows = collect_sorted_by_id(score_quality(views_df, model))[60:]
    baseline_rows = collect_sorted_by_id(
        score_quality(
            views_df, co_train(views_df, labels_df, CoTrainingConfig(rounds=0))
        )
    )[60:]

    def page_score_gap(rows):
        return np.mean([row.page_score for row in rows[1::4]]) - np.mean(
            [row.page_score for row in rows[::4]]
        )

    assert [row.kept for row in held_out_rows] == is_good[60:]
    assert min(model.pseudo_labels.values()) > 0
    assert page_score_gap(held_out_rows) > page_score_gap(baseline_rows) + 0.2


def test_document_with_multiple_pages_uses_max_feature_vector(spark):
    small_page = ("http://a.example/?q", "<p>")
    large_page = ("http://b.example/", "<p>longer")
    pages_df = table(
        spark,
        "doc_id bigint, url string, html string",
        (0, *small_page),
        (0, *large_page),
        (1, *large_page),
        (2, *small_page),
    )
    both, only_large, only_small = (
        row.page_view
        for row in collect_sorted_by_id(
            extract_views(documents(spark, ["x"] * 3), pages_df)
        )
    )
    assert both == only_large != only_small


def test_calibrated_co_training_scores_match_reference_implementation(spark):
    is_good = np.arange(200) % 3 > 0
    texts = [
        prose(doc_id) if good else junk(doc_id // 3)
        for doc_id, good in enumerate(is_good)
    ]
    page_rows = (
        (doc_id, f"http://{good or doc_id % 5 == 0}.example/")
        for doc_id, good in enumerate(is_good)
    )
    views_df = extract_views(
        documents(spark, texts),
        table(spark, "doc_id bigint, url string, html string", *page_rows),
    )
    labels_df = views_df.filter("doc_id < 50").selectExpr(
        "doc_id", "int(doc_id % 3 > 0) AS label"
    )
    scored_rows = collect_sorted_by_id(
        score_quality(
            views_df,
            co_train(
                views_df, labels_df, CoTrainingConfig(rounds=2, min_confidence=0.85)
            ),
        )
    )

    _, *features, fold = map(
        np.array,
        zip(
            *collect_sorted_by_id(views_df.selectExpr("*", "pmod(hash(doc_id), 4)")),
            strict=True,
        ),
    )
    is_labeled = np.arange(200) < 50
    train_mask = is_labeled & (fold > 0)
    calibration_mask = is_labeled & (fold == 0)
    logits = [np.zeros(200)] * 2
    for _ in range(3):
        training_sets = [
            (
                train_mask | ~is_labeled & (sigmoid(abs(view_logits)) >= 0.85),
                view_logits > 0,
            )
            for view_logits in reversed(logits)
        ]
        logits = [
            Logistic((0,) * view.shape[1], 0)
            .refitted(view[mask], np.where(train_mask, is_good, pseudo_labels)[mask])
            .logits(view)
            for view, (mask, pseudo_labels) in zip(features, training_sets, strict=True)
        ]
    calibrated_views = (
        Logistic((1,), 0)
        .refitted(view_logits[calibration_mask], is_good[calibration_mask])
        .logits(view_logits[:, None])
        for view_logits in logits
    )
    calibrated_logits = np.column_stack(list(calibrated_views))
    prior_odds = (is_good[train_mask].sum() + 1) / ((~is_good[train_mask]).sum() + 1)
    combined_model = Logistic((1, 1), -math.log(prior_odds)).refitted(
        calibrated_logits[calibration_mask], is_good[calibration_mask]
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        sigmoid(combined_model.logits(calibrated_logits)), abs=1e-3
    )
