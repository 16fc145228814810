"""Tests for toxicity scoring. All insults are synthetic test data."""

import math
import pickle
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyseal.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, allowed_edits
from tallyseal.llm.logistic import Logistic
from tallyseal.llm.toxicity import (
    ToxicityModel,
    _deduplicate_examples,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    INSULTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
)
from tests.support import table


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("aé", min_size=1, max_size=12), unique=True),
    st.lists(st.text("aéb", max_size=13), min_size=1),
)
def test_fuzzy_lexicon_matches_nearest_term(terms, words):
    term_ids, distances = FuzzyLexicon(terms).match(pa.array(words))
    for word, term_id, distance in zip(words, term_ids, distances, strict=True):
        candidates = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        best = min(
            (
                match
                for match in candidates
                if match[0] <= allowed_edits(terms[match[1]])
            ),
            default=None,
        )
        assert (distance, term_id) == best if best else term_id == NO_TERM


def test_fuzzy_match_allows_edit_at_first_character():
    texts = pa.array(["you zimwit", "you imwit", "you xdimwit", "you zzmwit"])
    assert list(ToxicityModel({"dimwit": 1.0}).features(texts)[:, 0] > 0) == [
        True,
        True,
        True,
        False,
    ]


def test_fuzzy_lexicon_matches_all_terms_with_large_alphabet():
    terms = [chr(0x4E00 + i) * 5 for i in range(1000)]
    term_ids, distances = FuzzyLexicon(terms).match(
        pa.array([f"x{term[1:]}" for term in terms])
    )
    assert (list(term_ids), set(distances)) == (list(range(1000)), {1})


def test_context_separates_abuse_from_quotation():
    model = ToxicityModel(dict.fromkeys(INSULTS, 1.0), ordinary=("blockheads",))
    toxic_texts = [
        "you DIMWIT!!",
        "you d1mw1t",
        "what a numbskul, a real nincompop",
        '"Hello" dimwit "there"',
    ]
    benign_texts = [
        'the sign read "you are a dimwit, a blockhead" in red',
        "“numbskull” is rude",
        "they called me a dimwit",
        "you blockheads",
        "you dim light",
        "",
    ]
    assert (model.scores(pa.array(toxic_texts)) >= 0.5).all()
    assert (model.scores(pa.array(benign_texts)) < 0.5).all()


def test_score_is_independent_of_other_texts_in_batch():
    model = ToxicityModel({"dimwit": 1.0})
    texts = ['they said "you', "dimwit", 'dimwit" you']
    assert list(model.scores(pa.array(texts))) == [
        model.scores(pa.array([text]))[0] for text in texts
    ]


def test_learned_lexicon_generalizes_to_held_out_and_misspelled_text(spark):
    is_toxic = [doc_id % 5 == 0 for doc_id in range(300)]
    texts = [
        replace_random_words(prose(doc_id), doc_id, 3 * toxic, INSULTS)
        for doc_id, toxic in enumerate(is_toxic)
    ]
    near_dups = [
        f"{replace_random_words(texts[0], seed, 1)} bystander" for seed in range(10)
    ]
    labels = [
        *((doc_id, int(is_toxic[doc_id])) for doc_id in range(200)),
        *((300 + n, 1) for n in range(10)),
    ]
    df = documents(
        spark,
        [
            *texts,
            *near_dups,
            replace_random_words(prose(7), 7, 4, ["blokhead", "nincompup"]),
            "bystander " * 3,
        ],
    )

    model = fit_toxicity(df, table(spark, "doc_id bigint, label int", *labels))

    assert {term for term, weight in model.terms.items() if weight > 0.5} == set(
        INSULTS
    )
    assert [
        row.predicted for row in collect_sorted_by_id(score_toxicity(df, model))
    ] == [*is_toxic, *[1] * 11, 0]


def test_deduplication_keeps_examples_that_only_share_a_passage(spark):
    unique_texts = [f"{prose(1000, 60)} {prose(seed, 60)}" for seed in range(40)]
    texts = [
        *unique_texts,
        unique_texts[3],
        unique_texts[4].upper(),
        replace_random_words(unique_texts[5], 5, 1),
    ]
    examples_df = _deduplicate_examples(
        documents(spark, texts).selectExpr("doc_id", "text", "1 AS label")
    )
    assert sorted(row.text for row in examples_df.collect()) == sorted(unique_texts)


def reference_toxicity_score(text, terms, benign_words):
    """Compute the untrained model's score for a text whose only punctuation is straight double quotes."""
    tokens = text.split()
    words = [token.strip('"') for token in tokens]
    word_scores = [0] * len(tokens)
    for i, word in enumerate(words):
        candidates = [
            (edit_distance(word, term), -weight) for term, weight in terms.items()
        ]
        edits, neg_weight = min(
            (c for c, term in zip(candidates, terms) if c[0] <= allowed_edits(term)),
            default=(0, 0),
        )
        quote_start = max(
            (j for j in range(i + 1) if tokens[j].startswith('"')), default=-99
        )
        quote_end = min(
            (
                j
                for j in range(max(quote_start, 0), len(tokens))
                if tokens[j].endswith('"')
            ),
            default=-1,
        )
        window = words[max(i - 4, 0) : i + 5]
        cues = (
            (0.15, i <= quote_end <= quote_start + 20),
            (0.4, "said" in window),
            (1.5, "you" in window),
            (1, True),
        )
        if not (edits and word in benign_words):
            word_scores[i] = (
                -neg_weight
                * 0.6**edits
                * next(factor for factor, applies in cues if applies)
            )
    max_window_score = max(
        (sum(word_scores[i : i + 100]) for i in range(len(tokens))), default=0
    )
    return 1 / (
        1
        + math.exp(
            2 - 1.5 * math.log1p(sum(word_scores)) - 1.5 * math.log1p(max_window_score)
        )
    )


def test_scores_match_reference_implementation(spark):
    terms = {"nincompoop": 1.0, "dimwit": 0.8, "oaf": 0.5}
    benign_words = ("dimwits",)
    rng = random.Random(0)
    vocab = [
        *terms,
        *benign_words,
        "nincompup",
        "dimwet",
        "oak",
        "you",
        "said",
        '"dimwit',
        'oaf"',
        '"so"',
        '"so',
        'so"',
    ]
    texts = [
        " ".join(rng.choices([*vocab, *["filler"] * 120], k=rng.randrange(300)))
        for _ in range(60)
    ]
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), ToxicityModel(terms, benign_words))
    )
    expected = [reference_toxicity_score(text, terms, benign_words) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-3)


def test_lexicon_keeps_all_terms_regardless_of_count_or_length(spark):
    synthetic_terms = [
        f"zz{i}".translate(dict(enumerate("bcdfghjklm", ord("0"))))
        for i in range(51_000)
    ]
    terms = [*synthetic_terms, "blockhead" * 200]
    texts = [
        *(" ".join(random.Random(seed).sample(terms, len(terms))) for seed in range(8)),
        *map(prose, range(40)),
    ]
    df = documents(spark, texts)

    model = fit_toxicity(
        df, df.selectExpr("doc_id", "int(doc_id < 8) AS label"), known_terms=["dimwit"]
    )

    assert set(model.terms) == {*terms, "dimwit"} and len(pickle.dumps(model)) < 1000
    assert list(
        model.lexicon.match(pa.array([terms[-1][:900] + terms[-1][901:]]))[1]
    ) == [1]


def test_long_text_does_not_inflate_or_dilute_toxicity():
    model = ToxicityModel(
        {"dimwit": 1.0, "silly": 0.1}, calibration=Logistic((2.0, 2.0, -1.0), 0.0)
    )
    long_text = f"{prose(1, 999)} silly " * 1000
    benign_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} {'you dimwit ' * 8}"])
    )
    assert benign_score < 0.01 and toxic_score > 0.5
