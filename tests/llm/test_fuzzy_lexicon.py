"""Compare FuzzyLexicon with brute-force edit distance, using a synthetic lexicon with several terms per section."""

import random

import pyarrow as pa

from tallyseal.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, allowed_edits

LETTERS = "abcdé"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_nearest_term(word, terms):
    candidates = (
        (term_id, term)
        for term_id, term in enumerate(terms)
        if abs(len(term) - len(word)) <= allowed_edits(term)
    )
    matches = [
        (edits, term_id)
        for term_id, term in candidates
        if (edits := edit_distance(word, term)) <= allowed_edits(term)
    ]
    return min(matches, default=None)


def misspell(term, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(term) + 1)
        term = (
            term[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + term[pos + rng.randrange(2) :]
        )
    return term


def test_prefilters_have_no_false_negatives_at_any_edit_position():
    rng = random.Random(7)
    terms = list(
        dict.fromkeys(
            "".join(rng.choices(LETTERS, k=rng.randint(2, 20))) for _ in range(250)
        )
    )
    words = [misspell(term, rng) for term in terms * 4]
    matches = zip(*FuzzyLexicon(terms).match(pa.array(words)), strict=True)
    actual = [
        None if term_id == NO_TERM else (edits, term_id) for term_id, edits in matches
    ]
    assert actual == [find_nearest_term(word, terms) for word in words]
    assert {match and match[0] for match in actual} == {None, 0, 1, 2}
