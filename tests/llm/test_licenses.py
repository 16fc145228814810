import random
from collections import defaultdict

import pytest

from tallyseal.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES
from tallyseal.llm.licenses import MatchConfig, license_spans, scan_licenses
from tests.llm.corpus import documents, replace_random_words, prose
from tests.support import collect_sorted_rows, table

# The license notices below are modified for testing.
BSD_TEMPLATE = (
    "Redistribution and use in source and binary forms, with or without {}, are permitted provided that the "
    "following conditions are met"
)


@pytest.mark.parametrize("voting", [MatchConfig(), MatchConfig(max_broadcast_bytes=0)])
def test_nearby_diagonals_merge_into_one_verified_span(spark, voting):
    texts = [
        f"{prose(0, 10)} {BSD_TEMPLATE.format('modification')}",
        BSD_TEMPLATE.format("any further modification"),
        BSD_TEMPLATE.format(""),
        BSD_TEMPLATE.format(prose(1, 30)),
        "Redistribution and use in source and binary forms is a phrase",
    ]
    spans_df = license_spans(
        documents(spark, texts), table(spark, TEMPLATE_SCHEMA, *TEMPLATES), voting
    )
    assert collect_sorted_rows(
        spans_df, "doc_id", "label", "start", "end", "score"
    ) == [
        (0, "bsd", 10, 31, 1.0),
        (1, "bsd", 0, 23, 21 / 23),
        (2, "bsd", 0, 20, 20 / 21),
    ]


def test_base_phrases_require_exact_match_and_count_every_occurrence(spark):
    texts = [
        "CC-BY-NC cc_by_nc, Under the\nMIT license. All rights reserved.",
        "under the old MIT license; apache license version 20; cc by ncé",
        "the GNU General Public License",
        None,
    ]
    edge_case_templates = [
        *TEMPLATES,
        *TEMPLATES,
        (None, "cc by nc", True),
        ("blank", None, True),
        ("short", "the", None),
    ]
    assert collect_sorted_rows(
        scan_licenses(
            documents(spark, texts), table(spark, TEMPLATE_SCHEMA, *edge_case_templates)
        )
    ) == [
        (0, 13, 3, 0, 6, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (1, 12, 0, None, None, "", "", 0.0),
        (2, 5, 0, None, None, "", "gpl", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_overlapping_matches_resolve_to_best_matching_license(spark):
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General "
        "Public License as published by the Free Software Foundation."
    )
    texts = [
        *map(notice.format, ["", "Affero", "Lesser"]),
        f"{notice.format('Lesser')} {notice.format('')} CC BY-NC",
    ]
    result_df = scan_licenses(
        documents(spark, texts), table(spark, TEMPLATE_SCHEMA, *TEMPLATES)
    )
    assert collect_sorted_rows(result_df, "doc_id", "labels") == list(
        enumerate(["gpl", "agpl", "lgpl", "cc-by-nc,gpl,lgpl"])
    )


def find_spans_brute_force(words, template):
    """Yield (start, end, score) for each span of words that matches the template."""
    votes = defaultdict(list)
    for text_pos in range(len(words) - 2):
        for template_pos in range(len(template) - 2):
            if (
                words[text_pos : text_pos + 3]
                == template[template_pos : template_pos + 3]
            ):
                votes[text_pos - template_pos].append(template_pos)
    bands = []
    for diagonal in sorted(votes):
        exceeds_max_gap = not bands or diagonal - bands[-1][-1] > 5
        if exceeds_max_gap or len(template) - 2 in (
            len(votes[diagonal]),
            len(votes[bands[-1][-1]]),
        ):
            bands.append([])
        bands[-1].append(diagonal)
    for band in bands:
        text_positions = [
            diagonal + template_pos
            for diagonal in band
            for template_pos in votes[diagonal]
        ]
        covered = {
            template_pos + offset
            for diagonal in band
            for template_pos in votes[diagonal]
            for offset in range(3)
        }
        start = min(text_positions)
        end = max(text_positions) + 3
        if (score := len(covered) / max(len(template), end - start)) >= 0.8:
            yield start, end, score


def test_merged_spans_match_brute_force(spark):
    rng = random.Random(0)
    template_text = prose(1, 40)

    def make_corrupted_notice():
        words = replace_random_words(
            template_text, rng.random(), rng.randrange(4)
        ).split()
        pos = rng.randrange(40)
        words[pos : pos + rng.randrange(4)] = ["extra"] * rng.randrange(8)
        return f"{' '.join(words)} {prose(rng.random(), rng.randrange(4))}"

    texts = [
        " ".join(make_corrupted_notice() for _ in range(doc_id % 4))
        for doc_id in range(120)
    ]
    spans_df = license_spans(
        documents(spark, texts),
        table(spark, TEMPLATE_SCHEMA, ("made-up", template_text, False)),
    )
    spans_per_doc = (
        find_spans_brute_force(text.split(), template_text.split()) for text in texts
    )
    expected = [
        (doc_id, *span) for doc_id, spans in enumerate(spans_per_doc) for span in spans
    ]
    assert (
        collect_sorted_rows(spans_df, "doc_id", "start", "end", "score") == expected
        and 90 < len(expected) < 180
    )
