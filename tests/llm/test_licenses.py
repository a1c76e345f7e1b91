"""Test the license scan against a brute-force comparison of all block-template pairs."""

import random
import re

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.rows import get_executed_plan


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_reference_mentions(text: str | None) -> list[tuple[int, str]]:
    words = tokenize(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def compute_reference_notices(
    text: str | None, templates=TEMPLATES, threshold: float = 0.8
) -> list[tuple]:
    template_word_sets = [set(tokenize(template)) for _, template in templates]
    block_word_sets = [
        set(tokenize(block)) for block in re.split(r"[.!?\n][ \t\r]*\n", text or "")
    ]
    return [
        (
            block_idx,
            template_idx,
            templates[template_idx][0],
            len(template_words & block_words) / len(template_words),
        )
        for block_idx, block_words in enumerate(block_word_sets)
        for template_idx, template_words in enumerate(template_word_sets)
        if len(template_words & block_words) / len(template_words) >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_block_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(3)

    def sample_words(min_words: int, max_words: int) -> str:
        count = rng.randint(min_words, max_words)
        return " ".join(rng.choices("abcdefghijklmnop", range(16, 0, -1), k=count))

    templates = [(f"label{n}", sample_words(6, 14)) for n in range(15)]
    texts = [".\n".join(sample_words(0, 30) for _ in range(4)) for _ in range(100)]
    expected = [compute_reference_notices(text, templates, threshold) for text in texts]
    scanned_df = scan_licenses(documents(spark, texts), templates, threshold)
    assert collect_by_doc_id(scanned_df, "notices") == expected
    assert any(expected)


def test_mentions_match_whole_words_across_newlines_and_punctuation(spark):
    texts = [
        "MIT-License; the mit_license.\nGeneral\n\nPUBLIC (license) apache",
        "submit license, mit licenses, émit license, MİT license, mit\N{NO-BREAK SPACE}license",
        prose(1, 150_000) + "Apache License",
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = scan_licenses(documents(spark, texts))
    assert collect_by_doc_id(scanned_df, "n_words", "mentions") == [
        (len(tokenize(text)), compute_reference_mentions(text)) for text in texts
    ]
    assert collect_by_doc_id(scanned_df, "mentions")[:2] == [
        [(0, "mit"), (3, "mit"), (5, "gpl")],
        [],
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )


def test_line_wrapped_notice_is_detected_once_per_duplicate_row(spark):
    header = " * Redistribution and use in source and\n * binary forms, with or without change, are"
    scanned_df = scan_licenses(
        documents(spark, [f"Title.\n{header}"] * 2 + ["x"], ids=[None] * 3)
    )
    assert sorted(collect_by_doc_id(scanned_df, "notices.label")) == [
        [],
        ["bsd"],
        ["bsd"],
    ]


def test_distinguishes_notices_that_differ_only_by_license_name(spark):
    expected_labels = {
        "Licensed under the Apache License, Version 2.0": {"apache"},
        "Licensed under the GNU General Public License, Version 2.0": {"gpl"},
        "Licensed under the Mozilla Public License, Version 2.0": {"mpl"},
        "Licensed under the Eclipse Public License, Version 2.0": {"epl"},
        "This source code is subject to the terms of the GNU General Public License": {
            "gpl"
        },
        "Redistribute it and/or modify it under the terms of the Mozilla Public License": {
            "mpl"
        },
        "Licensed under CC BY-SA 3.0": {"cc", "cc-sa"},
        "Taxis are licensed by the city under rule 4.0": set(),
    }
    labels = collect_by_doc_id(
        scan_licenses(documents(spark, expected_labels)), "notices.label"
    )
    assert dict(zip(expected_labels, map(set, labels))) == expected_labels


@pytest.mark.parametrize(
    "wrong", [{"templates": [("none", "...")]}, {"min_containment": 0}]
)
def test_rejects_invalid_arguments(spark, wrong):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **wrong)


def test_license_scan_query_matches_brute_force_reference(spark, medium_dir):
    expected = []
    for text in collect_by_doc_id(
        queries.read_table(spark, medium_dir, "documents"), "text"
    ):
        mentions, notices = dict(
            compute_reference_mentions(text)
        ), compute_reference_notices(text)
        label_sets = set(mentions.values()), {
            *mentions.values(),
            *(notice[2] for notice in notices),
        }
        mention_bounds = min(mentions, default=None), max(mentions, default=None)
        score = max([float(bool(mentions)), *(notice[3] for notice in notices)])
        label_strings = [",".join(sorted(labels)) for labels in label_sets]
        expected.append(
            (len(tokenize(text)), len(mentions), *mention_bounds, *label_strings, score)
        )
    result_df = queries.license_scan(spark, medium_dir)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == expected
