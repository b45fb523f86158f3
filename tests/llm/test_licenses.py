"""Tests for license phrase matching against a brute-force scan, and notice detection on hand-written cases."""

import random
from collections import Counter

import pytest

from spendlens.llm.license_templates import BASE_PHRASES, NOTICES, Template
from spendlens.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import documents, edge_case_documents, terms_of


def test_phrases_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General",
        "public",
        "license",
        "all rights",
        "reserved",
        "reservedé",
        "x",
    ]
    texts = [
        rng.choice(" -\n").join(rng.choices(fragments, k=rng.randrange(40)))
        for _ in range(400)
    ]
    values = [
        *enumerate(texts),
        *edge_case_documents(),
        (8000, "x " * 600_000 + "All rights reserved"),
    ]
    results = scan_licenses(documents(spark, values)).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(values)
    phrases = {template.label: terms_of(template.wording) for template in BASE_PHRASES}
    for row in results:
        terms = terms_of(row.text)
        expected = [
            (start, label)
            for label, phrase_terms in phrases.items()
            for start in range(len(terms))
            if terms[start : start + len(phrase_terms)] == phrase_terms
        ]
        assert (row.n_words, [(match.word, match.label) for match in row.phrases]) == (
            len(terms),
            sorted(expected),
        )


def notices(spark, texts):
    results = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [
        {
            match.label: match.score
            for match in sorted(row.notices, key=lambda match: match.score)
        }
        for row in results
    ]


def test_detects_every_notice_from_its_template_text(spark):
    results = notices(
        spark,
        [f"// some code\n// {notice.wording.upper()}\nmore code" for notice in NOTICES],
    )
    assert [
        scores.get(notice.label)
        for scores, notice in zip(results, NOTICES, strict=True)
    ] == [1] * len(NOTICES)
    assert {len(scores) for scores in results} == {1}


def test_fuzzy_notice_match_requires_key_phrases_in_position(spark):
    reworded, *non_matches = notices(
        spark,
        [
            "Distributed under the Apache License (current Version 2.0)",
            "Licensed under the Apache License, Version 1.1",
            "Licensed under the Apache helicopter License, Version 2.0",
            "The Apache License is one thing, and quite a different thing is Web 2.0",
        ],
    )
    assert 0.5 <= reworded["apache-2.0"] < 1
    assert non_matches == [{}, {}, {}]


def test_rejects_template_missing_key_phrases():
    with pytest.raises(ValueError, match="lacks"):
        TemplateIndex([Template("odd", "some wording", ("other words",))], 0, 1.0)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
