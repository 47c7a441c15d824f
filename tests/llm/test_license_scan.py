"""Tests for detecting license notices embedded in documents. The modified notices are synthetic."""

import random
import re
import textwrap

import pytest

from pairsmith.llm.license_scan import scan_licenses
from pairsmith.llm.license_templates import TEMPLATES, Template
from pairsmith.llm.queries import license_notices
from tests.helpers import to_multiset
from tests.llm.corpus import (
    write_documents_table,
    create_documents_df,
    generate_large_text,
    make_edge_case_rows,
    generate_text,
)

MIT_GRANT = next(
    text for _, text in TEMPLATES if text.startswith("Permission is hereby")
)


def test_distinguishes_each_template_from_similar_licenses(spark):
    rows, expected = make_edge_case_rows(-10), []
    for doc_id, (license, text) in enumerate(TEMPLATES):
        comment = "\n".join(
            textwrap.wrap(
                text.upper(), 50, initial_indent=" * ", subsequent_indent=" * "
            )
        )
        for notice in (
            text,
            f"{generate_text(doc_id, 300)}\n{comment}\n{generate_text(-doc_id, 300)}",
            f"{generate_text(doc_id, 99)} {text}",
        ):
            rows.append((doc_id, notice))
            expected.append((doc_id, license, True))
    assert to_multiset(
        scan_licenses(create_documents_df(spark, rows)).select(
            "doc_id", "license", "is_exact"
        )
    ) == to_multiset(expected)


def test_reports_added_and_missing_words(spark):
    modified_notice = MIT_GRANT.replace("free of charge", "for a fee").replace(
        "and/or sell ", ""
    )
    (match,) = scan_licenses(
        create_documents_df(spark, [(1, modified_notice)])
    ).collect()
    assert (match.license, match.is_exact, match.added_words) == (
        "MIT",
        False,
        ["for", "a", "fee"],
    )
    assert (
        match.missing_words == ["free", "of", "charge", "and", "or", "sell"]
        and match.bytes_saved > 300
    )


def test_reports_offsets_of_all_notices_in_long_text(spark):
    notices = [
        "Released under the MIT Licence",
        "All rights reserved",
        "licensed under CC BY-NC 4.0",
    ] * 40
    text = "".join(
        f"{generate_text(n, 5000 if n == 119 else n % 30)} é {notice}. "
        for n, notice in enumerate(notices)
    )
    matches = (
        scan_licenses(create_documents_df(spark, [(None, text)]))
        .orderBy("start")
        .collect()
    )
    assert [text[row.start : row.end] for row in matches] == notices


def test_ignores_text_that_only_mentions_licenses(spark):
    texts = [
        "My driving license was reserved.",
        "Licensed under the Foo License.",
        "Licensed under CC BY-XX 4.0.",
    ]
    rows = [
        *enumerate(texts),
        (5, "license " * 20_000),
        *[(9, "All rights reserved")] * 2,
    ]
    assert to_multiset(
        scan_licenses(create_documents_df(spark, rows)).select("doc_id")
    ) == to_multiset([(9,), (9,)])


def test_custom_templates_and_empty_input(spark):
    custom_templates = [Template("House", "For use within this house only.")]
    docs_df = create_documents_df(spark, [(1, "Memo. For use within this house only!")])
    assert (
        scan_licenses(docs_df, custom_templates, cues=["this house"]).first().license
        == "House"
    )
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="House"):
        scan_licenses(docs_df, custom_templates)


@pytest.mark.parametrize(("tolerance", "allowed"), [(0.25, 18), (0.4, 30)])
def test_insertion_length_is_limited_only_by_tolerance(spark, tolerance, allowed):
    added_words = [f"extra{n}" for n in range(40)]
    rows = [
        (n, MIT_GRANT.replace("limitation", f"limitation {' '.join(added_words[:n])}"))
        for n in range(40)
    ]
    matches = (
        scan_licenses(create_documents_df(spark, rows), tolerance=tolerance)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.added_words, row.missing_words) for row in matches] == [
        ("MIT", added_words[:n], []) for n in range(allowed + 1)
    ]


def test_license_notices_query_matches_brute_force(spark, tmp_path):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(80):
        parts = [
            f"{generate_text(rng.random(), rng.randrange(1, 60))} {rng.choice(TEMPLATES).text}"
            for _ in range(doc_id % 4)
        ]
        rows.append((doc_id, text := " ".join(parts)))
        spans = [
            (match.start(), match.end(), license)
            for license, template_text in TEMPLATES
            for match in re.finditer(
                r"\W+".join(re.findall(r"\w+", template_text)), text
            )
        ]
        for start, end, license in spans:
            if not any(
                a < end and start < b and b - a > end - start for a, b, _ in spans
            ):
                expected.append((doc_id, license, start, end))
    notices_df = license_notices(spark, write_documents_table(tmp_path, rows))
    assert to_multiset(
        notices_df.select("doc_id", "license", "start", "end")
    ) == to_multiset(expected)


def test_tie_resolves_to_first_template_at_end_of_large_text(spark):
    duplicate_templates = [
        Template(name, "For use within this house only.")
        for name in ("First", "Second")
    ]
    docs_df = create_documents_df(
        spark, [(1, f"{generate_large_text()} {duplicate_templates[0].text}")]
    )
    assert to_multiset(
        scan_licenses(docs_df, duplicate_templates, cues=["this house"]).select(
            "license"
        )
    ) == to_multiset([("First",)])
