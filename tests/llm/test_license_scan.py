"""Test license matching on embedded notices, and banded alignment against full Smith-Waterman."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitboard.llm.corpus import read_documents
from pitboard.llm.license_scan import LicenseScanner, align
from pitboard.llm.license_templates import (
    Template,
    read_templates,
    build_standard_templates,
)
from pitboard.llm.queries import license_matches
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_prose,
)

# Synthetic license text.
LICENSE_TEXT = generate_prose(7, 300, "klmnopqrs")


def scan(scanner, *texts):
    matches_per_text = scanner.matches(pa.array(texts)).to_pylist()
    return [
        [(m["license"], text[m["start"] : m["end"]], m["coverage"]) for m in matches]
        for text, matches in zip(texts, matches_per_text, strict=True)
    ]


def test_each_standard_template_matches_only_its_own_license():
    templates = build_standard_templates()
    texts = [
        f"🙂 {generate_prose(n, n)} {t.text.upper()}\n{generate_prose(n, 9)}"
        for n, t in enumerate(templates)
    ]
    assert scan(LicenseScanner(), *texts) == [
        [(template.license, template.text.upper().rstrip("."), 1.0)]
        for template in templates
    ]


def test_notice_match_requires_license_name():
    texts = [
        "Released under the XYZ License.",
        "All rights",
        "reserved. Licensed under CC BY 3.0",
    ]
    assert scan(LicenseScanner(), *texts) == [[], [], []]


def test_adjacent_notices_are_reported_separately():
    text = "All rights reserved. " * 50 + "Licensed under the ISC license"
    [matches] = scan(LicenseScanner(), text)
    assert [name for name, _, _ in matches] == ["All-Rights-Reserved"] * 50 + ["ISC"]


def test_coverage_of_edited_and_truncated_licenses(tmp_path):
    (tmp_path / "Own-1.0.txt").write_text(LICENSE_TEXT)
    words = LICENSE_TEXT.split()
    edited_middle = replace_random_words(" ".join(words[10:200]), 1, 15)
    edited_text = " ".join(
        [*words[:10], edited_middle, "an inserted remark", *words[206:]]
    )
    truncated_text = " ".join(words[:150])
    scanner = LicenseScanner(read_templates(tmp_path), min_coverage=0.4)
    assert scan(
        scanner,
        f"{generate_prose(1, 40)} {edited_text} {generate_prose(2, 40)}",
        truncated_text,
    ) == [
        [("Own-1.0", edited_text.rstrip("."), pytest.approx(279 / 300))],
        [("Own-1.0", truncated_text, 0.5)],
    ]
    assert scan(LicenseScanner(read_templates(tmp_path)), truncated_text) == [[]]


def test_allows_empty_template_list_and_rejects_short_templates():
    assert scan(LicenseScanner([]), "All rights reserved.") == [[]]
    with pytest.raises(ValueError, match="at least"):
        LicenseScanner([Template("Own", LICENSE_TEXT), Template("Tiny", "MIT")])


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=20))
def test_wide_band_matches_full_alignment(template, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            diagonal = scores[row][column] + (2 if word == template_word else -1)
            gap = max(scores[row][column + 1], scores[row + 1][column]) - 1
            scores[row + 1][column + 1] = max(0, diagonal, gap)
    assert align(template, words, -12, 20).score == max(map(max, scores))


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_prose(3, 60_000)} All rights reserved"
    docs_df = corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    matches_col = LicenseScanner().scan("text")
    trailing_matches = [
        ("All-Rights-Reserved", len(long_text) - 19, len(long_text), 1.0)
    ]
    actual = [row[0] for row in docs_df.select(matches_col).collect()]
    assert actual == [[]] * len(EDGE_CASE_TEXTS) + [trailing_matches] * 2
    assert docs_df.limit(0).select(matches_col).collect() == []


def test_detects_licenses_in_sample_documents(spark, sample_dir):
    matches_df = license_matches(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    flags_df = matches_df.selectExpr(
        "licenses != ''", "text rlike '(?i)license|rights reserved'"
    )
    assert set(flags_df.collect()) == {(True, True), (False, False)}
