"""Tests for winnowing and alignment against reference implementations, and for license detection in synthetic text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_column_by_id,
    documents,
    edited,
    generate_text,
)
from threadmart.llm import queries
from threadmart.llm.license_scan import TemplateIndex, align, scan_licenses, winnow
from threadmart.llm.license_templates import STANDARD_TEMPLATES, Template
from threadmart.llm.tables import read_table

MIT_LICENSE_TEXT = next(
    template.text for template in STANDARD_TEMPLATES if template.license == "MIT"
)
SYMBOLS = st.lists(st.integers(1, 4), min_size=4, max_size=14)


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(STANDARD_TEMPLATES, 0.75)


@given(SYMBOLS)
def test_winnow_selects_rightmost_minimum_hash_per_window(hashes):
    expected = {
        min(range(start, start + 3), key=lambda i: (hashes[i], -i))
        for start in range(len(hashes) - 2)
    }
    assert winnow(np.array(hashes), 3).tolist() == sorted(expected)


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS, st.integers(-14, 3), st.integers(0, 28))
def test_alignment_score_matches_banded_smith_waterman(
    template, text, min_diagonal, band_width
):
    scores = {}
    for i, symbol in enumerate(template):
        for j in range(
            max(i + min_diagonal, 0), min(i + min_diagonal + band_width + 1, len(text))
        ):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                2 if text[j] == symbol else -1
            )
            scores[i, j] = max(
                0,
                diagonal_score,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    assert align(
        np.array(template), np.array(text), min_diagonal, min_diagonal + band_width
    )[0] == max(scores.values(), default=0)


def test_each_template_matches_its_own_license(index):
    matches_by_doc = index.scan(
        [f"🐞 Intro. {template.text}\nzo ka" for template in STANDARD_TEMPLATES]
    )
    for template, matches in zip(STANDARD_TEMPLATES, matches_by_doc):
        end = 9 + len(template.text.rstrip("./"))
        assert matches == [
            {"start": 9, "end": end, "license": template.license, "coverage": 1.0}
        ]


def test_coverage_reflects_fraction_of_template_matched(index):
    license_words = MIT_LICENSE_TEXT.split()
    variants = [
        MIT_LICENSE_TEXT.upper().replace(" ", "\n * "),
        *map(
            " ".join,
            (edited(license_words, 8, 1), license_words[:72], license_words[:40]),
        ),
    ]
    complete, reworded, truncated, fragment = index.scan(
        [f"{generate_text(1)} {variant} {generate_text(2)}" for variant in variants]
    )
    assert (
        complete[0]["coverage"] == 1
        and 0.9 < reworded[0]["coverage"] < 1
        and 0.75 < truncated[0]["coverage"] < 0.85
    )
    assert fragment == []


def test_ignores_near_misses_and_notices_split_across_documents(index):
    texts = [
        "Released under the ACME License.",
        "Licensed under the Apache License, Version 9.0",
    ]
    assert (
        index.scan([*texts, "all rights", "reserved", generate_text(3, 2000)])
        == [[]] * 5
    )


def test_templates_must_be_long_enough_to_fingerprint():
    for templates in ([], [Template("short", "two words")]):
        with pytest.raises(ValueError):
            TemplateIndex(templates, 0.75)


def test_handles_edge_case_rows(spark):
    repeated_notice = "All rights reserved. " * 2
    long_text = f"{generate_text(1, 300_000)} Licensed under CC BY-SA 4.0"
    rows = [
        (1, None, "x"),
        (2, "", None),
        (3, long_text, "x"),
        (None, repeated_notice, "x"),
        (None, repeated_notice, "x"),
    ]
    matches_by_doc = collect_column_by_id(
        scan_licenses(create_df(spark, f"{DOCUMENT_SCHEMA}, licenses string", rows)),
        "licenses",
    )
    assert [[match["end"] for match in matches] for matches in matches_by_doc] == [
        [],
        [],
        [len(long_text)],
        [19, 40],
        [19, 40],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_license_notices_in_sample_data(spark, data_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    rows = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, ",".join(name for name in notices if notices[name] in text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_tuples(queries.license_scan(spark, data_dir), "doc_id", "licenses"),
        expected,
    )
