"""Tests for license scanning. Copyright holders and modified notices are synthetic."""

import json
import textwrap

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_text_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.license_texts import TEMPLATES, Template
from tillhouse.llm.licenses import LicenseScanner, find_licenses
from tillhouse.llm.queries import license_notices, table

MIT = TEMPLATES[0].text
STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Distributed under the terms of the GNU GPLv2": "GPL-2.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "available under a Creative Commons Attribution-ShareAlike 3.0 licence": "CC-BY-SA-3.0",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_license_notices_match_statements_in_sample(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    actual = license_notices(spark, sample_dir).collect()
    assert len(actual) == len(texts) and sum(row.n_notices for row in actual) > 20
    for row in actual:
        expected = {
            name for line, name in STATEMENTS.items() if line in texts[row.doc_id]
        }
        assert row.licenses == ",".join(sorted(expected))
        assert all(notice["saved_bytes"] > 0 for notice in json.loads(row.notices))


def test_each_template_matches_itself_in_wrapped_comment(scanner):
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.fill(template.text.upper(), 60, subsequent_indent=" * ")
        prefix = generate_text(seed, 300) + " 😀\n"
        (notice,) = scanner.scan(f"{prefix}{comment}\n{generate_text(seed + 500, 300)}")
        assert (notice.license, notice.similarity) == (template.license, 1)
        assert notice.start == len(prefix)
        assert (prefix + comment)[notice.end :].strip("./* \n") in ("", "VERSION")


@pytest.mark.parametrize("line", STATEMENTS)
def test_detects_common_license_statements(scanner, line):
    assert [notice.license for notice in scanner.scan(line)] == [STATEMENTS[line]]


def test_reports_missing_and_added_words(scanner):
    modified = MIT.replace(", and/or sell", "").replace(
        "any person", "any friendly person"
    )
    (notice,) = scanner.scan(
        f"Copyright 2020 Jo Example\n\n{modified} This is to be the software."
    )
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["and or sell"],
        ["friendly"],
    )
    assert 0.9 < notice.similarity < 1


@pytest.mark.parametrize(
    "text",
    [
        "She studied at MIT and lost her driving license.",
        "Licensed under the Apache License, Version 1.1.",
        "All tables reserved, rights or not.",
        MIT.replace("free of charge", "for a fee"),
    ],
    ids=lambda text: text[:30],
)
def test_similar_text_yields_no_false_positives(scanner, text):
    assert scanner.scan(text) == []


def test_detects_all_consecutive_notices_in_order(scanner):
    templates = [*TEMPLATES, *reversed(TEMPLATES)]
    notices = scanner.scan("\n\n".join(template.text for template in templates))
    assert [notice.license for notice in notices] == [
        template.license for template in templates
    ]


def test_handles_edge_case_rows(spark):
    trailing_notice_row = (20, EDGE_CASE_TEXTS[-1] + " Released under the MIT License.")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        trailing_notice_row,
        trailing_notice_row,
        (None, MIT),
    ]
    result_df = find_licenses(
        with_conflicting_columns(create_text_df(spark, rows), "notices")
    )
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(
        result_df.filter("size(notices) > 0"), "doc_id", "notices.license"
    ) == [(None, ["MIT"]), (20, ["MIT"]), (20, ["MIT"])]
    assert find_licenses(documents(spark, [])).isEmpty()


def test_custom_template_tie_breaking_and_validation(spark):
    docs = documents(spark, ["Shared under the Tea License."])
    duplicate_templates = [
        Template(name, "under the Tea License") for name in ("First", "Second")
    ]
    assert collect_sorted_rows(
        find_licenses(docs, duplicate_templates), "notices.license"
    ) == [(["First"],)]
    with pytest.raises(ValueError, match="candidate"):
        find_licenses(docs, [Template("Tea", "buy me a tea")])
