"""Tests for license detection, which requires a match on the full canonical text."""

import textwrap

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_df, make_document_rows, prose
from viewtally.llm.known_licenses import ALL_RIGHTS_RESERVED, known_licenses
from viewtally.llm.license_scan import scan_licenses
from viewtally.llm.queries import document_licenses

FULL_TEXTS = dict(reversed(known_licenses()))
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def collect_license_matches(spark, texts, license_texts=None):
    return (
        scan_licenses(create_df(spark, make_document_rows(texts)), license_texts)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_license_notices_in_corpus(spark, corpus_dir, corpus_rows):
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    {
                        NOTICES[line]
                        for line in (text or "").split("\n")
                        if line in NOTICES
                    }
                )
            ),
        )
        for doc_id, text, _ in corpus_rows
    ]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(
        collect_rows(document_licenses(spark, corpus_dir).select("doc_id", "licenses")),
        expected,
    )


def test_matching_ignores_formatting_but_requires_full_text(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    # The copyright holders and the modifications to the license texts are fictitious.
    commented_mit = textwrap.indent(
        "Copyright © 2020 Nobody\n\n" + textwrap.fill(mit, 33), " * "
    )
    cases = [
        (mit, "MIT", True),
        (f"/*\n{commented_mit}\n */".upper().replace("\n", "\r\n"), "MIT", True),
        (
            mit.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace('"', "“"),
            "MIT",
            True,
        ),
        (
            "(c) 1999 Nobody\n"
            + bsd.replace("HOLDER ", "OWNER ").replace("2. ", "(b) "),
            "BSD-3-Clause",
            True,
        ),
        (
            f"{prose(1)}\nAll rights reserved.\n\n{bsd}\n{prose(2)}",
            "BSD-3-Clause",
            False,
        ),
        ("# SPDX-License-Identifier: MPL-2.0\nimport this", "MPL-2.0", False),
        ("Content is available under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0", True),
        (mit.replace("free of charge", "for a fee"), None, False),
        (mit[:-20], None, False),
        ("Released under the MIT License is what it is not.", None, False),
        ("Copyright 2020 Nobody", None, False),
    ]
    rows = collect_license_matches(spark, [text for text, _, _ in cases])
    assert [(row.license, row.is_license_text) for row in rows] == [
        case[1:] for case in cases
    ]
    assert len({row.digest for row in rows[:3]}) == 1
    assert [(match.line, match.license) for match in rows[4].matches] == [
        (5, ALL_RIGHTS_RESERVED),
        (7, "BSD-3-Clause"),
    ]


def test_supports_custom_licenses(spark):
    custom_licenses = [
        ("House", "Do as you please,\nbut at your own risk."),
        ("Tiny", "Mine!"),
        ("Void", "..."),
        ("Null", None),
    ]
    texts = [
        "DO AS YOU PLEASE, BUT AT YOUR OWN RISK",
        "Mine!\n" * 5000,
        "",
        None,
        "All rights reserved.",
    ]
    actual = [
        (row.license, len(row.matches))
        for row in collect_license_matches(spark, texts, custom_licenses)
    ]
    assert actual == [("House", 1), ("Tiny", 5000), (None, 0), (None, 0), (None, 0)]
    assert [row.license for row in collect_license_matches(spark, texts, [])] == [
        None
    ] * 5
