"""Tests for license detection. The notices and their modifications are synthetic."""

import random
import textwrap
from importlib.resources import files

from spendscope.llm import licenses, queries
from spendscope.llm.license_templates import TEMPLATES, LicenseTemplate
from spendscope.llm.licenses import find_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FULL_TEXTS = {template.license: template.text for template in reversed(TEMPLATES)}
SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}


def collect_license_findings(spark, texts):
    rows = find_licenses(with_conflicting_columns(documents(spark, texts))).collect()
    return [row.findings for row in sorted(rows)]


def names_in(spark, texts):
    return [
        [finding.license for finding in findings]
        for findings in collect_license_findings(spark, texts)
    ]


def test_report_matches_substring_search(spark, sample_dir, sample_docs):
    expected = [
        (
            doc["doc_id"],
            ",".join(
                name for name, notice in SAMPLE_NOTICES.items() if notice in doc["text"]
            ),
        )
        for doc in sample_docs
    ]
    assert (
        collect_sorted_rows(
            queries.license_scan(spark, sample_dir), "doc_id", "licenses"
        )
        == expected
    )


def test_identifies_each_template_inside_block_comment(spark):
    wrapped = [
        "\n * ".join(textwrap.wrap(template.text.upper(), 40)) for template in TEMPLATES
    ]
    detected = names_in(
        spark,
        [
            f"{generate_text(1, 30)}\n/* {text} */ {generate_text(2, 30)}"
            for text in wrapped
        ],
    )
    assert detected == [[template.license] for template in TEMPLATES]


def test_modified_wording_is_reported_or_rejected(spark):
    modified_text = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Corp"
    )
    ((finding,),) = collect_license_findings(spark, [modified_text])
    assert finding.license == "BSD-3-Clause"
    assert finding.differences == ["-copyright holder", "+example corp"]
    assert 0.9 < finding.similarity < 1 and finding.saved_bytes > 100

    rejected_texts = [
        FULL_TEXTS["MIT"].replace("hereby granted", "hereby not granted"),
        FULL_TEXTS["MIT"][:150],
        "This is not licensed under the MIT License.",
        "Licensed under the GNU General Public License, version 7.",
        "A driving license is needed under the terms of the lease.",
    ]
    assert names_in(spark, rejected_texts) == [[]] * len(rejected_texts)


def test_finds_adjacent_notices_at_correct_offsets(spark):
    notices = list(SAMPLE_NOTICES.values()) * 30
    text = f"😀 İ {generate_text(1, 100_000)} " + ".\n".join(notices)
    (findings,) = collect_license_findings(spark, [text])
    assert [text[finding.start : finding.end] for finding in findings] == notices


def test_finds_short_notice_next_to_longer_unrecognized_notice(spark):
    unknown_notices = [
        "Photos licensed under Creative Commons Attribution-ShareAlike 3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ]
    layouts = ["All rights reserved. {}", "{} All rights reserved."]
    texts = [layout.format(notice) for notice in unknown_notices for layout in layouts]
    assert names_in(spark, texts) == [["LicenseRef-All-Rights-Reserved"]] * len(texts)


def bundled(license):
    return (files("spendscope.llm") / "license_texts" / f"{license}.txt").read_text(
        "utf-8"
    )


def test_matches_full_license_through_end_of_terms(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1"]
    texts = list(map(bundled, names))
    for license, text, (finding, *_) in zip(
        names, texts, collect_license_findings(spark, texts)
    ):
        assert text[: finding.end].endswith("END OF TERMS AND CONDITIONS")
        assert (finding.license, finding.extent) == (license, "whole")
        assert (finding.similarity, finding.differences) == (1, [])


def test_reports_differences_in_license_body(spark):
    # The modified terms are synthetic test data.
    mit = next(template for template in TEMPLATES if template.license == "MIT")
    texts = [
        bundled("Apache-2.0").replace("You may reproduce", "You may not reproduce"),
        f"{mit.text} The Software shall be used for Good, not Evil. {mit.rest} {generate_text(1, 50)}",
    ]
    apache_finding, json_finding = (
        findings[0] for findings in collect_license_findings(spark, texts)
    )
    assert apache_finding.differences == ["+not"]
    assert json_finding.differences == ["+software shall be used for good not evil"]
    assert apache_finding.similarity < 1 and json_finding.similarity < 1
    assert texts[1][: json_finding.end].endswith("DEALINGS IN THE SOFTWARE")


def test_truncated_license_has_beginning_extent(spark):
    title, *_ = bundled("Apache-2.0").partition("1. Definitions")
    texts = [
        f"{title} {generate_text(1, 2000)}",
        f"{FULL_TEXTS['MIT']} All rights reserved.",
    ]
    extents = [
        [finding.extent for finding in findings]
        for findings in collect_license_findings(spark, texts)
    ]
    assert extents == [["beginning"], ["beginning", "notice"]]


def test_edited_license_detection_agrees_with_brute_force(spark):
    rng, texts = random.Random(0), []
    for template in [
        template for template in TEMPLATES if len(template.text) > 140
    ] * 10:
        words = template.text.split()
        for pos in rng.sample(range(len(words)), rng.randint(1, len(words) // 7)):
            words[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1) or [
                ""
            ]
        texts.append(" ".join(words))
    scanner = licenses._LicenseScanner(TEMPLATES, 0.85)
    n_confirmed = 0
    for text, names in zip(texts, names_in(spark, texts)):
        matches = (
            scanner._confirm(licenses._tokenize(text), n, 0)
            for n in range(len(TEMPLATES))
        )
        confirmed = {match.license for match in matches if match}
        assert set(names) <= confirmed and bool(names) == bool(confirmed)
        n_confirmed += bool(confirmed)
    assert n_confirmed > len(texts) / 2


def test_ranks_templates_by_saved_bytes_then_by_order():
    def detect_licenses(*template_texts):
        scanner = licenses._LicenseScanner(
            [LicenseTemplate(*args) for args in zip("AB", template_texts)], 0.85
        )
        return [
            name
            for name, *_ in scanner.scan("do as we do redistribution unconditionally")
        ]

    assert detect_licenses("do as we do", "do redistribution unconditionally") == ["B"]
    assert detect_licenses("do as we do", "Do as we do!") == ["A"]


def test_compression_dictionaries_prevent_matching_subset_license(monkeypatch):
    def detect_license():
        return licenses._LicenseScanner(TEMPLATES, 0.85).scan(
            FULL_TEXTS["BSD-3-Clause"]
        )[0][0]

    assert detect_license() == "BSD-3-Clause"
    no_dict_compressor = licenses._compressor(None)
    monkeypatch.setattr(licenses, "_compressor", lambda _: no_dict_compressor)
    assert detect_license() == "BSD-2-Clause"


def test_parses_full_spdx_tags_and_ignores_negated_notices(spark):
    tag = "// SPDX-License-Identifier: "
    cases = {
        f"{tag}MIT OR GPL-3.0-only\nor else": ["MIT", "GPL-3.0"],
        f"{tag}(Zlib AND gpl-2.0+) WITH Linux-syscall-note */": ["Zlib", "GPL-2.0"],
        f"{tag}MIT-0": ["MIT-0"],
        f"{tag}BSD-3-Clause-No-Nuclear-License.": ["BSD-3-Clause-No-Nuclear-License"],
        "It must not be distributed under the MIT License.": [],
        "It is no longer licensed under the MIT License.": [],
        "It isn't\n * licensed under the MIT License.": [],
        "It is not free of bugs, but licensed under the MIT License.": ["MIT"],
        "Do not remove this line\nLicensed under the MIT License.": ["MIT"],
    }
    cases |= {f"{tag}{license.upper()}": [license] for license in FULL_TEXTS}
    assert names_in(spark, list(cases)) == list(cases.values())


def test_licenses_without_end_marker_match_in_full(spark):
    findings_per_doc = collect_license_findings(
        spark, [bundled("CC0-1.0"), bundled("MPL-2.0")]
    )
    first_findings = [
        (first.license, first.extent, first.similarity)
        for first, *_ in findings_per_doc
    ]
    assert first_findings == [("CC0-1.0", "whole", 1), ("MPL-2.0", "whole", 1)]


def test_handles_edge_case_rows(spark):
    assert names_in(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    rows = find_licenses(
        documents(spark, ["All rights reserved."] * 3, [None, 1, 1])
    ).collect()
    assert [len(row.findings) for row in rows] == [1, 1, 1]
    assert names_in(spark, []) == []
