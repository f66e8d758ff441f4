import re

import pytest

from emberline.llm.license_rules import RULES, Rule, EvidenceTier
from emberline.llm.licenses import scan_licenses
from tests.llm import plain
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public\n * License, version 2.1 or later": [
        "lgpl-2.1-or-later"
    ],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "the GNU General Public License as published by\n# the Free Software Foundation; either"
    " version 2 of the License, or\n# (at your option) any later version.": [
        "gpl-2.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font"
    " Software": ["ofl-1.1"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "The 3-clause BSD license or the Mozilla Public License 2.0": [
        "bsd-3-clause",
        "mpl-2.0",
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Wir fahren mit dem Zug; a driving license is for the general public.": [],
}


def brute_force_unsuppressed_matches(text: str, rules) -> list[tuple]:
    """Apply every rule without a prefilter, then drop suppressed matches by pairwise comparison."""
    normalised = "".join(
        f" {word}" for word in re.findall(plain.WORD, plain.ascii_lower(text))
    )
    matches = [
        (
            normalised.count(" ", 0, m.start()),
            normalised.count(" ", 0, m.end()),
            rule.tier,
            index,
        )
        for index, rule in enumerate(rules)
        for m in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalised)
    ]

    def is_suppressed(start, end, tier, rule_index) -> bool:
        return any(
            (t > tier and s < end and start < e)
            or (
                t == tier
                and s <= start
                and end <= e
                and (e - s, -n) > (end - start, -rule_index)
            )
            for s, e, t, n in matches
        )

    return sorted(
        (*match[:2], match[3]) for match in matches if not is_suppressed(*match)
    )


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [*LICENSE_STATEMENTS, " ".join(LICENSE_STATEMENTS), None]
    return collect_sorted_by_id(
        scan_licenses(with_clashing_columns(documents(spark, texts)))
    )


def test_reports_most_specific_license_for_each_statement(scanned):
    assert {row.text: row.labels for row in scanned[:-2]} == LICENSE_STATEMENTS


def test_prefilter_preserves_all_detections(scanned):
    for row in scanned:
        actual = sorted(
            (match.start, match.end, match.rule) for match in row.detections
        )
        assert actual == brute_force_unsuppressed_matches(row.text, RULES)


def test_suppressed_mention_is_still_reported(scanned):
    lgpl_row = scanned[3]
    assert [(mention.start, mention.label) for mention in lgpl_row.mentions] == [
        (3, "gpl")
    ]
    assert (lgpl_row.score, scanned[9].score) == (0.8, 1.0)


def test_null_text_has_no_license_and_other_columns_are_preserved(scanned):
    null_row = scanned[-1]
    assert (null_row.text, null_row.n_words, null_row.labels, null_row.score) == (
        None,
        0,
        [],
        0,
    )
    assert null_row.row == null_row.words == null_row["a.b"] == "mine"


def test_suppression_among_densely_overlapping_matches(spark):
    patterns = [
        "ka [^ ]+",
        "[^ ]+ lo",
        "ka(?: [^ ]+){1,9} mi",
        "mi [^ ]+ [^ ]+",
        "ka [^ ]+",
        "lo",
    ]
    rules = [
        Rule(
            EvidenceTier(2 + index % 2),
            f"rule {index}",
            re.findall("[a-z]{2}", pattern),
            pattern,
        )
        for index, pattern in enumerate(patterns)
    ]
    texts = [
        " ".join(word[:2] for word in prose(seed, 400).split()) for seed in range(5)
    ]
    for row in scan_licenses(documents(spark, texts), rules).collect():
        actual = sorted(
            (match.start, match.end, match.rule) for match in row.detections
        )
        assert actual == brute_force_unsuppressed_matches(row.text, rules)


def test_every_rule_pattern_contains_its_keywords():
    assert len(RULES) > 300
    assert [
        rule
        for rule in RULES
        if not all(word in rule.pattern for word in rule.keywords)
    ] == []
