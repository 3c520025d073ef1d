import re
from re import _parser

import pyarrow.parquet as pq
import pytest

from hypsomap.llm.license_rules import RULES, LicenseRule
from hypsomap.llm.licenses import scan_licenses
from hypsomap.llm.queries import LICENSE_PHRASES_SQL, license_report

NOTICES = {
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
    "the GNU General Public Licence as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Copyright (c) 2021. Tous droits réservés.": ["copyright", "reserved"],
    "This picture is not in the public domain.": [],
    "It is not licensed under the GPL, but under the 3-clause BSD license.": [
        "bsd-3-clause"
    ],
    "Er kommt mit dem Zug; the general public has no license.": [],
}


def test_most_specific_match_takes_precedence(documents):
    result = scan_licenses(documents(*NOTICES)).orderBy("doc_id").collect()
    assert [row.labels for row in result] == list(NOTICES.values())
    assert [row.score > 0 for row in result] == list(map(bool, NOTICES.values()))


def test_suppression_matches_pairwise_comparison(documents):
    rule_specs = [
        ("a", 1),
        ("a b", 1),
        ("b c", 2),
        ("a b c a", 2),
        ("c", 3),
        ("a (?:b|a)", 1),
        ("b(?: b)+", 2),
    ]
    rules = [
        LicenseRule(pattern, tuple("abc"), pattern, priority, 1.0)
        for pattern, priority in rule_specs
    ]
    texts = [
        " ".join("abc"[(doc_id * 7919) // 3**position % 3] for position in range(12))
        for doc_id in range(40)
    ]
    for row in scan_licenses(documents(*texts), rules).collect():
        spans = sorted(
            (match.start() // 2, match.end() // 2 - 1, rule_index)
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(
                f" (?:{rule.pattern})(?= )", f" {texts[row.doc_id]} "
            )
        )

        def suppresses(other, span):
            priority_diff = rules[other[2]].priority - rules[span[2]].priority
            contains = (
                other[0] <= span[0]
                and span[1] <= other[1]
                and (other[:2] != span[:2] or other[2] < span[2])
            )
            return (
                priority_diff > 0 and other[0] <= span[1] and span[0] <= other[1]
            ) or (priority_diff == 0 and contains)

        expected = [
            (*span, any(suppresses(other, span) for other in spans)) for span in spans
        ]
        assert [
            (*detection[:3], detection.suppressed) for detection in row.detections
        ] == expected


def _expand_pattern(parsed) -> set[str]:
    """Generate example strings that match a parsed regex.

    Character ranges and categories become a placeholder. Repetitions are expanded to their minimum count and to one.
    """
    texts = {""}
    for opcode, value in parsed:
        if opcode is _parser.LITERAL:
            options = {chr(value)}
        elif opcode is _parser.BRANCH:
            options = set().union(*map(_expand_pattern, value[1]))
        elif opcode is _parser.MAX_REPEAT:
            options = {
                text * count
                for text in _expand_pattern(value[2])
                for count in (value[0], 1)
            }
        else:
            options = {
                chr(member) if kind is _parser.LITERAL else "x"
                for kind, member in value
            }
        texts = {text + option for text in texts for option in options}
    return texts


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    examples = (
        (rule, text)
        for rule in RULES
        for text in _expand_pattern(_parser.parse(rule.pattern))
    )
    assert [
        text for rule, text in examples if not set(rule.keywords) & set(text.split())
    ] == []


@pytest.mark.parametrize("table", ["sample", "odd"])
def test_base_phrase_counts_match_reference_sql(
    spark, documents, run_sql, sample_tables, tmp_path, table
):
    edge_cases = [
        None,
        "",
        "!?",
        "CC\nBY cc-by_cc by",
        "ÀLL rights reserved",
        "écc by cc byé",
        "All rights reserved. " * 9000,
    ]
    pq.write_table(documents(*edge_cases).toArrow(), tmp_path / "documents.parquet")
    table_dir = sample_tables if table == "sample" else str(tmp_path)
    report = sorted(license_report(spark, table_dir).collect())
    assert [row[:6] for row in report] == run_sql(
        LICENSE_PHRASES_SQL, table_dir, "documents"
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(documents):
    docs = documents(
        (1, "gpl cc by"),
        (1, "gpl cc by"),
        (None, "mit license"),
        words="x",
        rule="x",
        document="x",
    )
    result = {
        row.doc_id: (row.labels, len(row.detections))
        for row in scan_licenses(docs).collect()
    }
    assert result == {1: (["cc-by", "gpl"], 2), None: (["mit"], 1)}
    assert scan_licenses(documents()).count() == 0
