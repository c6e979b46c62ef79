"""License scans. The notices are made up for the tests."""

import re

from salesmart.llm import jobs
from salesmart.llm.license_rules import RULES, Priority, Rule
from salesmart.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, read_table_rows
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License": ["lgpl"],
    "the GNU Affero General Public License, version 3": ["agpl-3.0"],
    "LGPL v2.1 or GPLv3, at your choice": ["gpl-3.0", "lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation, either version 2": [
        "gpl-2.0"
    ],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd-4.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the new BSD license": ["bsd-3-clause"],
    "Copyright (c) 2020 Nobody. All rights\nreserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Unauthorized copying of this file is strictly prohibited": ["proprietary"],
    "Er kommt mit, to submit license plates to the general public": [],
}


def test_rules_are_unique_and_each_requires_its_keyword():
    assert len(set(RULES)) == len(RULES) > 300
    for rule in RULES:
        prefix, suffix = rule.signature.split(f"@{rule.keyword}")
        assert prefix.count("(") == prefix.count(")") and re.search(
            "^$| $", prefix
        ), rule
        assert re.match(r"$| |\( ", suffix), rule


def test_selects_highest_priority_and_longest_match(frame):
    rows = sorted(scan_licenses(frame(TEXT_SCHEMA, *enumerate(NOTICES))).collect())
    assert {
        row.text: [match.label for match in row.licenses] for row in rows
    } == NOTICES


def test_breaks_ties_by_rule_order(frame):
    rules = [Rule("z", "@a b", Priority.NAME), Rule("y", "a @b", Priority.NAME)]
    row = scan_licenses(frame(TEXT_SCHEMA, (1, "x a-b, A B")), rules).first()
    assert len(row.matches) == 4 and row.licenses == [("z", 1, 2, 0.7)]


def test_handles_duplicate_rows_column_collisions_and_empty_input(frame):
    docs = frame("text string, n_words string", *[(None, "old")] * 2)
    assert collect_sorted_rows(scan_licenses(docs)) == [(None, 0, [], [])] * 2
    assert scan_licenses(frame(TEXT_SCHEMA)).collect() == []


def test_job_matches_brute_force_without_shuffle_or_python_udfs(
    spark, frame, tmp_path, capsys
):
    texts = [row["text"] for row in read_table_rows("documents")] + [
        *NOTICES,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["mit_LICENSE " * 30_000]
    texts += ["MİT license, émit license mit\u00a0license mit license\u2028"]
    frame(TEXT_SCHEMA, *enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = jobs.license_scan(spark, str(tmp_path))
    result.explain()
    assert not re.search("Python|Pandas|Arrow|RDD|Exchange", capsys.readouterr().out)

    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        words = re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        labels_by_position = {
            pos: label
            for pos in range(len(words))
            for label, phrase in phrases.items()
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        labels = sorted(set(labels_by_position.values()))
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
