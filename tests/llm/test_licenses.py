import random
import re

import pyarrow.parquet as pq
import pytest

from tallyworks.llm import licenses, queries
from tallyworks.llm.markup import Automaton, split_words
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
)

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The public ISC license text, with a fictitious copyright holder.
ISC_LICENSE_TEXT = """Copyright (c) 2020 Jo Example. Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL JO EXAMPLE BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def test_automaton_matches_equivalent_regex():
    automaton = Automaton.compile(
        "<<beginOptional>>c<<endOptional>> a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>"
        "<<var;name=any;words=0-2>> d <<beginOptional>>a b<<endOptional>>"
    )
    regex = re.compile("c?a(bc?)?.{0,2}d(ab)?")
    rng = random.Random(0)
    for _ in range(500):
        text, expected, start = "".join(rng.choices("abcd", k=14)), [], 0
        while start < len(text):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if regex.fullmatch(text, start, end)
            ]
            expected += [(start, ends[-1])] if ends else []
            start = ends[-1] if ends else start + 1
        matches = automaton.matches(split_words(" ".join(text).encode()))
        assert [(match.start, match.end) for match in matches] == expected


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<var;name=x;words=3-1>>",
        "<<var;name=x;words=1-2>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


def test_template_allows_changes_only_in_optional_and_variable_text(spark):
    texts = [
        ISC_LICENSE_TEXT,
        ISC_LICENSE_TEXT.replace("and/or", "and")
        .replace("THE AUTHOR", "ACME AND ITS STAFF")
        .replace("\n", "\n * ")
        .lower(),
        ISC_LICENSE_TEXT.replace("with or without fee", "without fee"),
        "Licensed under CC BY-NC-SA 4.0, or else the MIT license; see the MIT License.",
        "The Apache helicopter has no license to submit licenses.",
    ]
    actual = sorted(
        licenses.detect_licenses(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [(row.labels, row.score) for row in actual] == [
        (["isc"], 1.0),
        (["isc"], 1.0),
        ([], 0.0),
        (["cc-by", "cc-by-nc-sa-4.0", "mit"], 0.8),
        ([], 0.0),
    ]
    assert actual[0].matches[0].values["holder"] == "jo example"
    assert actual[0].matches[0].values["copyright"].endswith("2020 jo example")
    assert actual[1].matches[0].values["provider"] == "acme and its staff"


def test_spdx_identifiers_require_preceding_tag(spark):
    spdx_expressions = [
        "GPL-2.0-or-later",
        "(MIT OR Apache-2.0)",
        "LGPL-3.0-only AND BSD-3-Clause",
        "Zlib, says MIT",
    ]
    texts = [
        *(
            f"// SPDX-License-Identifier: {expression}"
            for expression in spdx_expressions
        ),
        "BSD-3-Clause",
    ]
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            licenses.detect_licenses(create_documents_df(spark, enumerate(texts))),
            "doc_id",
            "labels",
            "score",
        )
    ]
    assert actual[:3] == [
        (["gpl-2.0"], 0.9),
        (["apache-2.0", "mit"], 0.9),
        (["bsd-3-clause", "lgpl-3.0"], 0.9),
    ]
    assert actual[3:] == [([], 0.0)] * 2


def test_license_names_in_sample_data_match_brute_force(spark, medium_dir):
    expected = []
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        words = reference_tokenize(row["text"])
        labels_by_offset = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_range = (
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        labels = ",".join(sorted(set(labels_by_offset.values())))
        expected.append(
            (row["doc_id"], len(words), len(labels_by_offset), *offset_range, labels)
        )
    actual = collect_sorted_rows(queries.document_licenses(spark, medium_dir))
    assert [row[:6] for row in actual] == sorted(expected)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in actual
    )
    assert any("apache-2.0" in row[6] for row in actual)


def test_edge_case_rows_and_empty_table(spark):
    expected = [
        (doc_id, len(reference_tokenize(text)), [], [], 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        licenses.detect_licenses(create_edge_case_documents_df(spark))
    ) == sort_rows(expected)
    assert licenses.detect_licenses(create_documents_df(spark, [])).isEmpty()
