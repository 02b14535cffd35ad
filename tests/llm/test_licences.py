"""Test the licence classifier on notices held out from its templates. All texts are synthetic."""

import re

import pytest

from larderlab.llm import queries
from larderlab.llm.licences import (
    UNKNOWN,
    classify_paragraphs,
    scan_licences,
    train_licence_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_same_rows, get_physical_plan

HELD_OUT_LICENCES = [
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); see the notice.',
    ),
    ("MIT", "The helper scripts are distributed under the MIT licence, like the rest."),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    (
        "BSD",
        "Use of this source code is governed by a BSD-style\nlicense in the top folder.",
    ),
    (
        "GPL",
        "You may copy it under the terms of the GNU General Public License, version 2.",
    ),
    (
        "LGPL",
        "The plug-ins are available under the GNU Lesser General Public License 2.1.",
    ),
    ("AGPL", "Our server is released under the GNU Affero General Public License."),
    ("CC-BY", "Photo by a visitor, licensed under CC BY 2.0."),
    ("CC-BY-SA", "Text is available under CC BY-SA 3.0; other terms may apply."),
    ("CC-BY-NC", "These notes are released under CC BY-NC-SA 4.0."),
    ("public-domain", "The maps were dedicated to the public domain in 2019."),
    ("proprietary", "© 1999 Example Ltd. ALL RIGHTS RESERVED."),
    (UNKNOWN, "She renewed her driving licence, and was released from the queue."),
    (UNKNOWN, "The general public may use the software at the library."),
    (UNKNOWN, "Licensed under the Teapot License."),
    (UNKNOWN, "Wir fahren mit dem Zug, mit Freunden."),
]


@pytest.fixture(scope="module")
def model(odd_documents):
    return train_licence_model(odd_documents)


def test_classifies_held_out_notices_and_labels_other_text_unknown(spark, model):
    rows = [
        (i, f"{random_text(i, 30)}.\n{row[1]}\n\n{random_text(-i, 30)}")
        for i, row in enumerate(HELD_OUT_LICENCES)
    ]
    actual = sorted(scan_licences(make_documents_df(spark, rows), model).collect())
    assert [row.licence for row in actual] == [
        family for family, _ in HELD_OUT_LICENCES
    ]
    assert all(
        row.probability > 0.5 and row.paragraph == 1
        for row in actual
        if row.n_confirmed
    )


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    texts = ["Apache License, Apache Software", "Licensed under the Apache License."]
    paragraphs = classify_paragraphs(make_documents_df(spark, enumerate(texts)), model)
    actual = [(row.family, row.confirmed) for row in sorted(paragraphs.collect())]
    assert actual == [("Apache", False), ("Apache", True)]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(paragraphs))


def test_handles_edge_case_rows_and_empty_input(spark, model, no_documents):
    dual_licence_text = f"Released under the MIT License.\n{random_text(1, 30_000)}.\nAll rights reserved."
    rows = [
        *EDGE_CASE_ROWS,
        (None, dual_licence_text),
        (6, dual_licence_text),
        (6, dual_licence_text),
    ]
    actual = scan_licences(make_documents_df(spark, rows, clashing=True), model)
    expected = [
        (doc_id, "MIT,proprietary" * (text == dual_licence_text))
        for doc_id, text in rows
    ]
    assert_same_rows(actual.select("doc_id", "families").collect(), expected)
    assert scan_licences(no_documents, model).isEmpty()


def test_trains_custom_families_with_empty_corpus(spark, no_documents):
    custom_model = train_licence_model(
        no_documents, [("teapot", "Shared under the Teapot Covenant")]
    )
    texts = ["Kindly shared under the teapot covenant.", "A teapot."]
    actual = sorted(
        scan_licences(
            make_documents_df(spark, enumerate(texts)), custom_model
        ).collect()
    )
    assert [row.licence for row in actual] == ["teapot", UNKNOWN]


def test_detected_licences_match_sample_corpus_notices(spark, medium_dir):
    keywords = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, ",".join(name for name in keywords if keywords[name] in text))
        for i, text in rows
    ]
    actual = queries.document_licences(spark, medium_dir).select("doc_id", "families")
    assert_same_rows(actual.collect(), expected)
