"""Licence detection tests. The notices below are synthetic test data and do not license anything."""

import pyarrow as pa
import pytest

from matinee.llm.licences import fit_licence_model, scan_licences, split_paragraphs
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text

UNLICENSED_TEXTS = [
    f"The {generate_text(n, 9)} is in the {generate_text(-n, 9)}, and of this {n}."
    for n in range(200)
]
WRAPPED_HEADER = """\
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation.
import os"""


@pytest.fixture(scope="module")
def model():
    return fit_licence_model(UNLICENSED_TEXTS)


@pytest.mark.parametrize(
    ("text", "family"),
    [
        (
            "Our parser is made available under the MIT license, see the file COPYING.",
            "MIT",
        ),
        ("Photos are licensed under CC BY-SA 4.0 unless noted.", "CC-BY-SA"),
        ("Photos are licensed under CC BY 4.0 unless noted.", "CC-BY"),
        ("PHOTOS ARE LICENSED UNDER CC-BY-NC-ND-4.0", "CC-BY-NC"),
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL"),
        ("(c) 1999 Example Press. All Rights Reserved", "proprietary"),
        (WRAPPED_HEADER, "LGPL"),
        (
            f"{generate_text(1, 5000)} Released under the Apache License 2.0. {generate_text(2, 5000)}",
            "Apache",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_classifies_and_confirms_unseen_notice_wordings(model, text, family):
    [[notice]] = model.notices(pa.array([text])).to_pylist()
    assert (notice["family"], notice["match"]) == (family, 1)


def test_scan_reports_confirmed_unknown_and_missing_licences(spark, model):
    texts = {
        1: "Intro.\nReleased under the MIT License.\nLicensed under the Apache License.",
        2: "Licensed under the Moonlight Public License.",
        3: "She studied at MIT and has a license to fish.",
        4: None,
        5: "",
    }
    result = scan_licences(create_documents_df(spark, texts), model)
    assert collect_by_id(result, "licence", "families", "notices.paragraph") == {
        1: ("MIT", ["Apache", "MIT"], [1, 2]),
        2: ("unknown", [], [0]),
        **dict.fromkeys([3, 4, 5], ("none", [], [])),
    }


def test_prediction_without_template_is_not_confirmed(spark, model):
    docs = create_documents_df(spark, {1: "Released under the MIT License."})
    result = collect_by_id(
        scan_licences(docs, model._replace(templates={})), "licence", "notices.family"
    )
    assert result == {1: ("unknown", ["MIT"])}


def test_wrapped_lines_form_one_paragraph():
    paragraphs, doc_offsets = split_paragraphs(
        pa.array([WRAPPED_HEADER, None, "\na\r\nb", ""])
    )
    assert paragraphs.to_pylist() == [
        WRAPPED_HEADER[:-9],
        "import os",
        "\n",
        "a\r\n",
        "b",
    ]
    assert doc_offsets.tolist() == [0, 2, 2, 5, 5]
