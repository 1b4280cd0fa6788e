"""Tests for detecting licence notices in wordings not seen in training. The surrounding text is synthetic."""

import pytest

from tests.llm.samples import edge_case_rows, prose, table, with_conflicting_columns
from tests.samples import rows
from tremorlake.llm.licence_model import LicenceModel
from tremorlake.llm.licence_templates import (
    build_licence_templates,
    build_hard_negatives,
)
from tremorlake.llm.licences import fit_licence_model, scan_licences

UNSEEN_NOTICES = [
    ("MIT", "Our code is released under the MIT license, see the file beside it."),
    (
        "Apache",
        "// This module is LICENSED under the Apache License,\n// Version 2.0; details follow.",
    ),
    (
        "GPL",
        "The plug-in is distributed under the terms of the GNU General Public License, version 2 or later.",
    ),
    (
        "LGPL",
        "The library is released under the GNU Lesser General Public License, version 3.",
    ),
    ("AGPL", "The server is licensed under the GNU Affero General Public License v3."),
    ("BSD", "# SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY", "Photos licensed under CC BY 4.0, unless noted."),
    ("CC-BY-SA", "Content is available under CC BY-SA 3.0."),
    ("CC-BY-NC", "These slides are licensed under CC BY-NC-SA 4.0."),
    ("proprietary", "© 2021 Example Ltd — all rights reserved"),
]
NON_NOTICE_TEXTS = [
    "She lost her license and all her rights to the reserved seat.",
    "This code is not licensed under the MIT License.",
    "Have you ever read the GNU General Public License?",
    "Released under the Frobnicate License.",
    "Der Zug fährt mit der Lizenz des Landes.",
]


@pytest.fixture(scope="module")
def model() -> LicenceModel:
    background = [
        *(prose(seed, 30) for seed in range(300)),
        *["All rights reserved."] * 50,
    ]
    return LicenceModel(build_licence_templates(), build_hard_negatives(), background)


def confirmed(model: LicenceModel, texts: list[str]) -> list[list[str]]:
    notices_per_text = model.scan([text.encode() for text in texts])
    return [
        [notice.family for notice in notices if notice.confirmed]
        for notices in notices_per_text
    ]


def test_detects_templates_embedded_in_unseen_text(model):
    families, notices = zip(*build_licence_templates())
    texts = [
        f"{prose(seed)}\n{notice}\n\n{prose(-seed)}"
        for seed, notice in enumerate(notices, 1000)
    ]
    is_correct = [
        predicted == [family]
        for predicted, family in zip(confirmed(model, texts), families)
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


@pytest.mark.parametrize(("family", "notice"), UNSEEN_NOTICES)
def test_detects_unseen_notice_wording(model, family, notice):
    assert confirmed(model, [f"{prose(1)}\n{notice}"]) == [[family]]


def test_ignores_mentions_unknown_licences_and_plain_text(model):
    assert confirmed(model, NON_NOTICE_TEXTS) == [[]] * len(NON_NOTICE_TEXTS)
    assert not any(
        model.scan(
            [prose(seed, 2000, line_words=seed).encode() for seed in range(1, 2000, 40)]
        )
    )


def test_scan_returns_notice_offsets_and_handles_edge_cases(spark):
    custom_notice = "Usable under the Lighthouse Keepers Covenant."
    two_notice_text = f"{prose(1, 40_000)}\nReleased under the MIT License.\n{prose(2)}\n{custom_notice}"
    records = [(1, two_notice_text), (None, "All rights reserved."), *edge_case_rows()]
    docs = with_conflicting_columns(table(spark, records), "licence", "notices", "line")
    scanned_df = scan_licences(
        docs, fit_licence_model(docs, [("covenant", custom_notice)])
    )
    assert scanned_df.count() == len(records)
    two_notice_row, null_id_row = rows(
        scanned_df.where("licence != 'unknown'"), "doc_id", "families", "notices"
    )
    assert (two_notice_row[1], null_id_row[:2]) == (
        ["MIT", "covenant"],
        (None, ["proprietary"]),
    )
    spans = [
        two_notice_text.encode()[notice.start : notice.end].decode()
        for notice in two_notice_row[2]
    ]
    assert spans == ["Released under the MIT License", custom_notice.rstrip(".")]


def test_empty_corpus_returns_no_rows(spark):
    docs = table(spark, [])
    assert scan_licences(docs, fit_licence_model(docs)).isEmpty()
