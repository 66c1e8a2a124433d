"""Test license detection on notices not seen in training. All notices are synthetic."""

from itertools import product

import pytest

from neuraltable.llm.license_notices import FAMILIES
from neuraltable.llm.licenses import (
    MIN_PROBABILITY,
    classify_paragraphs,
    find_notices,
    fit_license_model,
    scan_licenses,
)
from tests.building import collect_sorted_rows
from tests.comparing import physical_plan
from tests.llm.corpus import documents, random_words, with_clashing_columns
from tests.llm.plain_licenses import ReferenceLicenseScanner

LICENSE_NOTICES = {
    "Released under the MIT License.": "mit",
    "MIT License": "mit",
    "The MIT License (MIT)": "mit",
    "this project is LICENSED under the mit license, see the file": "mit",
    "# Licensed under the Apache License,\n# Version 2.0": "apache",
    "Copyright 2020 Example. All rights reserved. Licensed under the Apache License.": "apache",
    "Available under a BSD 3-Clause License.": "bsd",
    f"Copyright (c) Example.\nAll rights reserved.\n\n{FAMILIES['bsd'].grants[0]}:": "bsd",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "License: GPLv3": "gpl",
    "Licence: GPL-2.0-or-later": "gpl",
    "Distributed under the GNU Lesser General Public License.": "lgpl",
    "  GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991": "lgpl",
    "It is provided under the GNU Affero General Public License v3.": "agpl",
    "// SPDX-License-Identifier: MPL-2.0": "mpl",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache mit",
    "Dual-licensed under the ISC License and the GNU GPL.": "gpl isc",
    "Photo licensed under CC BY 4.0": "cc-by",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "Figures are licensed under CC BY-NC 4.0.": "cc-by-nc",
    "(c) 1999 Example Press, all rights reserved": "proprietary",
    "Licensed under the Teapot License.": "",
    "Licensed under the GNU Free Documentation License.": "",
    "SPDX-License-Identifier: EPL-2.0": "",
    "Licensed under the Eclipse Public License, Version 2.0.": "",
    "They studied at MIT and flew an Apache.": "",
    "The general public needs a license to fish.": "",
    "It complements the GNU General Public License, which is a copyleft license.": "",
    f"A site may move its pages under CC-BY-SA {'if this and that holds, ' * 6}or not.": "",
}

UNSEEN_NOTICE_TEMPLATES = (
    "Our dataset is offered under the {}, so please cite us.",
    "* @license {}",
    "Everything in this repository falls under {} terms.",
    "Contributions are accepted subject to the {}!",
    "Acme Widgets is open-source software licenced under the {}.",
)


@pytest.fixture(scope="module")
def model(spark):
    texts = [random_words(seed, 30) for seed in range(100)] + [
        "Licensed under the MIT License."
    ] * 50
    return fit_license_model(documents(spark, enumerate(texts)))


def collect_detected_licenses(spark, model, texts) -> list[str]:
    licenses_df = scan_licenses(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert "Python" not in physical_plan(licenses_df) and "Arrow" not in physical_plan(
        licenses_df
    )
    return [" ".join(row.licenses) for row in licenses_df.collect()]


def test_detects_license_families_in_unseen_notices(spark, model):
    texts = [f"First paragraph.\n{notice}\n\nLast one" for notice in LICENSE_NOTICES]
    assert (
        dict(zip(LICENSE_NOTICES, collect_detected_licenses(spark, model, texts)))
        == LICENSE_NOTICES
    )
    aliases = [
        (family, name) for family, spec in FAMILIES.items() for name in spec.names
    ]
    unseen = {
        template.format(name): family
        for family, name in aliases
        for template in UNSEEN_NOTICE_TEMPLATES
    }
    is_correct = map(
        str.__eq__, collect_detected_licenses(spark, model, unseen), unseen.values()
    )
    assert sum(is_correct) >= 0.95 * len(unseen)


def test_held_out_families_are_unknown(spark):
    held_out = ("apache", "isc", "lgpl", "cc-by-nd")
    training_families = {
        name: family for name, family in FAMILIES.items() if name not in held_out
    }
    texts = [grant for name in held_out for grant in FAMILIES[name].grants]
    for template in ("Licensed under the {}.", "SPDX-License-Identifier: {}", "{}"):
        texts += [
            template.format(alias)
            for name in held_out
            for alias in FAMILIES[name].names
        ]
    model = fit_license_model(documents(spark, []), training_families)
    assert collect_detected_licenses(spark, model, [*texts, "License: MIT"]) == [
        ""
    ] * len(texts) + ["mit"]


def test_classifier_alone_distinguishes_unknown_paragraphs_from_notices(spark, model):
    labels_by_text = {
        text: families for text, families in LICENSE_NOTICES.items() if "\n" not in text
    }
    predictions_df = classify_paragraphs(
        documents(spark, enumerate(labels_by_text)), model
    ).orderBy("doc_id")
    labelled_predictions = zip(
        predictions_df.collect(), labels_by_text.values(), strict=True
    )
    errors = [row.unknown - (not families) for row, families in labelled_predictions]
    assert sum(error**2 for error in errors) / len(errors) < 0.05


def test_notices_match_reference_scanner(spark, model):
    grants = [grant.split() for family in FAMILIES.values() for grant in family.grants]
    texts = [*LICENSE_NOTICES, "\n".join(LICENSE_NOTICES), " ".join(LICENSE_NOTICES)]
    for words, pos in product(grants, (3, 9)):
        texts.append(" ".join([*words[:pos], "and so on", *words[pos + 2 :]]))
    notices_df = find_notices(documents(spark, enumerate(texts)), model).drop("version")
    scanner = ReferenceLicenseScanner(model)
    expected = [
        (doc_id, *notice)
        for doc_id, text in enumerate(texts)
        for notice in scanner.notices(text)
    ]
    assert sorted(notices_df.collect()) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_prediction_must_match_most_of_template_in_order(spark, model):
    words = FAMILIES["mit"].grants[0].split()
    reordered = [
        word for start in range(40, -1, -10) for word in words[start : start + 10]
    ]
    docs = documents(spark, [(1, words[:22]), (2, reordered), (3, words)])
    predictions = classify_paragraphs(docs, model).collect()
    assert all(
        max(x.probabilities) == x.probabilities[0] > MIN_PROBABILITY
        for x in predictions
    )
    (confirmed,) = find_notices(docs, model).collect()
    assert (confirmed.doc_id, confirmed.family, confirmed.likeness) == (3, "mit", 1)


def test_sums_evidence_and_breaks_ties_by_earliest_notice(spark, model):
    lgpl_notice = (
        "Some libraries are covered by the GNU Lesser General Public License instead."
    )
    texts = [
        f"{lgpl_notice}\n{FAMILIES['gpl'].grants[0]}",
        f"{lgpl_notice}\n" + "Released under GPLv3.\n" * 4,
    ]
    texts += ["License: MIT.\nLicense: ISC.", "Released under MIT or ISC."]
    actual = (
        scan_licenses(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in actual] == ["gpl", "gpl", "mit", "isc"]
    assert [len(row.licenses) for row in actual[2:]] == [2, 2]


def test_handles_edge_case_rows(spark, model):
    mixed_notices = (
        "Licensed under the ISC License.\nAll rights reserved.\nAll rights reserved."
    )
    long_doc = [*random_words(0, 200_000), "Licensed under the BSD License."]
    rows = [
        (1, None),
        (2, ""),
        (3, mixed_notices),
        (3, mixed_notices),
        (4, long_doc),
        (None, "All rights reserved."),
    ]
    rows += [(5, ["Licensed under the MIT License"] * 5000)]
    docs = with_clashing_columns(
        documents(spark, rows), "paragraph", "license", "features"
    )
    assert collect_sorted_rows(
        scan_licenses(docs, model).select("doc_id", "licenses", "n_notices")
    ) == [
        (1, [], 0),
        (2, [], 0),
        (3, ["isc", "proprietary"], 3),
        (4, ["bsd"], 1),
        (5, ["mit"], 1),
        (None, ["proprietary"], 1),
    ]
