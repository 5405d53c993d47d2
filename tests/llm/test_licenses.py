"""Test license detection on notices that the model was not trained on. All notices are synthetic."""

import textwrap
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
import regex

from tallyloom.llm.corpus import read_corpus
from tallyloom.llm.licenses import (
    FAMILIES,
    TEMPLATES,
    build_training_set,
    scan_licenses,
    train_license_model,
)
from tallyloom.llm.logistic import Sigmoid
from tests.llm.support import assert_no_python, documents, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

HELD_OUT = {
    "Copyright 2019 Jo. Use of this code is governed by the MIT license, see LICENSE.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache",
    "// Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "You should have received a copy of the GNU General Public License along with this program.": "GPL",
    "See the GNU Lesser General Public License for more details.": "LGPL",
    "# SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Photo by Kim, CC BY-SA 2.5, via the archive": "CC-BY-SA",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Figure reused under CC BY 4.0": "CC-BY",
    "(c) 2021 Example Ltd. ALL RIGHTS RESERVED.": "Proprietary",
    "Copyright Example Ltd. All rights reserved. Distributed under the Mozilla Public License.": "MPL",
    "Released under the Frobnicator Community License.": "unknown",
    "The MIT professor renewed a fishing license.": "unknown",
    "Er kam mit der Lizenz, und alle rights were discussed by the general public.": "unknown",
    "Please send me the cc by Friday.": "unknown",
    "She studied at MIT\nLicense plates are sold here.": "unknown",
    "They left MIT. License plates are sold here.": "unknown",
    "This is not released under the MIT License.": "unknown",
    "The fonts are not licensed under the Apache License.": "unknown",
}

MULTI_LICENSE_CASES = {
    "Dual licensed under the MIT License and the GNU General Public License": [
        "GPL",
        "MIT",
    ],
    "You may use it under the Apache License, Version 2.0 or the MIT License, at your option.": [
        "Apache",
        "MIT",
    ],
    "Text under CC BY-SA 4.0, code under the BSD License.": ["BSD", "CC-BY-SA"],
    "Copyright (c) Jo\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
    "modification, are permitted provided that the following conditions are met:": [
        "BSD"
    ],
}


def words(text):
    return regex.findall(r"[\p{L}\p{N}]+|\.(?![^ \t-\r])", text.lower())


def pairs(text):
    return set(map(" ".join, pairwise(words(text))))


def predict_probabilities(model, paragraphs):
    return 1 / (
        1
        + np.exp(
            -model.calibration.slope * model.logits(paragraphs)
            - model.calibration.intercept
        )
    )


def match_license_families(model, line):
    """Yield (family, probability, similarity) for each family matching the line, scoring all of its templates."""
    (probabilities,) = predict_probabilities(model, [pairs(line).union(words(line))])
    for family, probability in zip(FAMILIES, probabilities):
        if probability >= 0.5:
            template_bigrams = [
                pairs(text) for name, text in TEMPLATES if name == family
            ]
            if (
                similarity := max(
                    len(pairs(line) & bigrams) / len(bigrams)
                    for bigrams in template_bigrams
                )
            ) >= 0.8:
                yield family, pytest.approx(probability, abs=1e-4), pytest.approx(
                    similarity
                )


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_license_model(read_corpus(spark, medium_dir, "documents"))


def test_detects_unseen_notices_without_false_positives(spark, model):
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 40)}\n{notice}")
            for doc_id, notice in enumerate(HELD_OUT)
        ],
    )
    scanned_df = scan_licenses(docs_df, model)
    shuffles = [
        step
        for step in get_physical_plan(scanned_df).splitlines()
        if "Exchange hashpartitioning" in step
    ]
    assert sum("paragraph" in shuffle for shuffle in shuffles) == 1
    assert collect_sorted_rows(scanned_df, "doc_id", "license") == list(
        enumerate(HELD_OUT.values())
    )
    assert_no_python([get_physical_plan(scanned_df)])


def test_license_families_are_classified_independently(spark, model):
    scanned_df = scan_licenses(
        documents(spark, list(enumerate(MULTI_LICENSE_CASES))), model
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == list(
        enumerate(MULTI_LICENSE_CASES.values())
    )


def test_probability_ties_resolve_to_first_family(spark, model):
    constant_model = replace(model, calibration=Sigmoid(slope=0.0, intercept=1.0))
    scanned_df = scan_licenses(
        documents(spark, [(1, "MIT License\nApache License")]), constant_model
    )
    assert collect_sorted_rows(scanned_df, "license", "licenses") == [
        ("Apache", ["Apache", "MIT"])
    ]


def test_findings_match_reference_scorer_on_every_line(spark, medium_dir, model):
    texts = [
        text
        for (text,) in collect_sorted_rows(
            read_corpus(spark, medium_dir, "documents"), "text"
        )
    ]
    texts += [
        notice for notice in [*HELD_OUT, *MULTI_LICENSE_CASES] if "\n" not in notice
    ]
    for row in scan_licenses(documents(spark, list(enumerate(texts))), model).collect():
        lines = enumerate(texts[row.doc_id].split("\n"))
        actual = [
            (finding.paragraph, finding.family, finding.probability, finding.similarity)
            for finding in row.findings
            if finding.confirmed
        ]
        assert actual == sorted(
            (i, *finding)
            for i, line in lines
            for finding in match_license_families(model, line)
        )


def test_probabilities_are_calibrated_on_new_examples(model):
    paragraphs, labels = build_training_set([], seed=1)
    predicted = predict_probabilities(model, paragraphs)
    for mask in (predicted < 0.5, predicted >= 0.5):
        assert predicted[mask].mean() == pytest.approx(labels[mask].mean(), abs=0.03)
    assert (model.weights == 0).mean() > 0.5


def test_detects_license_if_and_only_if_document_has_notice(spark, medium_dir, model):
    docs_df = read_corpus(spark, medium_dir, "documents")
    ids_with_notice = collect_sorted_rows(
        docs_df.filter("text RLIKE 'License|rights reserved'"), "doc_id"
    )
    assert (
        ids_with_notice
        and collect_sorted_rows(
            scan_licenses(docs_df, model).filter("license != 'unknown'"), "doc_id"
        )
        == ids_with_notice
    )


def test_detects_wrapped_notice_at_any_width(spark, model):
    header = (
        " * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions are met:\n *\n"
        " * 1. Redistributions of source code must retain the above copyright notice, this\n"
        " *    list of conditions and the following disclaimer."
    )
    wrapped = [
        textwrap.fill(
            " ".join(header.replace("*", "").split()), width, break_long_words=False
        )
        for width in (1, 20, 45)
    ]
    texts = [
        f"{generate_text(1, 40)}\n{text}\n{generate_text(2, 40)}\nReleased under the MIT License."
        for text in [header, *wrapped]
    ]
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), model)
    actual = collect_sorted_rows(
        scanned_df.selectExpr(
            "doc_id",
            "licenses",
            "filter(findings, one -> one.confirmed).paragraph AS at",
        )
    )
    assert [licenses for _, licenses, _ in actual] == [["BSD", "MIT"]] * 4
    assert actual[0][2] == [1, 4, 7]


def test_handles_edge_case_rows(spark, model):
    dual_notice = "Released under the MIT License.\n\nLicensed under the Apache License, Version 2.0."
    rows = [
        (None, dual_notice),
        (1, None),
        (2, ""),
        (3, dual_notice),
        (3, dual_notice),
        (4, f"{generate_text(4, 200_000)} All rights reserved"),
    ]
    result_df = scan_licenses(documents(spark, rows), model).selectExpr(
        "doc_id", "licenses", "findings.paragraph"
    )
    dual_result = (["Apache", "MIT"], [0, 2])
    assert collect_sorted_rows(result_df) == [
        (None, *dual_result),
        (1, [], []),
        (2, [], []),
        (3, *dual_result),
        (3, *dual_result),
        (4, ["Proprietary"], [0]),
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df, train_license_model(empty_df)).isEmpty()
