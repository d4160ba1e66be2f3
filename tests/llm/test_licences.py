import pytest

from fishplate.llm.licence_notices import HARD_NEGATIVES, TEMPLATES
from fishplate.llm.licences import confirmed_families, fit_licence_model, scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_text,
)

# Notices that are not in the training data. The names in them are fictional.
LICENCE_FAMILY_BY_NOTICE = {
    "Widget is released under the MIT licence, see the file.": "mit",
    '# LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE "LICENSE");': "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Frob is licensed under the GNU Lesser General Public License v2.1 or later": "lgpl",
    "Photo by A. Nobody, licensed under CC BY-SA 3.0": "cc-by-sa",
    "These notes are licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Our data is licensed under CC BY 4.0.": "cc-by",
    "(c) 1999 Example Ltd. All Rights Reserved.": "proprietary",
}
NON_LICENCE_TEXTS = [
    "His license was taken away.",
    "An Apache helicopter flew by.",
    "The general public has rights.",
]
NON_LICENCE_TEXTS += ["by nd", "MIT"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 20)}\nAll rights reserved.\nthe work {seed}"
            for seed in range(100)
        ),
    ]
    return fit_licence_model(documents(spark, enumerate(texts)))


def detect_licence_families(spark, model, texts):
    scanned = scan_licences(documents(spark, enumerate(texts)), model)
    return (
        scanned.withColumn("families", confirmed_families("notices"))
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_templates_and_unseen_notices(spark, model):
    expected = {
        notice: family
        for family, templates in TEMPLATES.items()
        for notice in templates
    } | LICENCE_FAMILY_BY_NOTICE
    assert {
        row.text: row.families
        for row in detect_licence_families(spark, model, expected)
    } == {t: [f] for t, f in expected.items()}


def test_non_licence_texts_have_no_confirmed_families(spark, model):
    assert not [
        row.text
        for row in detect_licence_families(
            spark, model, [*EDGE_CASE_TEXTS, *NON_LICENCE_TEXTS, *HARD_NEGATIVES]
        )
        if row.families
    ]


def test_locates_notice_at_end_of_long_text(spark, model):
    text = "All rights reserved.\n" + f"{generate_text(0, 10)}\n" * 20_000
    text += f"{generate_text(1, 50_000)} Released under the MIT License."
    [row] = detect_licence_families(spark, model, [text])
    assert [(notice.paragraph, notice.family) for notice in row.notices] == [
        (0, "proprietary"),
        (20_001, "mit"),
    ]
    assert all(
        0.5 < notice.probability <= 1 and notice.similarity == 1
        for notice in row.notices
    )


def test_scan_is_single_projection_that_preserves_rows(spark, model):
    scanned = scan_licences(
        documents(spark, [(1, "All rights reserved")] * 2 + [(None, None)]), model
    )
    assert sorted(len(row.notices) for row in scanned.collect()) == [0, 1, 1]
    assert_other_columns_preserved(scanned)
    plan = (
        scan_licences(spark.range(1).selectExpr("string(id) AS text"), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        keyword in plan.toString() for keyword in ("Python", "Exchange", "from_json")
    )


def test_fits_model_on_empty_corpus(spark):
    model = fit_licence_model(documents(spark, []))
    assert detect_licence_families(spark, model, ["Released under the MIT License."])[
        0
    ].families == ["mit"]
    assert detect_licence_families(spark, model, []) == []
