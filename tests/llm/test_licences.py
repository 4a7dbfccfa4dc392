"""Test licence scanning on held-out notices. The copyright holders in the notices are fictional."""

import pytest

from clickmill.llm.licences import (
    classify_paragraphs,
    scan_licences,
    train_licence_model,
)
from tests.llm.corpus import index_by_id, documents, generate_text
from tests.support import collect_sorted_rows

HELD_OUT = {
    "This project is released under the MIT Licence, see the file for details.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this library and associated "
    'documentation files (the\n# "Software"), to deal in the Software without restriction, including': "MIT",
    "The code is licensed under the Apache License, Version 2.0, by Example Ltd.": "Apache",
    "Foo is free software; you can redistribute it and/or modify it under\nthe terms of the GNU General Public License "
    "as published by the Free\nSoftware Foundation; either version 2, or any later version.": "GPL",
    "Our library is licensed under the GNU Lesser General Public License.": "LGPL",
    "RELEASED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Photo by A. Person, licensed under CC BY 4.0": "CC-BY",
    "Text licensed under CC BY-SA 4.0; other terms may apply.": "CC-BY-SA",
    "Images are released under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2025 Example Ltd. All Rights Reserved": "proprietary",
    "He lost his license to drive while he was at MIT.": "unknown",
    "Licensed under the Fictional Community License.": "unknown",
    "The Apache helicopter was shown to the general public.": "unknown",
    "All these tables are reserved, and guests have rights.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(40, index)}.\n{'Released under the MIT License.' * (index % 2)}"
        for index in range(50)
    ]
    return train_licence_model(documents(spark, [*texts, None, ""], clashing=True))


def test_classifies_held_out_notices_and_rejects_near_misses(spark, model):
    texts = [
        f"{generate_text(50, 1)}.\n{notice}\n\n{generate_text(50, 2)}"
        for notice in HELD_OUT
    ]
    rows_by_id = index_by_id(scan_licences(documents(spark, texts), model))
    assert {
        notice: rows_by_id[doc_id].licence for doc_id, notice in enumerate(HELD_OUT)
    } == HELD_OUT
    assert {row.paragraph_no for row in rows_by_id.values() if row.families} == {1}


def test_prediction_is_confirmed_only_by_template_match(spark, model):
    texts = ["Released under the MIT License.", "GNU Affero, GNU AGPL"]
    texts += ["The weather is fine for the public.", "nothing"]
    paragraphs_df = classify_paragraphs(documents(spark, texts), model)
    rows_by_id = index_by_id(paragraphs_df)
    assert (
        rows_by_id[0].family,
        rows_by_id[0].template,
        rows_by_id[0].overlap,
        rows_by_id[0].confirmed,
    ) == ("MIT", texts[0], 1.0, True)
    assert (rows_by_id[1].family, rows_by_id[1].confirmed) == ("AGPL", False)
    assert (
        rows_by_id[0].unknown_probability < 0.1
        and rows_by_id[2].unknown_probability > 0.9
        and 3 not in rows_by_id
    )
    assert "Python" not in paragraphs_df._jdf.queryExecution().executedPlan().toString()


def test_scan_handles_null_empty_duplicate_and_long_documents(spark, model):
    multi_licence_text = "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.\nAll rights reserved."
    long_text = f"{generate_text(100_000, 1)} Released under the MIT License."
    rows = [
        (None, "All rights reserved."),
        (1, None),
        (2, ""),
        (3, multi_licence_text),
        (3, multi_licence_text),
        (4, long_text),
    ]
    result_df = scan_licences(documents(spark, rows, clashing=True), model)
    duplicate_row = (3, ["CC-BY-NC", "proprietary"])
    expected = [
        (None, ["proprietary"]),
        (1, []),
        (2, []),
        duplicate_row,
        duplicate_row,
        (4, ["MIT"]),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "families") == expected
    assert result_df.filter("paragraph_no = 1").collect() == []


def test_trains_with_custom_templates_on_empty_input(spark):
    templates = [
        ("house", "Use is governed by the House Rules Agreement."),
        ("open", "Anyone may share these notes freely."),
    ]
    model = train_licence_model(documents(spark, []), templates)
    assert scan_licences(documents(spark, []), model).collect() == []
    result_df = scan_licences(
        documents(
            spark, ["Its use is governed by the house rules agreement", "House rules"]
        ),
        model,
    )
    assert collect_sorted_rows(result_df, "doc_id", "licence") == [
        (0, "house"),
        (1, "unknown"),
    ]
