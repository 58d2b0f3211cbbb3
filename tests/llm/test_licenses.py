"""Test the license scanner's filtered join against a brute-force comparison of all windows and templates."""

import random
import re
from collections import Counter

import duckdb
import pytest

from fundtally.llm import licenses, queries, queries_sql
from fundtally.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.tables import assert_same_rows, collect_dicts

# These notices are synthetic test data.
LICENSE_NOTICES = [
    (1, "Released UNDER the\nMIT-License; see also cc by nc, CC_BY_NC."),
    (
        2,
        "intro\nThis work is licensed under the GNU General Public License, version 3.\nAll rights reserved.",
    ),
    (3, "thunder the mit license, cc by ncé, apache license version 20"),
    (
        4,
        "Permission is granted, free of charge, to any person obtaining a copy of this software",
    ),
    (5, "All rights\nreserved"),
    (6, "under the mİt license"),
]

# Opening lines of common licenses, with typical line wrapping. The copyright holder is fictional.
LICENSE_HEADERS = {
    "mit": "Copyright (c) Nobody\n\n"
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    'of this software and associated documentation files (the "Software"), to deal\n',
    "bsd": "Copyright (c) Nobody\r\n\r\n"
    "Redistribution and use in source and binary forms, with or without\r\n"
    "modification, are permitted provided that the following conditions are met:\r\n",
    "isc": "# Copyright (c) Nobody\n#\n"
    "# Permission to use, copy, modify, and/or distribute this software for any\n"
    "# purpose with or without fee is hereby granted, provided that the above\n",
    "mpl-2": "/* Copyright (c) Nobody\n *\n"
    " * This Source Code Form is subject to the terms of the Mozilla Public\n"
    " * License, v. 2.0. If a copy of the MPL was not distributed with this\n",
    "gpl-3": "Copyright (c) Nobody\nThis program is free software: you can redistribute it and/or modify\n"
    "it under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License, or\n",
}

# Texts that contain every word of a license template that does not apply, mapped to their correct labels.
SIMILAR_LICENSE_NOTICES = {
    "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "License:\nCreative Commons Attribution\nNon-Commercial 4.0 International": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "GNU Affero General Public License version 3": "agpl-3",
    "GNU Lesser General Public License version 2.1": "lgpl",
    "We reserved a table for all of us, and talked about voting rights.": "",
}


def test_false_positive_matches_are_reported_but_not_labelled(spark):
    dual_license_text = f"GNU General Public License version 2\n{generate_text(0, 30)}\nGNU Lesser General Public License"
    rows = list(
        enumerate(
            [
                *SIMILAR_LICENSE_NOTICES,
                dual_license_text,
                "Creative Commons Attribution 4.0 International License",
            ]
        )
    )
    *similar_rows, dual_license_row, cc_by_row = (
        scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [",".join(row.labels) for row in similar_rows] == list(
        SIMILAR_LICENSE_NOTICES.values()
    )
    assert (
        all(len(row.matches) > len(row.notices) for row in similar_rows)
        and similar_rows[-1].score == 0
    )
    assert (dual_license_row.labels, cc_by_row.labels) == (["gpl-2", "lgpl"], ["cc-by"])


def test_labels_only_documents_with_license_notices(spark):
    actual = scan_licenses(
        documents(spark, [*LICENSE_NOTICES, *EDGE_CASE_ROWS])
    ).collect()
    assert len(actual) == len(LICENSE_NOTICES) + len(EDGE_CASE_ROWS)
    assert {
        row.doc_id: (row.labels, row.score) for row in actual if row.labels or row.score
    } == {
        1: (["cc-by-nc", "mit"], 1.0),
        2: (["all-rights-reserved", "gpl-3"], 1.0),
        4: (["mit"], 14 / 15),
        5: (["all-rights-reserved"], 1.0),
    }
    by_id = {row.doc_id: row for row in actual}
    assert (
        by_id[1].phrases == [(1, "mit"), (7, "cc-by-nc"), (10, "cc-by-nc")]
        and by_id[1].n_words == 13
    )
    assert by_id[2].matches == [(1, "gpl-3", 1.0), (2, "all-rights-reserved", 1.0)]
    assert [by_id[doc_id].n_words for doc_id in (10_001, 10_002, 10_003, 10_006)] == [
        0,
        0,
        0,
        40_000,
    ]


def test_wrapped_header_matches_once_at_its_first_line(spark):
    actual = scan_licenses(
        documents(spark, list(enumerate(LICENSE_HEADERS.values())))
    ).collect()
    assert {row.doc_id: row.matches for row in actual} == {
        i: [(2, label, 1.0)] for i, label in enumerate(LICENSE_HEADERS)
    }


def test_template_matches_regardless_of_line_wrapping(spark):
    templates, cases = [
        *licenses.TEMPLATES,
        ("long", " ".join(f"w{i}" for i in range(40))),
    ], []
    for label, template in templates:
        words = licenses.split_words(template)
        wrapped = [
            " ".join([*words[:pos], "\n", *words[pos:]]) for pos in range(1, len(words))
        ]
        cases += [
            (label, text)
            for text in (*wrapped, "\n".join(words), ("\n *" * 50).join(words))
        ]
    rows = [
        (i, f"{generate_text(1, 30)} {text} {generate_text(2, 30)}")
        for i, (_, text) in enumerate(cases)
    ]
    matches_by_id = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, rows), templates).collect()
    }
    assert [
        case
        for i, case in enumerate(cases)
        if (0, case[0], 1.0) not in matches_by_id[i]
    ] == []


def test_window_is_bounded_by_longest_template_in_spark_and_sql(spark, tmp_path):
    max_words = max(len(licenses.split_words(text)) for _, text in licenses.TEMPLATES)
    texts = [
        *LICENSE_HEADERS.values(),
        *(
            f"CC0 public domain\n{generate_text(0, max_words - n)} dedication"
            for n in (2, 1)
        ),
        None,
    ]
    texts += SIMILAR_LICENSE_NOTICES
    actual = collect_dicts(
        queries.license_findings(
            spark, write_corpus(tmp_path, list(enumerate(texts)))
        ).orderBy("doc_id")
    )
    assert [row["labels"] for row in actual] == [
        *LICENSE_HEADERS,
        "cc0",
        "",
        "",
        *SIMILAR_LICENSE_NOTICES.values(),
    ]
    with duckdb.connect() as connection:
        connection.sql("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
        connection.executemany(
            "INSERT INTO documents VALUES (?, ?)", list(enumerate(texts))
        )
        assert_same_rows(
            actual,
            connection.sql(queries_sql.LICENSE_FINDINGS).to_arrow_table().to_pylist(),
        )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]

    def generate_line(max_words):
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / rank for rank in range(1, 31)],
                k=rng.randint(3, max_words),
            )
        )

    templates = [(f"t{i}", generate_line(16) + " absent" * (i == 0)) for i in range(12)]
    rows = [(i, "\n".join(generate_line(40) for _ in range(5))) for i in range(120)]
    lookahead = max(len(template.split()) for _, template in templates) - 1
    expected = Counter()
    for doc_id, text in rows:
        lines = text.split("\n")
        for line_index, line in enumerate(lines):
            line_words, next_words = {*line.split()}, {
                *" ".join(lines[line_index + 1 :]).split()[:lookahead]
            }
            for label, template in templates:
                template_words = {*template.split()}
                score, line_score, next_score = (
                    len(template_words & words) / len(template_words)
                    for words in (line_words | next_words, line_words, next_words)
                )
                if line_score >= threshold or (
                    score >= threshold and score > next_score
                ):
                    expected[doc_id, line_index, label, score] += 1
    actual = scan_licenses(
        documents(spark, rows), templates, phrases=[], threshold=threshold
    ).collect()
    assert (
        expected
        and Counter((row.doc_id, *match) for row in actual for match in row.matches)
        == expected
    )


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, capsys):
    vocabulary = sorted(
        {word for _, text in licenses.TEMPLATES for word in licenses.split_words(text)}
    )
    features_df = licenses._extract_text_features(
        documents(spark, LICENSE_NOTICES), licenses.PHRASES, vocabulary, "\n"
    )
    licenses._join_templates(
        features_df, licenses.TEMPLATES, {}, vocabulary, 0.9
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", plan
    )
