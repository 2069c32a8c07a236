"""Test digest-based license detection. Copyright holders are fictional, and texts are deliberately reformatted."""

import textwrap

from tests.llm.corpora import (
    make_documents_df,
    plan_uses_python,
    add_placeholder_columns,
)
from tests.support import collect_sorted_rows
from venturelake.llm.license_catalogue import LICENSE_TEXTS, iter_license_variants
from venturelake.llm.licenses import scan_licenses, standard_catalogue
from venturelake.runtime import create_small_dataframe

CATALOGUE_SCHEMA = "license string, text string"


def collect_licenses(spark, texts):
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), standard_catalogue(spark)
    )
    assert not plan_uses_python(scanned_df)
    return [name for _, name in collect_sorted_rows(scanned_df, "doc_id", "license")]


def test_detects_all_known_license_variants(spark):
    names, texts = zip(*iter_license_variants())
    assert collect_licenses(spark, texts) == list(names)


def test_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    apache = LICENSE_TEXTS["Apache-2.0"]
    respelled = (
        mit.replace("sublicense", "sublicence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    bulleted = bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "")
    cases = [
        *(
            ("MIT", textwrap.fill(mit, width, break_long_words=False))
            for width in range(1, 100)
        ),
        (
            "MIT",
            "The MIT Licence (MIT)\n\nCopyright (c) 2031 Ada Nobody\n"
            + respelled.replace('"', "”").upper(),
        ),
        ("MIT", "Copyright Nobody Ltd.\n(C) 1999 Someone\n© Else\n" + mit),
        (
            "BSD-3-Clause",
            "Copyright 2030, Nobody\r\nAll rights reserved.\r\n"
            + bulleted.replace("\n", "\r\n"),
        ),
        (
            "Apache-2.0",
            textwrap.indent(
                "Copyright [yyyy] [name]" + apache.replace("http:", "https:"), " // "
            ),
        ),
    ]
    names, texts = zip(*cases)
    assert collect_licenses(spark, texts) == list(names)


def test_changed_added_or_missing_words_prevent_match(spark):
    mit = LICENSE_TEXTS["MIT"]
    texts = [
        mit.replace("without", "with"),
        mit + "Not for sale.",
        mit[:-20],
        "Not licensed under the MIT License",
    ]
    assert (
        collect_licenses(
            spark, [*texts, "Licensed under the Apache License, Version 1.1"]
        )
        == [None] * 5
    )


def test_detects_notices_with_edge_case_rows_and_column_name_collisions(spark):
    long_text = "some words\n" * 100_000 + "# SPDX-License-Identifier: MIT"
    notice = "Licensed under CC BY-SA 4.0.\nmore"
    rows = [
        (1, None),
        (2, ""),
        (3, "© 2030\n--"),
        (4, long_text),
        (5, notice),
        (5, notice),
        (None, notice),
    ]
    input_df = add_placeholder_columns(
        make_documents_df(spark, rows), "license", "digest", "line"
    )
    scanned_df = scan_licenses(input_df, standard_catalogue(spark))
    actual = collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "digest IS NULL", "license", "notices")
    )
    assert actual == [
        *((doc_id, True, None, []) for doc_id in (1, 2, 3)),
        (4, False, None, [(100_001, "MIT")]),
        (5, False, None, [(1, "CC-BY-SA-4.0")]),
        (None, False, None, [(1, "CC-BY-SA-4.0")]),
    ]


def test_edge_case_catalogue_and_empty_tables(spark):
    catalogue_df = create_small_dataframe(
        spark,
        CATALOGUE_SCHEMA,
        [("B", "Do as you like"), ("A", "do as you like!"), (None, "x"), ("C", None)],
    )
    docs_df = make_documents_df(spark, [(1, "DO AS\nYOU LIKE"), (2, "x"), (3, None)])
    assert collect_sorted_rows(
        scan_licenses(docs_df, catalogue_df), "doc_id", "license"
    ) == [(1, "A"), (2, None), (3, None)]
    assert (
        collect_sorted_rows(
            scan_licenses(docs_df, create_small_dataframe(spark, CATALOGUE_SCHEMA)),
            "license",
        )
        == [(None,)] * 3
    )
    assert scan_licenses(make_documents_df(spark), catalogue_df).collect() == []
