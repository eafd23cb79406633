import textwrap
from importlib import resources

from barwright.llm import queries
from barwright.llm.licence_texts import iter_known_texts
from barwright.llm.licences import known_licences, scan_licences
from tests.llm.corpora import collect_by_id, documents, uses_python_udf


def get_licence_text(licence: str) -> str:
    texts = (
        text
        for name, _, text in iter_known_texts()
        if name == licence and len(text) > 500
    )
    return min(texts, key=len).strip()


def test_each_known_text_matches_only_its_own_licence(spark):
    licence_texts_df = known_licences(spark).selectExpr("licence AS doc_id", "text")
    scanned_df = scan_licences(licence_texts_df)
    assert all(
        [row.doc_id] == [row.text_licence] == row.licences
        for row in scanned_df.collect()
    )
    assert not uses_python_udf(scanned_df)


def test_tolerates_formatting_and_spelling_variants_but_not_altered_terms(spark):
    mit = get_licence_text("MIT")
    bsd = get_licence_text("BSD-3-Clause")
    # The copyright holders are fictional.
    rewrapped = textwrap.indent(textwrap.fill(mit, 50), " * ").replace(
        "sublicense", "sub-licence"
    )
    bulleted = bsd.replace("1.", "*").replace("2.", "(2)").replace("HOLDER", "OWNER")
    texts = [
        f"The MIT Licence\r\n\r\nCopyright (c) 2031 Ann Example\r\n\r\n{mit.upper()}",
        f"/* © Example Ltd\n{rewrapped}\n */",
        f"Copyright 1999-2001, Example Inc.\nAll rights reserved.\n\n{bulleted}",
        mit.replace("is hereby granted", "is not granted"),
        f"{mit}\nCopyright law forbids commercial use of this.",
    ]
    actual = collect_by_id(scan_licences(documents(spark, texts)))
    assert [actual[i].text_licence for i in range(5)] == [
        "MIT",
        "MIT",
        "BSD-3-Clause",
        None,
        None,
    ]
    assert actual[2].licences == ["BSD-3-Clause"]


def test_detects_full_text_of_long_licences(spark):
    licence_dir = resources.files("barwright.llm") / "full_licences"
    texts = {
        path.name.removesuffix(".txt"): path.read_text("utf-8")
        for path in licence_dir.iterdir()
    }
    apache = texts["Apache-2.0"]
    # The copyright holder and the altered licence are fictional.
    cases = [
        *((licence, textwrap.indent(text, "# ")) for licence, text in texts.items()),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Ann Example"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (None, texts["GPL-3.0"].replace("You may convey", "You may not convey")),
    ]
    actual = collect_by_id(scan_licences(documents(spark, [text for _, text in cases])))
    assert len(texts) == 8
    assert [actual[i].text_licence for i in range(len(cases))] == [
        name for name, _ in cases
    ]
    assert all(row.category != "unknown" for row in actual.values() if row.text_licence)


def test_embedded_notices_resolve_to_most_restrictive_category(spark):
    notices = (
        "Released under the MIT License.\nprose\n\nLicensed under\nCC BY-NC 4.0\n\n"
    )
    texts = [
        f"{'words ' * 200_000}\n{notices}",
        "It is not released under the MIT License.",
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (2, ""),
        (3, None),
        (None, "all rights RESERVED"),
    ]
    actual = scan_licences(
        documents(spark, rows, "licence", "digest", "lines", "pos")
    ).collect()
    assert len(actual) == 5
    assert {row.doc_id: (row.licences, row.category) for row in actual} == {
        0: (["CC-BY-NC-4.0", "MIT"], "non_commercial"),
        None: (["LicenseRef-All-Rights-Reserved"], "proprietary"),
        **dict.fromkeys([1, 2, 3], ([], "unknown")),
    }


def test_gpl_with_indefinite_article_is_not_detected_as_agpl(spark):
    texts = ["Released under a GPLv3 licence", "Released under AGPLv3 licence"]
    actual = collect_by_id(scan_licences(documents(spark, texts)))
    assert [actual[0].text_licence, actual[1].text_licence] == ["GPL-3.0", "AGPL-3.0"]


def test_custom_catalogue_handles_duplicate_and_null_texts(spark):
    entries = [("B", "copyleft", "Do as you like"), ("A", "odd", "do as you like!")]
    entries += [("C", "permissive", None)]
    catalogue_df = spark.createDataFrame(
        entries, "licence string, category string, text string"
    )
    actual = collect_by_id(
        scan_licences(documents(spark, ["Do as\nyou like.", ""]), catalogue_df)
    )
    assert actual[0][2:] == ("A", ["A", "B"], "copyleft") and actual[1].licences == []
    assert scan_licences(documents(spark, []), catalogue_df).count() == 0


def test_query_detects_all_notices_in_sample_data(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    actual = collect_by_id(queries.licence_scan(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        expected = [
            licence for line, licence in notices.items() if line in doc.text.split("\n")
        ]
        assert actual[doc.doc_id].licences == ",".join(expected)
