"""Tests for license detection. The copyright holders and modified licenses are fictional."""

import re
import textwrap
from importlib import metadata
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce

from modelyard.llm import queries
from modelyard.llm.license_texts import OTHER_TERMS, PROPRIETARY, LICENSE_TEXTS
from modelyard.llm.licenses import (
    canonical_digest,
    canonical_lines,
    known_licenses,
    scan_licenses,
)
from tests.comparison import collect_column, collect_rows

MIT = LICENSE_TEXTS["MIT"][0]
BSD = LICENSE_TEXTS["BSD-3-Clause"][0]
NO_LICENSE_RESULT = ([], None, False)


def test_matches_license_variants_but_not_modified_clauses(table):
    british_variant = (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace("HOLDERS", "OWNERS")
    )
    commented = textwrap.indent(textwrap.fill(british_variant.upper(), 50), " * ")
    bulleted = re.sub(r"\d\.", "*", BSD)
    header = textwrap.indent(LICENSE_TEXTS["Apache-2.0"][0], "# ", lambda _: True)
    cases = [
        (
            f"The MIT Licence\r\n\r\n * Copyright © 2031 Nobody Ltd\r\n{commented}",
            (["MIT"], "permissive", True),
        ),
        (
            "(c) 1999 A. Person. All rights reserved.\n" + bulleted,
            (["BSD-3-Clause"], "permissive", True),
        ),
        (MIT.replace("free of charge", "for a fee"), NO_LICENSE_RESULT),
        (MIT + "It shall be used for good.", NO_LICENSE_RESULT),
        ("This is not released under the MIT License.", NO_LICENSE_RESULT),
        (header + "\nx = 1", (["Apache-2.0"], "permissive", False)),
        (
            "Copyright 2020 Nobody. Licensed under the MIT License.\nint x;",
            (["MIT"], "permissive", False),
        ),
        (
            "// SPDX-License-Identifier: GPL-2.0-only\nLicense: MIT",
            (["GPL-2.0", "MIT"], "copyleft", False),
        ),
        (
            "word " * 300_000 + "\nALL RIGHTS RESERVED!!",
            ([PROPRIETARY], "proprietary", False),
        ),
        (None, NO_LICENSE_RESULT),
        ("", NO_LICENSE_RESULT),
    ]
    docs = table(
        [(doc_id, text) for doc_id, (text, _) in enumerate(cases)],
        "doc_id int, text string",
    )
    edge_case_df = docs.union(docs).selectExpr(
        "*", "'x' license", "1 id", "2 pos", "3 digest"
    )
    assert [row[1:4] for row in sorted(collect_rows(scan_licenses(edge_case_df)))] == [
        expected for _, expected in cases
    ]
    assert scan_licenses(edge_case_df.limit(0)).collect() == []


def read_package_license(package: str) -> str:
    return next(
        file for file in metadata.files(package) if file.name == "LICENSE"
    ).read_text()


def run_license_scan(table, texts) -> list[tuple]:
    return [
        row[1:4]
        for row in sorted(
            collect_rows(
                scan_licenses(table(enumerate(texts), "doc_id int, text string"))
            )
        )
    ]


def test_detects_terms_in_copyright_notices_and_licenses_in_source_headers(table):
    mit = read_package_license("pytest")
    bsd = read_package_license("zstandard")
    grant = mit[mit.index("Permission") :]
    code = "\nimport os\n\nprint(os.name)\n"
    bsd_with_holder = bsd.replace("the copyright holder nor", "Nobody Ltd nor").replace(
        "THE COPYRIGHT HOLDERS", "NOBODY"
    )
    cases = {
        "Copyright 2020 X. This code is NOT licensed under the MIT License.": (
            [OTHER_TERMS],
            "restricted",
            False,
        ),
        f"Copyright 2020 X. Commercial use is forbidden.\n\n{grant}": (
            [OTHER_TERMS, "MIT"],
            "restricted",
            False,
        ),
        "Copyright (c) 2020 X. "
        + " ".join(grant.split()): (["MIT"], "permissive", True),
        textwrap.indent(mit, "# ", lambda _: True)
        + code: (["MIT"], "permissive", False),
        f"/*\n{textwrap.indent(bsd_with_holder, ' * ')} */{code}": (
            ["BSD-3-Clause"],
            "permissive",
            False,
        ),
    }
    assert run_license_scan(table, cases) == list(cases.values())


def test_matches_full_text_of_long_licenses(table):
    license_dir = Path("/usr/share/common-licenses")
    files = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "GPL-3": "GPL-3.0",
    }
    files |= {"LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    if not all((license_dir / name).exists() for name in files):
        pytest.skip("this system keeps no licence texts")
    actual = run_license_scan(
        table,
        [
            textwrap.indent((license_dir / name).read_text().upper(), "// ")
            for name in files
        ],
    )
    assert [(licenses, is_license) for licenses, _, is_license in actual] == [
        ([spdx_id], True) for spdx_id in files.values()
    ]


def test_supports_custom_catalogue_and_null_id(table):
    entries = [
        ("Beer", "house", "Buy me a beer."),
        ("Blank", "house", "..."),
        ("Null", "house", None),
    ]
    catalogue = table(entries, "license string, category string, text string")
    docs = table([(None, "BUY me\na beer"), (1, "")], "doc_id int, text string")
    actual = {
        row.doc_id: (row.licenses, row.category)
        for row in scan_licenses(docs, catalogue).collect()
    }
    assert actual == {None: (["Beer"], "house"), 1: ([], None)}


def test_known_licenses_have_distinct_digests(spark):
    digest = coalesce("digest", canonical_digest(canonical_lines("text")))
    pairs = set(collect_rows(known_licenses(spark).select(digest, "license")))
    assert len(pairs) == len({digest for digest, _ in pairs})


def test_query_detects_corpus_license_notices_without_python_udfs(
    spark, data_dir, corpus, capsys
):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": PROPRIETARY,
        "Released under the MIT License.": "MIT",
    }
    lines_per_doc = [corpus[doc_id].split("\n") for doc_id in sorted(corpus)]
    expected = [
        [name for notice, name in notices.items() if notice in lines]
        for lines in lines_per_doc
    ]
    result_df = queries.document_licenses(spark, data_dir)
    assert collect_column(result_df, "licenses", "doc_id") == expected and any(expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
