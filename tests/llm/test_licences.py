"""Test licence scanning against known cases and a reference scanner. The copyright holders are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from fitloom.llm import jobs
from fitloom.llm.licence_texts import (
    APACHE_HEADER,
    BSD,
    BSD_THIRD_CLAUSE,
    LONG_LICENCE_DIGESTS,
    MIT,
)
from fitloom.llm.licences import make_catalogue, scan_licences
from tests.llm import plain_licences
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    physical_plan,
    read,
    table,
    write_corpus,
)

SCHEMA = "doc_id bigint, text string"

# Debian and its derivatives install the canonical licence texts here.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")

BSD_3_CLAUSE = BSD.format("1.", "2.", f"3. {BSD_THIRD_CLAUSE}")
BSD_WITH_NAMED_HOLDER = BSD_3_CLAUSE.replace(
    "the copyright holder", "Quill\nInc."
).replace("THE COPYRIGHT HOLDER", "QUILL")

# Each case is (source file text, expected whole-document licence, expected contained licences).
SOURCE_FILES = [
    (f"{textwrap.indent(MIT, '# ')}\nimport this", None, ["MIT"]),
    (
        f"#!/bin/sh\n/*\n{BSD_3_CLAUSE}\n*/\nint main;\n{MIT}",
        None,
        ["BSD-3-Clause", "MIT"],
    ),
    (
        f"Copyright (c) 2031 Quill\n\nAll rights reserved.\n\n{BSD_3_CLAUSE}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (
        f"Quill\n\nAll rights reserved.\n\n{BSD_3_CLAUSE}",
        None,
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
    ),
    ("Copyright 2020 A. Licensed under the MIT License.", "MIT", ["MIT"]),
    (f"MIT License Copyright (c) 2031 Quill {' '.join(MIT.split())}", "MIT", ["MIT"]),
    (f"Copyright (c) 2020 A. Commercial use is forbidden.\n\n{MIT}", None, ["MIT"]),
    (f"Copyright (c) 2020 Quill. Be kind.\n\n{MIT}", None, ["MIT"]),
    (
        f"© 2029 J. R. Quill Jr. <jrq@example.org>\n(c) 2031 Quill, Inc. and its affiliates.\n{MIT}",
        "MIT",
        ["MIT"],
    ),
    ("// SPDX-License-Identifier: GPL-2.0-only\ncode()", None, ["GPL-2.0-only"]),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\ncode()",
        None,
        ["GPL-2.0-or-later"],
    ),
    (
        "# SPDX-License-Identifier: GPL-2.0+\nLicensed under LGPLv3+",
        None,
        ["GPL-2.0-or-later", "LGPL-3.0-or-later"],
    ),
    (BSD_WITH_NAMED_HOLDER, "BSD-3-Clause", ["BSD-3-Clause"]),
    (
        f"code()\n{MIT.replace('without restriction', 'with restriction')}\nmore()",
        None,
        [],
    ),
    (f"code()\n{MIT.rpartition(chr(10) * 2)[0]}", None, []),
]


def test_matches_only_complete_licences_regardless_of_formatting(spark):
    commented_mit = textwrap.indent(
        textwrap.fill(MIT, 9, break_long_words=False), " * "
    ).replace("\n", "\r\n")
    bsd = BSD.format("-", "-", f"- {BSD_THIRD_CLAUSE}").replace(
        "COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"
    )
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2031 Quill & Co\n\n{MIT.replace('sublicense', 'sub-licence')}",
            "MIT",
            ["MIT"],
        ),
        (f"/* © Quill\r\n{commented_mit.upper()}\r\n */", "MIT", ["MIT"]),
        (
            f"Copyright 2029-2031, Quill.\nAll rights reserved.\n\n{bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (f"{MIT} It shall be used for good.", None, []),
        (
            f"code()\n\n{textwrap.indent(APACHE_HEADER, '# ')}\n\nmore()",
            None,
            ["Apache-2.0"],
        ),
        (
            "Prose.\nReleased under the MIT licence!\nLicensed under CC BY-SA 4.0.",
            None,
            ["CC-BY-SA-4.0", "MIT"],
        ),
        (
            "This software is distributed under the GNU GPL, version 2",
            "GPL-2.0",
            ["GPL-2.0"],
        ),
        ("// SPDX-License-Identifier: LGPL-2.1\ncode()", None, ["LGPL-2.1"]),
        ("Prose.\nAll rights reserved.", None, ["LicenseRef-All-Rights-Reserved"]),
        ("This is not released under the MIT License.", None, []),
        ("Copyright 2031 Quill", None, []),
        (None, None, []),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    result_df = scan_licences(table(spark, rows * 2, SCHEMA))
    assert "Python" not in physical_plan(result_df)
    assert [row[2:] for row in sorted(result_df.collect())] == [
        case[1:] for case in cases
    ]


def test_custom_catalogue_handles_ties_and_empty_entries(spark):
    catalogue = [
        ("Second", "Do as you like."),
        ("First", "DO AS YOU LIKE"),
        ("Void", "..."),
        ("Null", None),
    ]
    catalogue = make_catalogue(table(spark, catalogue, "name string, text string"))
    docs = table(spark, [(None, "do as\nyou like"), (None, "")], SCHEMA)
    expected = [(None, hashlib.sha256(b"doasyoulike").hexdigest(), "First", ["First"])]
    expected.append((None, hashlib.sha256().hexdigest(), None, []))
    assert (
        sorted(
            scan_licences(docs, catalogue).collect(), key=lambda row: not row.licence
        )
        == expected
    )


@pytest.mark.skipif(not SYSTEM_LICENCES.is_dir(), reason="needs the published texts")
def test_long_licences_match_if_reformatted_or_missing_appendix_but_not_if_altered(
    spark,
):
    cases = []
    for name in LONG_LICENCE_DIGESTS:
        text = (
            SYSTEM_LICENCES / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text()
        head = text[:1000]
        body = text[1000:].replace(" the ", "\n   THE\t").replace("License", "Licence")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (text, name),
            (head + body, name),
            (terms, name),
            (text.replace(" not ", " ", 1), None),
        ]
    result_df = scan_licences(
        table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)], SCHEMA)
    )
    assert [row.licence for row in sorted(result_df.collect())] == [
        name for _, name in cases
    ]


def test_job_loads_additional_licences_from_directory(spark, tmp_path):
    (tmp_path / "own").mkdir()
    (tmp_path / "own" / "Quill 1.0+.txt").write_text(
        "Do as you like,\n\nbut be kind.\n"
    )
    rows = [(1, "DO AS YOU LIKE - but be kind"), (2, MIT), (3, "Do as you like.")]
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.licence_scan(spark, tmp_path, tmp_path / "own").collect()
    assert [row.licence for row in sorted(actual)] == ["Quill 1.0+", "MIT", None]


def test_job_reports_no_matches_for_documents_without_licences(spark, corpus):
    actual = jobs.licence_scan(spark, corpus).drop("digest").collect()
    assert sorted(actual) == [
        (row["doc_id"], None, "", 0) for row in read(corpus, "documents")
    ]


def test_detects_licences_in_source_files(spark):
    result_df = scan_licences(
        table(
            spark,
            [(doc_id, text) for doc_id, (text, _, _) in enumerate(SOURCE_FILES)],
            SCHEMA,
        )
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        case[1:] for case in SOURCE_FILES
    ]


@pytest.mark.skipif(not SYSTEM_LICENCES.is_dir(), reason="needs the published texts")
def test_detects_system_bsd_and_concatenated_long_licences(spark):
    texts = [
        (SYSTEM_LICENCES / name).read_text() for name in ("BSD", "LGPL-3", "Apache-2.0")
    ]
    result_df = scan_licences(
        table(
            spark,
            [(1, texts[0]), (2, "\nAnd for the next part:\n".join(texts))],
            SCHEMA,
        )
    )
    expected = [
        ("BSD-3-Clause", ["BSD-3-Clause"]),
        (None, ["Apache-2.0", "BSD-3-Clause", "LGPL-3.0"]),
    ]
    assert [row[2:] for row in sorted(result_df.collect())] == expected


def test_job_matches_reference_scanner_on_synthetic_and_provided_documents(
    spark, tmp_path
):
    rows = documents(20) + [
        (100 + i, text, None, None) for i, (text, _, _) in enumerate(SOURCE_FILES)
    ]
    for data_dir in (write_corpus(tmp_path, rows), get_test_data_dir("sf0.01")):
        expected = sorted(
            (row["doc_id"], *plain_licences.scan(row["text"]))
            for row in read(data_dir, "documents")
        )
        assert sorted(jobs.licence_scan(spark, data_dir).collect()) == expected and any(
            row[-1] for row in expected
        )


def test_handles_long_text_with_many_notices(spark):
    text = "Released under the MIT License.\nsome wörds between\n" * 50_000
    assert scan_licences(table(spark, [(1, text)], SCHEMA)).first().licences == ["MIT"]
