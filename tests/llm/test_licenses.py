from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from clickloom.llm.license_catalog import RIGHTS_RESERVED, LICENSE_TEXTS
from clickloom.llm.licenses import find_licenses, scan_licenses
from tests.helpers import get_executed_plan
from tests.llm.corpora import DOCS_SCHEMA, with_conflicting_columns

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def format_as_comment(content: str, width: int) -> str:
    return "\r\n".join(
        f" * {line}" for line in textwrap.wrap(content, width, break_long_words=False)
    )


def test_matches_reformatted_but_not_reworded_licenses(table):
    # The copyright holders are fictional.
    bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "b)")
        .replace("HOLDER", "OWNER")
    )
    cases = {
        "MIT License\n\nCopyright (c) 2031 Example Makers\n\n"
        + LICENSE_TEXTS["MIT"]: "MIT",
        "© Example\n"
        + LICENSE_TEXTS["MIT"]
        .upper()
        .replace("SUBLICENSE", "sub-licence")
        .replace(" AND ", " & "): "MIT",
        "Copyright The Example Authors\nAll rights reserved.\n" + bsd: "BSD-3-Clause",
        "# Copyright 2031 Example Inc. "
        + LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"): None,
        LICENSE_TEXTS["ISC"] + " Not for military use.": None,
    } | {
        format_as_comment(LICENSE_TEXTS[key], width): key
        for key in ("MIT", "ISC", "0BSD")
        for width in range(30, 90)
    }
    result_df = scan_licenses(table(DOCS_SCHEMA, *enumerate(cases)))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    assert [row.text_license for row in sorted(result_df.collect())] == list(
        cases.values()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="needs the licence texts that Debian systems carry",
)
def test_identifies_long_licenses_by_digest(table):
    apache, gpl, mpl = (
        (SYSTEM_LICENSES / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    # The copyright holder is fictional.
    cases = {
        apache.replace(
            "[yyyy] [name of copyright owner]", "2031 Example Makers"
        ): "Apache-2.0",
        apache[: apache.index("APPENDIX")].replace("License", "Licence"): "Apache-2.0",
        gpl.replace("https:", "http:").replace("\n", "\r\n# "): "GPL-3.0",
        mpl.upper(): "MPL-2.0",
        apache.replace("royalty-free", "paid"): None,
    }
    result_df = scan_licenses(table(DOCS_SCHEMA, *enumerate(cases)))
    assert [row.text_license for row in sorted(result_df.collect())] == list(
        cases.values()
    )


def test_detects_single_line_notices_and_handles_edge_cases(table):
    notices = "word " * 300_000
    notices += "\nReleased under the MIT Licence.\nAll rights reserved.\nLicensed under CC BY-NC 4.0."
    rows = [
        (1, notices),
        (2, "Not released under the MIT License."),
        (3, None),
        (4, " .\n"),
        (4, ""),
        (None, "x"),
    ]
    results = (
        scan_licenses(with_conflicting_columns(table(DOCS_SCHEMA, *rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.digest is None, row.licenses) for row in results] == [
        (None, False, []),
        (1, False, ["CC-BY-NC-4.0", RIGHTS_RESERVED, "MIT"]),
        (2, False, []),
        (3, True, []),
        (4, True, []),
    ]


def test_supports_custom_catalog_too_large_to_broadcast(table, large_tables):
    large_tables()
    catalog_df = table(
        "license_id string, text string",
        ("B", "Do as you like."),
        ("A", "do as you like"),
        ("C", None),
    )
    result_df = find_licenses(
        table(DOCS_SCHEMA, (1, "Intro\n\nDO AS YOU LIKE!"), (2, "")), catalog_df
    ).drop("text_digest")
    assert sorted(result_df.collect()) == [(1, 0, None), (1, 3, "A"), (2, 0, None)]
    assert scan_licenses(table(DOCS_SCHEMA), catalog_df).isEmpty()
