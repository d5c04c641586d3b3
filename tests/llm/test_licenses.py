import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from railtally.llm import license_catalog, licenses
from railtally.llm.license_catalog import ALL_RIGHTS_RESERVED, TEXTS
from tests.builders import table
from tests.llm.corpus import documents, prose, docs_with_edge_case_ids
from tests.support import assert_rows

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def test_matches_reformatted_licenses_but_not_modified_terms(spark):
    # The copyright holders are fictional.
    reformatted_mit = textwrap.indent(
        textwrap.fill(TEXTS["MIT"].replace("sublicense", "sub-licence"), 40), " * "
    )
    reformatted_bsd = (
        TEXTS["BSD-3-Clause"].upper().replace("HOLDER", "OWNER").replace(" AND ", " & ")
    )
    notices = "Licenced under CC BY-NC 4.0.\nAll rights reserved"
    wrapped_notice = (
        "This work is licensed under the GNU\nGeneral Public License, version 3."
    )
    cases = {
        1: (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 Ann Example\r\n{reformatted_mit}",
            "MIT",
            ["MIT"],
        ),
        2: (
            f"# © 1999 Example Ltd\nAll rights reserved.\n{reformatted_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        3: (
            TEXTS["ISC"].replace("above copyright", "above\ncopyright"),
            "ISC",
            ["ISC"],
        ),
        4: (
            TEXTS["Apache-2.0"].replace("http:", "https:").replace('"', "”"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        5: (TEXTS["MIT"].replace("free of charge", "for a fee"), None, []),
        6: (TEXTS["MIT"] + " Not for commercial use.", None, []),
        7: (
            f"{prose(1, 100_000)}\n{notices}",
            None,
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        8: (f"Hello\n\n{wrapped_notice}\n\nBye", None, ["GPL-3.0"]),
        9: ("This is not released under the MIT License.", None, []),
        10: (None, None, []),
        11: ("Copyright 2020 Ann Example", None, []),
    }
    docs = docs_with_edge_case_ids({doc_id: case[0] for doc_id, case in cases.items()})
    actual = licenses.scan_licenses(docs, license_catalog.builtin_catalog(spark)).drop(
        "digest"
    )
    assert_rows(actual, [(doc_id, *case[1:]) for doc_id, case in cases.items()])


def test_catalog_loads_from_files_and_tolerates_duplicates_and_nulls(spark, tmp_path):
    # A fictional license.
    (tmp_path / "Own-1.0.txt").write_text(
        "Copyright <year> <owner>\nDo as you please,\nbut favour trains."
    )
    edge_case_rows = [
        ("Twin", "do as you please but favor trains"),
        ("A", None),
        (None, "x"),
    ]
    catalog = license_catalog.read_catalog(spark, str(tmp_path)).union(
        table(license_catalog.CATALOG_SCHEMA, edge_case_rows)
    )
    actual = licenses.scan_licenses(
        documents([(1, "DO AS YOU PLEASE - but favor trains!"), (2, None)]), catalog
    )
    digests = [
        sha256(text).hexdigest() for text in (b"doasyoupleasebutfavortrains", b"")
    ]
    assert_rows(
        actual, [(1, digests[0], "Own-1.0", ["Own-1.0"]), (2, digests[1], None, [])]
    )
    assert licenses.scan_licenses(documents([]), catalog.limit(0)).collect() == []


def test_matching_ignores_bullets_and_copyright_holder_name(spark):
    # The copyright holder is fictional.
    bsd_with_holder = TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example\n * Rail, Inc."
    )
    bsd_with_holder = bsd_with_holder.replace(
        "THE COPYRIGHT HOLDERS", "EXAMPLE RAIL"
    ).replace("THE COPYRIGHT HOLDER", "EXAMPLE RAIL")
    cases = [
        (bsd_with_holder, "BSD-3-Clause"),
        (
            bsd_with_holder.replace("1.", "-").replace("2.", "-").replace("3.", "-"),
            "BSD-3-Clause",
        ),
        (TEXTS["MIT"].replace("THE AUTHORS OR", "EXAMPLE RAIL OR ITS"), "MIT"),
        (bsd_with_holder.replace("without specific", "with or without"), None),
        (bsd_with_holder.replace("IN NO EVENT", "IN ANY EVENT"), None),
        (bsd_with_holder.replace("Rail, Inc.", prose("more than a name", 30)), None),
        ("liable " + "in no event shall " * 20_000, None),
    ]
    docs = documents(enumerate(text for text, _ in cases))
    actual = licenses.scan_licenses(docs, license_catalog.builtin_catalog(spark))
    assert_rows(
        actual.select("doc_id", "license_id"),
        enumerate(license_id for _, license_id in cases),
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the licence texts that Debian ships"
)
def test_builtin_digests_match_published_license_texts(spark):
    full_texts = [
        path.read_text(encoding="utf-8") for path in SYSTEM_LICENSES_DIR.iterdir()
    ]
    split_texts = [text.partition("END OF TERMS AND CONDITIONS") for text in full_texts]
    texts = sorted(
        {
            "".join(parts[:n_parts]).upper().replace("\n", "\r\n# ")
            for parts in split_texts
            for n_parts in (1, 2, 3)
        }
    )
    empty_catalog = table(license_catalog.CATALOG_SCHEMA, [])
    actual = licenses.scan_licenses(
        documents(enumerate(texts)),
        empty_catalog,
        license_catalog.builtin_digests(spark),
    )
    assert_rows(
        actual.select("license_id", "digest").dropna().distinct(),
        license_catalog.DIGESTS,
    )
