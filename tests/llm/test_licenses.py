"""Tests for license detection and inheritance from the nearest license file. Copyright holders are fictional."""

import random

import pyarrow as pa
import pytest

from tests.support import NO_BROADCAST, sort_rows, collect_sorted_rows
from tillwise.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from tillwise.llm.licenses import LicenseMatcher, scan_licenses

FILES_SCHEMA = "doc_id long, path string, text string"
NOTICES = {
    "MIT": "Released under the MIT licence.",
    "Apache-2.0": '/* Licensed under the Apache License,\n * Version 2.0 (the "License"); */',
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": """# Frob is free software; you can redistribute it and/or modify it under the terms of the GNU General
        # Public License as published by the Free Software Foundation; either version 2 of the License, or
        # (at your option) any later version.""",
    "LGPL-2.1": "// SPDX-License-Identifier: LGPL-2.1-or-later",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "BSD-3-Clause": "Copyright 2001 Ada Example. All rights reserved. Use is governed by the BSD 3-Clause License.",
    ALL_RIGHTS_RESERVED: "© Ada Example. All rights reserved.",
    None: "The MIT campus is where I got my driving license, version 2 of it. No rights were reserved at all.",
}


def identify_licenses(*texts: str) -> list:
    return LicenseMatcher().identify_all(pa.array(texts)).flatten()[0].to_pylist()


@pytest.mark.parametrize("name", NOTICES)
def test_detects_standalone_and_embedded_notices(name):
    filler = "some ordinary words of prose\n" * 5000
    assert identify_licenses(NOTICES[name], f"{filler}{NOTICES[name]} {filler}") == [
        name,
        name,
    ]


def test_each_template_matches_its_own_license():
    names, texts = zip(*TEMPLATES)
    assert identify_licenses(*texts) == list(names)


def test_reworded_license_is_a_fuzzy_match():
    clauses = dict(TEMPLATES)["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets Ltd"
    )
    name, similarity = LicenseMatcher().identify(
        clauses.replace("Redistributions", "\n 1. Redistributions")
    )
    assert name == "BSD-3-Clause" and 0.8 < similarity < 1


def test_detects_notices_delimited_by_non_letters():
    texts = [
        "Released under the _MIT License_.",
        "see 2MIT_LICENSE_TEXT",
        "__All rights reserved__",
    ]
    assert identify_licenses(*texts) == ["MIT", "MIT", ALL_RIGHTS_RESERVED]


def test_identify_all_handles_sliced_arrays():
    texts = pa.array(["🍜" * 500, *NOTICES.values()])
    assert LicenseMatcher().identify_all(texts[1:]).flatten()[0].to_pylist() == list(
        NOTICES
    )


def test_anchor_search_matches_brute_force():
    class BruteForceMatcher(LicenseMatcher):
        def _places(self, tokens):
            return [
                (index, start)
                for index in range(len(TEMPLATES))
                for start in range(len(tokens))
            ]

    # Deliberately corrupt the notices with synthetic word-level edits.
    rng, texts = random.Random(2), []
    for _, template in TEMPLATES[-13:] * 3 + TEMPLATES[:40]:
        words = template.split()
        for _ in range(1 + len(words) // 15):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["frob"] * rng.randint(
                0, 1
            )
        texts.append(" ".join(["see", *words, "for details"]))
    actual = LicenseMatcher().identify_all(pa.array(texts)).to_pylist()
    assert [row and tuple(row.values()) for row in actual] == list(
        map(BruteForceMatcher()._finding, texts)
    )


def test_all_licenses_in_multi_license_file_are_listed_and_inherited(spark):
    names = ["MIT", "GPL-2.0", "CC-BY-NC-SA-4.0", ALL_RIGHTS_RESERVED]
    rows = [
        (1, "a/LICENSE", "\n".join(NOTICES[name] for name in names * 2)),
        (2, "a/b/c.py", ""),
    ]
    rows += [(3, "a/d.py", NOTICES["AGPL-3.0"]), (4, "e.py", "")]
    assert collect_sorted_rows(
        scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA)),
        "doc_id",
        "license",
        "licenses",
    ) == [
        (1, "MIT", names),
        (2, "MIT", names),
        (3, "AGPL-3.0", ["AGPL-3.0"]),
        (4, None, []),
    ]


def test_inheritance_matches_parent_directory_traversal(spark, settings):
    settings(NO_BROADCAST)
    rng = random.Random(1)
    folders = [
        "/".join(rng.choices(["a", "ab", "b"], k=rng.randint(1, 5))) for _ in range(300)
    ]
    license_by_path = {
        f"{folder}/LICENSE.md": rng.choice(["MIT", "GPL-3.0", None])
        for folder in folders[:25]
    }
    license_by_path |= {
        f"{folder}/{n}.py": rng.choice(["Apache-2.0", None, None])
        for n, folder in enumerate(folders)
    }

    def resolve_license(path: str) -> tuple:
        if license_by_path[path]:
            return path, license_by_path[path], "own", path
        for depth in range(path.count("/"), 0, -1):
            if license_by_path.get(
                license_path := "/".join([*path.split("/")[:depth], "LICENSE.md"])
            ):
                return path, license_by_path[license_path], "inherited", license_path
        return path, None, "none", None

    files = spark.createDataFrame(
        [
            (n, path, NOTICES[name])
            for n, (path, name) in enumerate(license_by_path.items())
        ],
        FILES_SCHEMA,
    )
    assert collect_sorted_rows(
        scan_licenses(files), "path", "license", "origin", "source_path"
    ) == sort_rows(map(resolve_license, license_by_path))


def test_edge_case_rows(spark):
    rows = [
        (1, "LICENSE", NOTICES["MIT"]),
        (2, "/x//COPYING", NOTICES["GPL-3.0"]),
        (3, "x/LICENSE", NOTICES["Apache-2.0"]),
    ]
    rows += [
        (4, "x/y/z", None),
        (4, "x/y/z", None),
        (5, None, ""),
        (6, None, NOTICES["MIT"]),
        (None, "", ""),
    ]
    rows += [(7, "w/license.py", NOTICES["GPL-3.0"]), (8, "w/other.py", "")]
    files = spark.createDataFrame(rows, FILES_SCHEMA).selectExpr(
        "*", "'other' AS license", "0 AS folder", "0 AS own"
    )
    assert collect_sorted_rows(
        scan_licenses(files).filter("origin <> 'own'"), "doc_id", "license"
    ) == [
        (4, "Apache-2.0"),
        (4, "Apache-2.0"),
        (5, None),
        (8, "MIT"),
        (None, "MIT"),
    ]
    assert scan_licenses(files.limit(0)).collect() == []
