"""Test notices use the public wording of each licence with fictional copyright holders."""

from __future__ import annotations

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    table,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.licences import scan_licences

MIT = """/*
 * Copyright (c) 2020 Example Inc. All rights reserved.
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software.
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
 */"""
BSD = [
    "# Redistribution and use in source and binary forms, with or without\n# modification, are "
    "permitted provided that the following conditions are met:",
    "# 1. Redistributions of source code must retain the above copyright notice.",
    "# 2. Redistributions in binary form must reproduce the above copyright notice.",
    "# 3. Neither the name of Example Inc. nor the names of its contributors may\n# be used to "
    "endorse or promote products derived from this software.",
]
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version 2 of
the License, or (at your option) any later version."""

ONE_LINE_CASES = {
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "Released under the MIT License.": ("MIT", "permissive"),
    "All rights reserved.": ("LicenseRef-All-Rights-Reserved", "reserved"),
}
CASES = ONE_LINE_CASES | {
    MIT: ("MIT", "permissive"),
    "\n".join(BSD): ("BSD-3-Clause", "permissive"),
    "\n".join(BSD[:3]): ("BSD-2-Clause", "permissive"),
    "\n".join(BSD[2::-1]): (None, "unrecognised"),
    "\n".join([*BSD[:2], prose(50, 0), BSD[2]]): (None, "unrecognised"),
    GPL: ("GPL-2.0-or-later", "copyleft"),
    GPL
    + " As a special exception, you may link it.": (
        "GPL-2.0-or-later WITH exception",
        "weak-copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later\r\nint x;": (
        "LGPL-2.1-or-later",
        "weak-copyleft",
    ),
    "Distributed under the GPLv3": ("GPL-3.0-only", "copyleft"),
    "menu | home\nText is available under the Creative Commons Attribution-ShareAlike Licence": (
        "CC-BY-SA",
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        "MPL-2.0",
        "weak-copyleft",
    ),
    "Licensed under the Example Community License.": (
        "LicenseRef-Unknown",
        "unrecognised",
    ),
    "Released under the MIT License. Images are licensed under CC BY-ND 3.0.": (
        "CC-BY-ND-3.0",
        "restricted",
    ),
    "See the NOTICE file.  The ASF licenses this file\n * to You under the Apache License, "
    "Version 2.0": ("Apache-2.0", "permissive"),
    "// Use of this source code is governed by a BSD-style\n// license.": (
        "BSD",
        "permissive",
    ),
    "Except where otherwise noted, content on this site is licensed under a Creative Commons "
    "Attribution 4.0 International license.": ("CC-BY-4.0", "permissive"),
    "Copyright (c) 2019-2021 Example Inc., licensed under the MPL 2.0": (
        "MPL-2.0",
        "weak-copyleft",
    ),
    "Permission is granted to anyone to use this software for any purpose,\nincluding commercial "
    "applications:\n1. The origin of this software must not be misrepresented.": (
        "Zlib",
        "permissive",
    ),
    "Permission is hereby granted, free of charge, to any person or organization\nobtaining a "
    "copy of the software.": ("BSL-1.0", "permissive"),
    "Copyright 2020 Example Inc., not licensed under the MIT License.": (None, "none"),
    "This file is not licensed under the MIT License.": (None, "none"),
    "Released under mitigating circumstances, they kept their driving licence.": (
        None,
        "none",
    ),
}


def test_classifies_licence_notices(spark):
    results = collect_by_id(scan_licences(make_corpus(spark, CASES)), "text")
    assert {
        text: (row.licence, row.licence_family) for text, row in results.items()
    } == CASES
    assert results[MIT].licences == ["LicenseRef-All-Rights-Reserved", "MIT"]
    expected_sentences = [
        "all-rights-reserved",
        "mit-permission",
        "mit-notice",
        "as-is",
    ]
    assert results[MIT].licence_sentences == expected_sentences


def test_detects_all_licences_in_multi_licence_notices(spark):
    expected = {
        "SPDX-License-Identifier: (MIT AND GPL-3.0-only)": ["MIT", "GPL-3.0-only"],
        "SPDX-License-Identifier: GPL-2.0-or-later OR MIT": ["GPL-2.0-or-later", "MIT"],
        "License: GPL-2.0-only WITH Linux-syscall-note OR ISC": ["GPL-2.0-only", "ISC"],
        "Dual licensed under the MIT and\nGPL licenses.": ["MIT", "GPL"],
        "Licensed under the MIT License, the ISC License or the GPLv2": [
            "MIT",
            "ISC",
            "GPL-2.0-only",
        ],
        "Released under the GPL\nMIT students and staff wrote it.": ["GPL"],
        "Released under the GPL and not the MIT License.": ["GPL"],
    }
    results = collect_by_id(
        scan_licences(make_corpus(spark, [*expected, "Harvard\n\nand MIT. And MIT"])),
        "text",
    )
    assert {
        text: row.licences for text, row in results.items() if row.licences
    } == expected
    assert {results[text].licence_family for text in expected} == {"copyleft"}


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    long_texts = [
        prose(100_000, 0) + "\nLicense: ISC",
        "this " * 100_000,
        " \n" * 100_000,
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [(None, text) for text in [*EDGE_CASE_TEXTS, *long_texts, long_texts[0]]],
        )
    )
    scanned = scan_licences(docs.withColumn("licences", docs.text))
    assert [row.licences for row in scanned.collect()] == [
        *[[]] * 6,
        ["ISC"],
        [],
        [],
        ["ISC"],
    ]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
    assert scan_licences(make_corpus(spark, [])).count() == 0


def test_sample_licences_match_exact_line_search(spark, sample, sample_rows):
    results = collect_by_id(queries.document_licences(spark, sample))
    expected = {
        row["doc_id"]: {
            ONE_LINE_CASES[line][0]
            for line in ONE_LINE_CASES.keys() & row["text"].split("\n")
        }
        for row in sample_rows("documents")
    }
    assert {i: set(row.licences) for i, row in results.items()} == expected
    assert sum(map(len, expected.values())) > 10
