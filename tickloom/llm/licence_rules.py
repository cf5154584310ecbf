"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised text: lowercase words with single spaces and no
punctuation, so "Version 2.0" becomes "version 2 0". Their wording comes from the licences' own
public notices, and licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
FAMILIES = ("restricted", "copyleft", "weak-copyleft", "permissive", "public-domain")

# Fallback families, used only when a document has no recognised licence grant.
RESERVED = "reserved"
UNRECOGNISED = "unrecognised"
NOTHING = "none"


class LicenceRule(NamedTuple):
    """A licence, its family, and its ordered sentence ids; a trailing `?` marks one as optional."""

    licence: str
    family: str
    sentences: str


def _up_to_n_words(max_words: int) -> str:
    return rf"(?:\S+ ){{0,{max_words}}}?"


# Optional prefix of a sentence that grants a licence.
PREAMBLE = (
    rf"(?:(?:(?:except|unless) (?:where |as )?otherwise|(?:copyright |c )++\d{{4}}) "
    rf"{_up_to_n_words(8)}(?<!\bnot\s)(?<!\blonger\s))?"
)

# Matches grant phrases, from "This work is licensed under the terms of the" to a bare "License:".
GRANT = (
    rf"(?:{PREAMBLE}(?:(?:this|these|the|all|it) {_up_to_n_words(5)}(?:is|are) |\S+ (?:is|are) )?"
    r"(?:(?:dual )?licensed|released|distributed|published|provided|(?:made )?available) under "
    r"(?:the terms of )?(?:either (?:of )?|both )?(?:the |an? )?"
    r"|the \S+ licenses this file to you under the "
    r"|use of this source code is governed by (?:the |an? )?"
    r"|(?:spdx license identifier|license) )"
)

# Separator between two licences in one sentence, as in "GPL-2.0-only OR MIT". Normalisation strips
# commas, so a list continues only if a conjunction follows later on the same line.
CONJUNCTION = (
    rf"(?: only)?(?: licenses?)?(?: with {_up_to_n_words(4)}\S+)? (?:and or |and |or )?"
    r"(?:at your option )?(?:under )?(?:the )?"
)
LIST_CONTINUATION = r"(?=[^\n]{0,80}? (?:and|or)\b)"

VERSION = r"(?:version |v ?)?"
FREE_SOFTWARE = (
    rf"{_up_to_n_words(4)}is free software you can redistribute it and or modify it "
    r"under the terms of the "
)

# Licences that a single sentence can grant by name.
NAMED_LICENCES = {
    "Apache-2.0": (
        "permissive",
        rf"apache (?:software )?(?:license )?{VERSION}2(?: 0)?",
    ),
    "MIT": ("permissive", r"mit(?: license)?"),
    "BSD-3-Clause": (
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|revised|modified) bsd)",
    ),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD": ("permissive", r"bsd(?: style)?"),
    "ISC": ("permissive", r"isc(?: license)?"),
    "Zlib": ("permissive", r"zlib(?: license)?"),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl 1 0)"),
    "MPL-2.0": ("weak-copyleft", rf"(?:mozilla public license|mpl) {VERSION}2(?: 0)?"),
    "EPL-2.0": ("weak-copyleft", rf"(?:eclipse public license|epl) {VERSION}2(?: 0)?"),
    "CC0-1.0": (
        "public-domain",
        r"(?:creative commons zero|(?:creative commons )?cc0)",
    ),
    "Unlicense": ("public-domain", r"unlicense"),
}

# GNU licences: family, name pattern and published versions.
GNU_LICENCES = {
    "AGPL": ("copyleft", r"affero general public license|agpl", ("3.0",)),
    "LGPL": (
        "weak-copyleft",
        r"(?:lesser|library) general public license|lgpl",
        ("2.1", "2.0", "3.0"),
    ),
    "GPL": ("copyleft", r"general public license|gpl", ("2.0", "3.0")),
}

# Creative Commons licences, longer names first, and the patterns for their elements.
CC_LICENCES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
CC_VERSIONS = ("2.0", "3.0", "4.0")
CC_ELEMENTS = {
    "BY": r"(?:by|attribution)",
    "NC": r"(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv(?:ative)?s)",
    "SA": r"(?:sa|share ?alike)",
}

# Patterns for sentences from full licence texts and standard headers.
CLAUSES = {
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "as-is": rf"(?:the|this) software is provided {_up_to_n_words(12)}as is",
    "bsd-permission": r"redistribution and use in source and binary forms with or without "
    r"modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": rf"(?:neither )?the names? of {_up_to_n_words(20)}"
    r"be used to endorse or promote",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose "
    r"including commercial applications",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "boost-permission": r"permission is hereby granted free of charge to any person or "
    r"organization obtaining a copy",
    "mpl-header": r"this source code form is subject to the terms of the mozilla public license "
    r"v 2 0",
    "unlicense-header": r"this is free and unencumbered software released into the public domain",
    "public-domain": rf"this {_up_to_n_words(3)}(?:is|has been) (?:in|placed in|released into|"
    r"dedicated to) the public domain",
    "linking-exception": r"as a special exception",
    "commons-clause": r"commons clause license condition",
    "all-rights-reserved": rf"(?:(?:copyright|c) {_up_to_n_words(12)})?all rights reserved",
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"


def _build_licence_patterns() -> dict[str, tuple[str, str]]:
    """Map each licence id to its family and name pattern, with more specific names first."""
    patterns = dict(NAMED_LICENCES)
    for base_id, (family, name_pattern, versions) in GNU_LICENCES.items():
        title = rf"(?:gnu )?(?:{name_pattern})"
        publisher = r"(?: as published by the free software foundation)?(?: either)?"
        or_later = r"(?: of the license)? or (?:at your option )?(?:any )?later"
        for version in versions:
            versioned = rf"{title}{publisher} ?{VERSION}{_version_pattern(version)}"
            patterns[f"{base_id}-{version}-or-later"] = family, versioned + or_later
            patterns[f"{base_id}-{version}-only"] = family, versioned
        patterns[base_id] = family, title
    for elements, family in CC_LICENCES.items():
        parts = [r"(?:cc|creative commons)", *map(CC_ELEMENTS.get, elements.split("-"))]
        for version in CC_VERSIONS:
            patterns[f"CC-{elements}-{version}"] = family, " ".join(
                [*parts, _version_pattern(version)]
            )
        patterns[f"CC-{elements}"] = family, " ".join(parts)
    return patterns


LICENCE_PATTERNS = _build_licence_patterns()

# A grant sentence is one of these openings followed by a licence name. Its id is `grant-<name>`.
GRANT_OPENING = f"(?:{GRANT}|{FREE_SOFTWARE})"
GRANT_CLAUSES = {
    f"grant-{name}": pattern for name, (_, pattern) in LICENCE_PATTERNS.items()
} | {"grant-other": rf"(?:the|an?) {_up_to_n_words(6)}license"}

# The first matching rule consumes its sentences, so a longer rule must precede any it contains.
BSD_COMMON_CLAUSES = "all-rights-reserved? bsd-permission bsd-source bsd-binary"
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{BSD_COMMON_CLAUSES} bsd-advertising bsd-endorsement as-is?",
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", f"{BSD_COMMON_CLAUSES} bsd-endorsement as-is?"
    ),
    LicenceRule("BSD-2-Clause", "permissive", f"{BSD_COMMON_CLAUSES} as-is?"),
    LicenceRule("MIT", "permissive", "mit-permission mit-notice as-is?"),
    LicenceRule("MIT-0", "permissive", "mit-permission as-is"),
    LicenceRule("ISC", "permissive", "isc-permission as-is?"),
    LicenceRule("Zlib", "permissive", "zlib-permission zlib-origin"),
    LicenceRule("BSL-1.0", "permissive", "boost-permission"),
    LicenceRule("MPL-2.0", "weak-copyleft", "mpl-header"),
    LicenceRule("Unlicense", "public-domain", "unlicense-header"),
    LicenceRule(
        "Apache-2.0 WITH Commons-Clause",
        "restricted",
        "grant-Apache-2.0 commons-clause",
    ),
    *(
        LicenceRule(
            f"{name} WITH exception", "weak-copyleft", f"grant-{name} linking-exception"
        )
        for name in LICENCE_PATTERNS
        if name.startswith("GPL-")
    ),
    *(
        LicenceRule(name, family, f"grant-{name}")
        for name, (family, _) in LICENCE_PATTERNS.items()
    ),
    LicenceRule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    LicenceRule("LicenseRef-Unknown", UNRECOGNISED, "grant-other"),
    LicenceRule("LicenseRef-All-Rights-Reserved", RESERVED, "all-rights-reserved"),
)
