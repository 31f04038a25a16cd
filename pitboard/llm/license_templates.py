"""Text templates used by the license scanner."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice to match. A match must include every word in ``required``."""

    license: str
    text: str
    required: str = ""


NOTICE_VERBS = ("licensed", "released", "distributed")

# (SPDX identifier, name used in notices, required words that distinguish it from similar licenses)
NOTICE_NAMES = (
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    ("EPL-2.0", "the Eclipse Public License 2.0", "Eclipse 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General 3"),
    ("ISC", "the ISC License", "ISC"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("MIT", "the MIT License", "MIT"),
    ("MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2"),
)

# The conditions that Creative Commons licenses add to attribution, and their valid combinations.
CC_CONDITIONS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CC_VARIANTS = ((), ("NC",), ("ND",), ("SA",), ("NC", "ND"), ("NC", "SA"))

# Clauses that identify a license when it is quoted rather than named.
CLAUSES = (
    Template("All-Rights-Reserved", "All rights reserved."),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Licenses that use the standard Free Software Foundation file header.
GNU_LICENSES = (
    ("AGPL", "Affero General", "3"),
    ("GPL", "General", "2"),
    ("GPL", "General", "3"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3"),
)


def build_standard_templates() -> list[Template]:
    """Build templates for the notices, file headers and opening clauses of common licenses."""
    notice_names = list(NOTICE_NAMES)
    for variant in CC_VARIANTS:
        short_name = "-".join(["BY", *variant])
        long_name = "-".join(["Attribution", *map(CC_CONDITIONS.get, variant)])
        notice_names += [
            (f"CC-{short_name}-4.0", f"CC {short_name} 4.0", f"CC {short_name} 4"),
            (
                f"CC-{short_name}-4.0",
                f"a Creative Commons {long_name} 4.0 International",
                f"{long_name} 4",
            ),
        ]
    notices = [
        Template(spdx_id, f"{verb} under {name}", required)
        for spdx_id, name, required in notice_names
        for verb in NOTICE_VERBS
    ]
    headers = [
        Template(
            f"{family}-{float(version)}",
            f"under the terms of the GNU {kind} Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
            f"{kind} {version}",
        )
        for family, kind, version in GNU_LICENSES
    ]
    return [*notices, *headers, *CLAUSES]


def read_templates(directory: str) -> list[Template]:
    """Read one template per ``<license>.txt`` in a local directory, e.g. the SPDX license texts."""
    paths = sorted(Path(directory).glob("*.txt"))
    return [Template(path.stem, path.read_text(encoding="utf-8")) for path in paths]
