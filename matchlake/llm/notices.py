"""Default licence notices for the licence scanner."""

from dataclasses import dataclass

# Licence categories, ordered from most to least restrictive.
TERMS = (
    "reserved",
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


@dataclass(frozen=True)
class Notice:
    """A notice's text (``wording``), the ``license`` it declares and its category (``terms``)."""

    license: str
    terms: str
    wording: str


def _build_creative_commons_notices() -> list[Notice]:
    variants = {
        "BY": ("Attribution", "permissive"),
        "BY-SA": ("Attribution-ShareAlike", "copyleft"),
        "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
        "BY-NC": ("Attribution-NonCommercial", "noncommercial"),
        "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "noncommercial"),
        "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "noncommercial"),
    }
    return [
        Notice(f"CC-{code}-{version}", terms, wording)
        for code, (name, terms) in variants.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
        for wording in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ]


def _build_gnu_notices() -> list[Notice]:
    variants = [
        ("GPL-2.0", "GNU General Public License", "2"),
        ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ]
    return [
        Notice(spdx_id, "copyleft", wording)
        for spdx_id, name, version in variants
        for wording in (
            f"under the {name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published"
            f" by the Free Software Foundation, either version {version} of the License",
        )
    ]


# Standard notices and grant clauses of other common licences, as officially published.
_OTHER_WORDINGS = {
    ("MIT", "permissive"): [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    ("Apache-2.0", "permissive"): [
        "under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    ("BSD-2-Clause", "permissive"): [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    ("BSD-3-Clause", "permissive"): [
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ],
    ("ISC", "permissive"): [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    ("MPL-2.0", "copyleft"): [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    ("Unlicense", "public_domain"): [
        "This is free and unencumbered software released into the public domain",
    ],
    ("CC0-1.0", "public_domain"): ["CC0 1.0 Universal"],
}

_LICENSE_NOTICES = [
    *(
        Notice(*license_info, wording)
        for license_info, wordings in _OTHER_WORDINGS.items()
        for wording in wordings
    ),
    *_build_gnu_notices(),
    *_build_creative_commons_notices(),
]

NOTICES = (
    *_LICENSE_NOTICES,
    *dict.fromkeys(
        Notice(
            notice.license, notice.terms, f"SPDX-License-Identifier: {notice.license}"
        )
        for notice in _LICENSE_NOTICES
    ),
    Notice("All-Rights-Reserved", "reserved", "All rights reserved"),
)
