"""Text templates for the names and grant clauses of well-known licences."""

from __future__ import annotations

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"
CATEGORIES_BY_STRICTNESS = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    COPYLEFT,
    RESTRICTED,
    PROPRIETARY,
)


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


def _build_templates(license: str, category: str, *texts: str) -> list[LicenseTemplate]:
    return [LicenseTemplate(license, category, text) for text in texts]


def _gnu_templates(short_name: str, name: str, version: str) -> list[LicenseTemplate]:
    return _build_templates(
        f"{short_name}-{float(version)}",
        COPYLEFT,
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"under the GNU {short_name} v{version}",
        f"you can redistribute it and/or modify it under the terms of the GNU {name} as published"
        f" by the Free Software Foundation, either version {version} of the License, or (at your"
        " option) any later version.",
    )


def _creative_commons_templates(
    code: str, name: str, category: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{code}-{version}", category, text)
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ]


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)

# Each licence's SPDX identifier, category, common names and opening text.
_NOTICES = [
    *_build_templates(
        "MIT",
        PERMISSIVE,
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    *_build_templates(
        "Apache-2.0",
        PERMISSIVE,
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    *_build_templates("BSD-2-Clause", PERMISSIVE, "BSD 2-Clause", _BSD_TERMS),
    *_build_templates(
        "BSD-3-Clause",
        PERMISSIVE,
        "BSD 3-Clause",
        f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    *_build_templates(
        "ISC",
        PERMISSIVE,
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    *_gnu_templates("GPL", "General Public License", "2"),
    *_gnu_templates("GPL", "General Public License", "3"),
    *_gnu_templates("LGPL", "Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL", "Lesser General Public License", "3"),
    *_gnu_templates("AGPL", "Affero General Public License", "3"),
    *_build_templates(
        "MPL-2.0",
        COPYLEFT,
        "Mozilla Public License 2.0",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    *_creative_commons_templates("BY", "Attribution", PERMISSIVE),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED
    ),
    *_build_templates("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0"),
    *_build_templates(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
]

TEMPLATES = (
    *_NOTICES,
    *(
        LicenseTemplate(license, category, f"SPDX-License-Identifier: {license}")
        for license, category in dict.fromkeys(notice[:2] for notice in _NOTICES)
    ),
    LicenseTemplate("All-Rights-Reserved", PROPRIETARY, "All rights reserved"),
)
