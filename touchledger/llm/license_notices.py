"""Notice templates for common licences, as published by their maintainers."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template with its licence's SPDX identifier and reuse category."""

    license: str
    category: str
    text: str


PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# SPDX identifier -> category, followed by short notices and standard headers.
_NOTICE_TEMPLATES = {
    "MIT": (
        PERMISSIVE,
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    "Apache-2.0": (
        PERMISSIVE,
        "under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": (PERMISSIVE, "under the BSD 2-Clause License", _BSD_CLAUSES),
    "BSD-3-Clause": (
        PERMISSIVE,
        "under the BSD 3-Clause License",
        f"""{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    "ISC": (
        PERMISSIVE,
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "MPL-2.0": (
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    "LicenseRef-All-Rights-Reserved": (RESTRICTED, "All rights reserved."),
}

# GNU licences: SPDX identifier -> (title, version).
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons 4.0 licences: code -> (title, category).
_CREATIVE_COMMONS = {
    "BY": ("Attribution", PERMISSIVE),
    "BY-SA": ("Attribution-ShareAlike", COPYLEFT),
    "BY-ND": ("Attribution-NoDerivatives", RESTRICTED),
    "BY-NC": ("Attribution-NonCommercial", RESTRICTED),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", RESTRICTED),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", RESTRICTED),
}


def common_notices() -> list[Notice]:
    """Return the built-in catalogue. Scans accept any notice list, including full licence texts."""
    templates = dict(_NOTICE_TEMPLATES)
    for spdx_id, (title, version) in _GNU.items():
        templates[spdx_id] = (
            COPYLEFT,
            f"{title}, version {version}",
            f"""you can redistribute it and/or modify it under the terms of the {title} as published
            by the Free Software Foundation, either version {version} of the License""",
        )
    for spdx_id in templates:
        templates[spdx_id] += (f"SPDX-License-Identifier: {spdx_id}",)
    # Matching ignores punctuation, so these short forms also match the SPDX tags.
    for code, (title, category) in _CREATIVE_COMMONS.items():
        templates[f"CC-{code}-4.0"] = (
            category,
            f"CC {code} 4.0",
            f"Creative Commons {title} 4.0",
        )
    return [
        Notice(spdx_id, category, text)
        for spdx_id, (category, *texts) in templates.items()
        for text in texts
    ]
