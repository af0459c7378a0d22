"""Templates for common public licence notices, keyed by SPDX identifier where one exists.

Each template is a licence name or a distinctive excerpt. Matching ignores case and punctuation.
"""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

_NOTICES = {
    "All-Rights-Reserved": ["All rights reserved"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ],
    "MIT": [
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}


def _build_templates() -> list[tuple[str, str]]:
    templates = [(name, text) for name, texts in _NOTICES.items() for text in texts]
    for name, (title, version) in _GNU_LICENSES.items():
        grant = f"{title} as published by the Free Software Foundation, either version {version}"
        templates += [(name, f"{title}, version {version}"), (name, grant)]
    for kind in _CREATIVE_COMMONS_KINDS:
        title = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in kind.split("-"))
        for version in _CREATIVE_COMMONS_VERSIONS:
            aliases = (f"CC {kind} {version}", f"Creative Commons {title} {version}")
            templates += [(f"CC-{kind}-{version}", alias) for alias in aliases]
    spdx_ids = sorted({*_NOTICES, *_GNU_LICENSES} - {"All-Rights-Reserved"})
    return templates + [(name, f"SPDX-License-Identifier: {name}") for name in spdx_ids]


TEMPLATES = _build_templates()
