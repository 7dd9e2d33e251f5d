"""Templates for the notices and grant clauses of common licences, using their officially published wording."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference ``text`` for a ``license``. A match must contain ``phrase``, which distinguishes similar licences."""

    license: str
    text: str
    phrase: str = ""


# Notice prefixes, and the licence names that can follow them, keyed by SPDX identifier.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
        "the GPLv2",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
        "the GPLv3",
    ),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
    "CC0-1.0": ("CC0 1.0",),
    "Unlicense": ("the Unlicense",),
}

# Creative Commons licence variants and the full names of their abbreviated terms.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_NAMES = {
    f"CC-{variant}-{version}": (
        f"CC {variant} {version}",
        f"a Creative Commons {'-'.join(_CC_TERMS[term] for term in variant.split('-'))} {version}",
    )
    for variant in _CC_VARIANTS
    for version in ("3.0", "4.0")
}

# The GNU file header template, and the name and version substituted for each licence.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} of the License, "
    "or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_CLAUSES = (
    Template("All-Rights-Reserved", "All rights reserved."),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
        "endorse or promote",
    ),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied.",
        "Apache License",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
)


def _build_standard_templates() -> tuple[Template, ...]:
    templates = list(_CLAUSES)
    for spdx_id, (variant, version) in _GNU_LICENSES.items():
        phrase = f"GNU {variant} Public License as published by the Free Software Foundation, either version {version}"
        templates.append(Template(spdx_id, _GNU_HEADER.format(phrase), phrase))
    for spdx_id, names in (_LICENSE_NAMES | _CC_NAMES).items():
        templates.append(
            Template(
                spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"Identifier: {spdx_id}"
            )
        )
        for name in names:
            phrase = name.removeprefix("the ").removeprefix("a ")
            templates += [
                Template(spdx_id, f"{prefix} {name}", phrase)
                for prefix in _NOTICE_PREFIXES
            ]
    return tuple(templates)


STANDARD_TEMPLATES = _build_standard_templates()
