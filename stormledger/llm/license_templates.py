"""Text templates for common licenses and license notices, keyed by SPDX identifier.

Words in braces distinguish a license from similar ones and must match. Other words only contribute to coverage.
The ``license_texts`` directory contains full license texts, each in a file named after its identifier.
"""

import string
from collections.abc import Iterator
from importlib import resources

Template = tuple[str, str]

# License name variants used in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the {MIT} License"],
    "ISC": ["the {ISC} License"],
    "Apache-2.0": ["the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"],
    "BSD-2-Clause": ["the {BSD 2}-Clause License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2}.0"],
    "CC0-1.0": ["{CC0} 1.0"],
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
)

# GNU license titles and versions.
_GNU_LICENSES = {
    "GPL-2.0": ("{GNU General} Public License", "{2}"),
    "GPL-3.0": ("{GNU General} Public License", "{3}"),
    "LGPL-2.1": ("{GNU Lesser} General Public License", "{2.1}"),
    "LGPL-3.0": ("{GNU Lesser} General Public License", "{3}"),
    "AGPL-3.0": ("{GNU Affero} General Public License", "{3}"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
    %s as published by the Free Software Foundation, either version %s of the License"""

# Creative Commons conditions, with the supported combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = (3, 4)

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse} or promote products derived from this software without specific prior written permission."""

# License grants and standard headers.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "Apache-2.0": """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"{_BSD_TERMS} {_BSD_ENDORSEMENT}",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and {unencumbered} software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
    DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE."""

# Disclaimers appended to the grants to form the full text of the short licenses.
_DISCLAIMERS = {
    "MIT": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
        OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
}


def iter_full_license_texts() -> Iterator[Template]:
    """Yield ``(license_id, text)`` for each license whose full text is available."""
    yield from (
        (license_id, f"{_LICENSE_TEXTS[license_id]} {disclaimer}")
        for license_id, disclaimer in _DISCLAIMERS.items()
    )
    for file in sorted(
        (resources.files(__package__) / "license_texts").iterdir(),
        key=lambda file: file.name,
    ):
        yield file.name.removesuffix(".txt"), file.read_text("utf-8").strip(
            string.whitespace + string.punctuation
        )


def iter_standard_templates() -> Iterator[Template]:
    """Yield ``(license_id, text)`` for each built-in license text, header, one-line notice and SPDX tag."""
    names_by_license = dict(_LICENSE_NAMES)
    for license_id, (title, version) in _GNU_LICENSES.items():
        names_by_license[license_id] = [f"the {title}, version {version}"]
        yield license_id, _GNU_HEADER % (title, version)
    for combination in _CC_COMBINATIONS:
        conditions = "-".join(_CC_CONDITIONS[code] for code in combination.split("-"))
        for version in _CC_VERSIONS:
            short_name = f"{{CC {combination} {version}}}.0"
            long_name = f"a Creative Commons {{{conditions} {version}}}.0 License"
            names_by_license[f"CC-{combination}-{version}.0"] = [short_name, long_name]

    yield from _LICENSE_TEXTS.items()
    yield from iter_full_license_texts()
    for license_id, names in names_by_license.items():
        yield license_id, f"{{SPDX}}-License-Identifier: {{{license_id}}}"
        yield from (
            (license_id, f"{prefix} {name}")
            for prefix in _NOTICE_PREFIXES
            for name in names
        )
