"""Templates for matching common licences: short notices, standard headers and full texts."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from starloom.llm import license_texts

# Licence categories, ordered from most to least permissive.
TERMS = (
    "public_domain",
    "permissive",
    "share_alike",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class Template(NamedTuple):
    """A licence text variant. A match must contain every keyword in `marks`, such as a version."""

    license: str
    terms: str
    marks: str
    text: str


# (SPDX ID, terms, keywords that distinguish it from similar licences, name used in notices)
_LICENSE_NAMES = (
    ("CC0-1.0", "public_domain", "cc0", "CC0 1.0"),
    ("Unlicense", "public_domain", "unlicense", "the Unlicense"),
    ("MIT", "permissive", "mit", "the MIT License"),
    ("ISC", "permissive", "isc", "the ISC License"),
    ("BSD-2-Clause", "permissive", "bsd 2", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "bsd 3", "the BSD 3-Clause License"),
    ("Apache-2.0", "permissive", "apache 2", "the Apache License, Version 2.0"),
    ("Apache-2.0", "permissive", "apache 2", "the Apache License 2.0"),
    ("Apache-2.0", "permissive", "apache 2", "the Apache 2.0 License"),
    ("MPL-2.0", "share_alike", "mozilla 2", "the Mozilla Public License, Version 2.0"),
    (
        "LGPL-2.0",
        "share_alike",
        "library 2",
        "the GNU Library General Public License, version 2",
    ),
    (
        "LGPL-2.0",
        "share_alike",
        "lesser 2",
        "the GNU Lesser General Public License, version 2",
    ),
    (
        "LGPL-2.1",
        "share_alike",
        "lesser 2.1",
        "the GNU Lesser General Public License, version 2.1",
    ),
    (
        "LGPL-3.0",
        "share_alike",
        "lesser 3",
        "the GNU Lesser General Public License, version 3",
    ),
    ("GPL-2.0", "share_alike", "gnu 2", "the GNU General Public License, version 2"),
    ("GPL-3.0", "share_alike", "gnu 3", "the GNU General Public License, version 3"),
    (
        "AGPL-3.0",
        "share_alike",
        "affero 3",
        "the GNU Affero General Public License, version 3",
    ),
)
# Creative Commons licences as (code, terms, name).
_CC_LICENSES = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "share_alike", "Attribution-ShareAlike"),
    ("BY-ND", "no_derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non_commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("3.0", "4.0")
# Alternative spellings, which would otherwise be ignored and match a more permissive licence.
_CC_SPELLINGS = {
    "NonCommercial": ("Non Commercial",),
    "ShareAlike": ("Share Alike",),
    "NoDerivatives": ("NoDerivs", "No Derivs", "No Derivatives", "No Derivative Works"),
}
# Legal codes of the same version are nearly identical, so match the preamble naming the licence.
_CC_PREAMBLES = {
    "3.0": "{name} Unported CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
    "4.0": """You accept and agree to be bound by the terms and conditions of this Creative Commons
        {name} International Public License""",
}
_GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version. This program is distributed
in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} General Public License for
more details."""
_GNU_VARIANTS = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

_UNLICENSE_PREAMBLE = (
    "This is free and unencumbered software released into the public domain."
)


def _cc_title_variants(title: str) -> list[str]:
    parts = [(part, *_CC_SPELLINGS.get(part, ())) for part in title.split("-")]
    return ["-".join(spelling) for spelling in product(*parts)]


def _build_notice_templates() -> list[Template]:
    licenses, preambles = list(_LICENSE_NAMES), []
    for code, terms, title in _CC_LICENSES:
        for version in _CC_VERSIONS:
            spdx = f"CC-{code}-{version}"
            licenses.append((spdx, terms, spdx, f"CC {code} {version}"))
            for name in (
                f"{spelling} {version}" for spelling in _cc_title_variants(title)
            ):
                # Require "under" so that longer variants do not match a mere mention of the licence.
                keywords = name if name == f"{title} {version}" else f"under {name}"
                licenses.append((spdx, terms, keywords, f"a Creative Commons {name}"))
                licenses.append(
                    (spdx, terms, f"under {name}", f"the Creative Commons {name}")
                )
                preamble = _CC_PREAMBLES[version].format(name=name)
                preambles.append(Template(spdx, terms, name, preamble))
    notices = [
        Template(spdx, terms, keywords, f"{grant} {name}")
        for spdx, terms, keywords, name in licenses
        for grant in _GRANT_PHRASES
    ]
    for spdx, terms, keywords, name in licenses:
        # This phrasing is common in any contract, so require additional keywords.
        keywords += " under license" if "License" in name else " under"
        notices += [
            Template(spdx, terms, keywords, f"{g} the terms of {name}")
            for g in _GRANT_PHRASES
        ]
    terms_by_spdx = {spdx: terms for spdx, terms, _, _ in licenses}
    return [*notices, *preambles] + [
        Template(spdx, terms, spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx, terms in terms_by_spdx.items()
    ]


TEMPLATES = (
    *_build_notice_templates(),
    Template("All-Rights-Reserved", "reserved", "", "All rights reserved."),
    Template("Unlicense", "public_domain", "unencumbered", _UNLICENSE_PREAMBLE),
    Template("MIT", "permissive", "", _MIT),
    Template("ISC", "permissive", "", _ISC),
    Template("BSD-2-Clause", "permissive", "", _BSD.format(third_clause="")),
    Template(
        "BSD-3-Clause",
        "permissive",
        "endorse",
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    Template("Apache-2.0", "permissive", "apache", _APACHE_HEADER),
    Template("MPL-2.0", "share_alike", "mozilla", _MOZILLA_HEADER),
    *(
        Template(
            spdx, "share_alike", f"{kind} {v}", _GNU_HEADER.format(kind=kind, version=v)
        )
        for spdx, kind, v in _GNU_VARIANTS
    ),
    Template("Unlicense", "public_domain", "unencumbered", license_texts.UNLICENSE),
    Template("CC0-1.0", "public_domain", "cc0", license_texts.CC0_1),
    Template("Apache-2.0", "permissive", "apache", license_texts.APACHE_2),
    Template("MPL-2.0", "share_alike", "mozilla", license_texts.MPL_2),
    Template("GPL-2.0", "share_alike", "gnu", license_texts.GPL_2),
    # The AGPL text is nearly identical, but its preamble lacks these keywords.
    Template("GPL-3.0", "share_alike", "abuse threatened", license_texts.GPL_3),
    Template("LGPL-2.1", "share_alike", "lesser", license_texts.LGPL_2_1),
    Template("LGPL-3.0", "share_alike", "lesser", license_texts.LGPL_3),
)
