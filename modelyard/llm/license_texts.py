"""Reference texts and notices for well-known licences, keyed by SPDX identifier."""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "All rights reserved."
PROPRIETARY = "LicenseRef-All-Rights-Reserved"
OTHER_TERMS = "LicenseRef-Other-Terms"
# Licence categories, ordered from most to least permissive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_CLOSING = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_OPENING = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Full texts of short licences, and the standard file headers of long ones.
LICENSE_TEXTS = {
    "MIT": [f"{_MIT_GRANT}{_MIT_CONDITION}.\n\n{_NO_WARRANTY}"],
    "MIT-0": [f"{_MIT_GRANT}.\n\n{_NO_WARRANTY}"],
    "BSD-2-Clause": [_BSD_GRANT + _BSD_WARRANTY],
    "BSD-3-Clause": [_BSD_GRANT + _BSD_ENDORSEMENT + _BSD_WARRANTY],
    "ISC": [f"{_ISC_GRANT}{_ISC_CONDITION}.\n\n{_ISC_WARRANTY}"],
    "0BSD": [f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"],
    "Apache-2.0": [_APACHE_OPENING + _APACHE_CLOSING, _APACHE_OPENING],
    "MPL-2.0": [_MOZILLA_HEADER],
    "GPL-2.0": [_GNU_OPENING.format("GNU General Public License", 2)],
    "GPL-3.0": [_GNU_OPENING.format("GNU General Public License", 3)],
    "LGPL-3.0": [_GNU_OPENING.format("GNU Lesser General Public License", 3)],
    "AGPL-3.0": [_GNU_OPENING.format("GNU Affero General Public License", 3)],
}

# Canonical full-text digests of long licences. Apache also has variants without its appendix and without its last line.
DIGESTS = {
    "Apache-2.0": [
        "cb3fccef5e9104de44a4776a1ba44a6cbe322f4da37d0082142ad9791ab751b5",
        "e801bfaaebbeff6ff08c7523eb45f9384b88fa8f7ad1e0a0d695b120efc460a3",
        "84c24b0f9bcc682a6aba27280c8ac409db43da67aa3760bb4e88c8bd0eef2b44",
    ],
    "Artistic-1.0-Perl": [
        "072bf4c90ccc93c1f11a7e3286c57d8cf392ea99942ddb3816c299cfebbc6100"
    ],
    "CC0-1.0": ["6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea"],
    "GFDL-1.2": ["addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"],
    "GFDL-1.3": ["01ec3873ddc8f40c2b3117d3ffe2de0cab035e8aaaa7c2313b9227e86969239b"],
    "GPL-1.0": ["7bcde6b4c99e14054e8d660732134ac3fe2d851de69b625bf26fb62b787aef1a"],
    "GPL-2.0": ["f1a158bcae1cb1ae1aac9fc2747d7a66bd63a4c9b523f323ece91ef501704e35"],
    "GPL-3.0": ["dd9a68db066ec99799a081f5ed4b12f40d0c01c19f5d7e220bf37856f13fb631"],
    "LGPL-2.0": ["23ea9e4eaaf4fc7e9f4e487ec5e40db438eb3506aad3c21bc596ee6d7b132056"],
    "LGPL-2.1": ["e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685"],
    "LGPL-3.0": ["b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59"],
    "MPL-1.1": ["2e2d83d9361f8e3afecfe6dbf0c4ea6e37984781070191b98beab954ce602c42"],
    "MPL-2.0": ["9acd3336f8eda2e6fe9edb9608192525f872edd4609daf444bd2f4f32eb7d07a"],
}

# Maps each SPDX identifier to its category and unversioned aliases.
LICENSES = {
    "CC0-1.0": ("public-domain", ["Creative Commons Zero"]),
    "Unlicense": ("public-domain", []),
    "0BSD": ("permissive", ["BSD Zero Clause"]),
    "MIT": ("permissive", []),
    "MIT-0": ("permissive", ["MIT No Attribution"]),
    "ISC": ("permissive", []),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License"]),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution"]),
    "CC-BY-SA-4.0": ("copyleft", ["Creative Commons Attribution-ShareAlike"]),
    "Artistic-1.0-Perl": ("copyleft", []),
    "MPL-1.1": ("copyleft", []),
    "MPL-2.0": ("copyleft", ["Mozilla Public License"]),
    "GFDL-1.2": ("copyleft", []),
    "GFDL-1.3": ("copyleft", []),
    "GPL-1.0": ("copyleft", []),
    "GPL-2.0": ("copyleft", ["GNU General Public License", "GNU GPL", "GPL"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License", "GNU GPL", "GPL"]),
    "LGPL-2.0": ("copyleft", ["GNU Library General Public License"]),
    "LGPL-2.1": ("copyleft", []),
    "LGPL-3.0": ("copyleft", ["GNU Lesser General Public License", "LGPL"]),
    "AGPL-3.0": ("copyleft", ["GNU Affero General Public License", "AGPL"]),
    "CC-BY-NC-4.0": ("restricted", ["Creative Commons Attribution-NonCommercial"]),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial-ShareAlike"],
    ),
    "CC-BY-ND-4.0": ("restricted", ["Creative Commons Attribution-NoDerivatives"]),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial-NoDerivatives"],
    ),
}


def known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, category, text)`` for each licence text (with and without common headings) and notice."""
    yield PROPRIETARY, "proprietary", ALL_RIGHTS_RESERVED
    for identifier, (category, aliases) in LICENSES.items():
        titles = [
            "",
            f"{identifier} License",
            f"The {identifier} License",
            f"The {identifier} License ({identifier})",
        ]
        headings = [
            f"{title}\n{reserved}\n"
            for title in titles
            for reserved in ("", ALL_RIGHTS_RESERVED)
        ]
        texts = [
            heading + body
            for body in LICENSE_TEXTS.get(identifier, [])
            for heading in headings
        ]
        suffixes = ["", "-only", "-or-later"] if "GPL" in identifier else [""]
        texts += [
            f"SPDX-License-Identifier: {identifier}{suffix}" for suffix in suffixes
        ]
        for name in [
            identifier,
            *[
                f"{alias} {version}"
                for alias in aliases
                for version in _version_spellings(identifier)
            ],
        ]:
            texts += [
                f"Licensed under {name}",
                f"Licensed under {name} License",
                f"License: {name}",
            ]
        yield from ((identifier, category, text) for text in texts)


def known_digests() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, category, digest)`` for each canonical digest of a long licence."""
    return (
        (identifier, LICENSES[identifier][0], digest)
        for identifier, digests in DIGESTS.items()
        for digest in digests
    )


def _version_spellings(identifier: str) -> list[str]:
    if not identifier.endswith(".0"):
        return [""]
    version = identifier.rpartition("-")[2]
    if identifier.startswith("CC"):
        return [version, f"{version} International", f"{version} Universal"]
    return [
        f"{prefix} {number}"
        for prefix in ("", "v", "version")
        for number in (version, version.removesuffix(".0"))
    ]
