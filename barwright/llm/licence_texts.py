"""Built-in licence catalogue: full texts, standard headers and one-line notices."""

from collections.abc import Iterator
from importlib import resources

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Maps each SPDX identifier to its category, followed by the aliases used in notices.
_LICENCE_NAMES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "0BSD": ("permissive", "BSD Zero Clause"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("permissive", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive", "MIT License (MIT)"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GPL-2.0": ("copyleft", "GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GPLv3", "GNU General Public License, version 3"),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": ("non_commercial",),
    "CC-BY-NC-SA-4.0": ("non_commercial",),
    "LicenseRef-All-Rights-Reserved": ("proprietary",),
}

# Licence texts and headers, plus any opening paragraphs that are unique to one licence.
_TEXT_VARIANTS = {
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "0BSD": [_ISC.format(condition="")],
    "Apache-2.0": [_APACHE_HEADER, _APACHE_HEADER.split("\n\n")[0]],
    "BSD-2-Clause": [_BSD.format(third_clause="")],
    "BSD-3-Clause": [_BSD.format(third_clause=_BSD_THIRD_CLAUSE)],
    "ISC": [_ISC.format(condition=_ISC_CONDITION)],
    "MIT": [_MIT],
    "GPL-2.0": [_GPL_HEADER.format(version=2)],
    "GPL-3.0": [_GPL_HEADER.format(version=3)],
    "MPL-2.0": [_MPL_HEADER],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# Opening phrases of one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Optional footers found in some copies of a full licence text.
_FOOTERS = {
    "Unlicense": "For more information, please refer to <https://unlicense.org/>"
}


def _read_full_texts(licence: str) -> Iterator[str]:
    """Yield a licence's text from ``full_licences``, with and without its appendix or footer."""
    file = resources.files(__package__) / "full_licences" / f"{licence}.txt"
    if not file.is_file():
        return
    text = file.read_text(encoding="utf-8")
    yield text
    terms, end_marker, _ = text.partition(_END_OF_TERMS)
    if end_marker:
        yield from (terms, terms + end_marker)
    if licence in _FOOTERS:
        yield f"{text}\n{_FOOTERS[licence]}"


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield the SPDX identifier, category and text of every built-in licence variant."""
    for licence, (category, *aliases) in _LICENCE_NAMES.items():
        titles = [
            f"{article} {name} {suffix}"
            for name in (licence, *aliases)
            for article in ("", "the")
            for suffix in ("", "License")
        ]
        texts = [f"SPDX-License-Identifier: {licence}"]
        texts += [
            f"{prefix} {title}" for prefix in _NOTICE_PREFIXES for title in titles
        ]
        bodies = _TEXT_VARIANTS.get(licence, [])
        texts += [f"{title}\n{body}" for title in ("", *titles) for body in bodies]
        texts += _read_full_texts(licence)
        yield from ((licence, category, text) for text in texts)
