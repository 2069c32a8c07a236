"""Reference texts for common licences and licence notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Full licence texts and standard headers.
LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Licence names used in notices, in addition to the SPDX identifier.
_LICENSE_ALIASES = {
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MPL-2.0": ("Mozilla Public License 2.0",),
    "Unlicense": (),
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

_TITLE_TEMPLATES = ("", "{0} License", "The {0} License", "The {0} License ({0})")
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
_NOTICE_SUFFIXES = ("{}", "the {}", "the {} License", "a {} License")


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) pairs for full licences with their common titles, and for one-line notices."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for identifier, text in LICENSE_TEXTS.items():
        yield from (
            (identifier, title.format(identifier) + text) for title in _TITLE_TEMPLATES
        )

    aliases_by_id = dict.fromkeys(LICENSE_TEXTS, ()) | _LICENSE_ALIASES
    for terms in _CREATIVE_COMMONS:
        full_name = f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} 4.0"
        aliases_by_id[f"CC-{terms}-4.0"] = full_name, f"{full_name} International"
    for identifier, aliases in aliases_by_id.items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for name in (identifier, *aliases):
            for prefix in _NOTICE_PREFIXES:
                yield from (
                    (identifier, f"{prefix} {suffix.format(name)}")
                    for suffix in _NOTICE_SUFFIXES
                )
