"""Licence templates: full short licences, file-header notices and one-line mentions."""

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details.
"""


def _versions(full: str, short: str, *numbers: str) -> tuple[str, ...]:
    """How a licence of some version is called; without numbers, how it is called without one."""
    ways = [w for n in numbers for w in (f"{full}, version {n}", f"{full} {n}", f"{full} v{n}", f"{short} {n}", f"{short} v{n}", f"{short}-{n}", f"{short} {n} license", f"{short}v{n}")]
    return tuple(ways) or (full, f"{short} license")


_GPL, _LGPL, _AGPL = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Affero "))
#: What follows "under the" in one-line notices. Names without a version keep such notices from being given one.
_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause License", "New BSD License"),
    "Apache": ("Apache License",),
    "Apache-2.0": _versions("Apache License", "Apache", "2.0"),
    "GPL": _versions(_GPL, "GPL"),
    "GPL-2.0": _versions(_GPL, "GPL", "2", "2.0"),
    "GPL-3.0": _versions(_GPL, "GPL", "3", "3.0"),
    "LGPL": _versions(_LGPL, "LGPL"),
    "LGPL-2.1": _versions(_LGPL, "LGPL", "2.1"),
    "LGPL-3.0": _versions(_LGPL, "LGPL", "3", "3.0"),
    "AGPL": _versions(_AGPL, "AGPL"),
    "AGPL-3.0": _versions(_AGPL, "AGPL", "3", "3.0"),
    "MPL": _versions("Mozilla Public License", "MPL"),
    "MPL-1.1": _versions("Mozilla Public License", "MPL", "1.1"),
    "MPL-2.0": (*_versions("Mozilla Public License", "MPL", "2.0"), "Mozilla Public License, v. 2.0"),
    "EPL-2.0": _versions("Eclipse Public License", "EPL", "2.0"),
    "BSL-1.0": _versions("Boost Software License", "BSL", "1.0"),
}

_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("", "2.0", "2.5", "3.0", "4.0")


def _creative_commons(kind: str, version: str) -> tuple[str, ...]:
    area = {"4.0": " International", "3.0": " Unported"}.get(version, "")
    full = f"Creative Commons {_CC_KINDS[kind]} {version}"
    return f"under CC {kind} {version}", f"under CC-{kind} {version}", f"under a {full}{area} License", f"under the {full}{area} License"


_SPDX = (
    "MIT MIT-0 ISC 0BSD BSD-2-Clause BSD-3-Clause Apache-2.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later "
    "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later "
    "MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0 BSL-1.0 Zlib Unlicense CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-NC-ND-4.0"
).split()

#: Licence name, with "text", "header", "notice" or "SPDX" for how it appears, and the words to look for, in one or several wordings.
TEMPLATES = {
    "MIT text": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
""" + _WARRANTY,
    "ISC text": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "BSD-2-Clause text": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause text": _BSD_TERMS + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
""" + _BSD_DISCLAIMER,
    "Apache-2.0 header": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    **{f"{name} header": _GNU_HEADER.format(kind=kind, version=version) for name, kind, version in (
        ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
    )},
    "MPL-2.0 header": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Unlicense text": """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
""",
    "CC0-1.0 header": """
To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty.
""",
    **{f"{name} notice": tuple(f"under {start}{full}" for full in names for start in ("the ", "the terms of the ")) for name, names in _NAMES.items()},
    **{f"CC-{kind}{version and '-' + version} notice": _creative_commons(kind, version) for kind in _CC_KINDS for version in _CC_VERSIONS},
    "CC0-1.0 notice": ("under CC0 1.0", "under CC0", "under the CC0 1.0 Universal", "under the Creative Commons Zero v1.0 Universal"),
    "Unlicense notice": ("under the Unlicense", "under The Unlicense license"),
    **{f"{name} SPDX": f"SPDX-License-Identifier: {name}" for name in _SPDX},
}
