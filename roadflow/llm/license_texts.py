"""Known licence texts and the names by which one-line notices call a licence."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple

#: Stands in a text for up to twelve words that differ between its copies, such as the holder's name.
ANY = " xanywordsx "

MIT = """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

BSD_START = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: {ANY}
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. {ANY}
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = f"""{ANY} Neither the name of {ANY} nor the names of {ANY} contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
BSD_END = f"""THIS SOFTWARE IS PROVIDED BY {ANY} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {ANY} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


class LicenseText(NamedTuple):
    """The operative text of a licence, and the titles, preambles and appendices that may stand around it."""

    license: str
    text: str
    around: str


#: Operative texts that are short enough to stand here.
_SHORT = (
    LicenseText("MIT", MIT.partition("\n")[2].replace("THE AUTHORS OR COPYRIGHT HOLDERS", ANY),
                "The MIT License (MIT) | MIT License | Expat License"),
    LicenseText("ISC", ISC.partition("\n")[2].replace("and/or", f"and {ANY}").replace("THE AUTHOR", ANY),
                "The ISC License (ISC) | ISC License"),
    LicenseText("Apache-2.0", APACHE_NOTICE, ""),
    LicenseText("MPL-2.0", MPL_NOTICE, ""),
    LicenseText("BSD-2-Clause", f"{BSD_START} {BSD_END}",
                "The BSD 2-Clause License | The 2-Clause BSD License | Simplified BSD License | BSD License"),
    LicenseText("BSD-3-Clause", f"{BSD_START} {BSD_NAMES} {BSD_END}",
                "The BSD 3-Clause License | The 3-Clause BSD License | New BSD License | Modified BSD License | BSD License"),
)

#: Files with the full text of a licence, and where its operative text starts and ends in them.
_FILES = (
    ("Apache-2.0", "Apache-2.0", "1. Definitions.", "END OF TERMS"),
    ("Artistic-1.0-Perl", "Artistic", "The intent of this document", "The End"),
    ("CC0-1.0", "CC0-1.0", "Statement of Purpose", ""),
    ("GFDL-1.2-only", "GFDL-1.2", "0. PREAMBLE", "ADDENDUM: How"),
    ("GFDL-1.3-only", "GFDL-1.3", "0. PREAMBLE", "ADDENDUM: How"),
    ("GPL-1.0-only", "GPL-1", "0. This License", "END OF TERMS"),
    ("GPL-2.0-only", "GPL-2", "0. This License", "END OF TERMS"),
    ("GPL-3.0-only", "GPL-3", "0. Definitions.", "END OF TERMS"),
    ("LGPL-2.0-only", "LGPL-2", "0. This License", "END OF TERMS"),
    ("LGPL-2.1-only", "LGPL-2.1", "0. This License", "END OF TERMS"),
    ("LGPL-3.0-only", "LGPL-3", "This version of the GNU Lesser", ""),
    ("MPL-1.1", "MPL-1.1", "1. Definitions.", "EXHIBIT A -"),
    ("MPL-2.0", "MPL-2.0", "1. Definitions", "Exhibit A - "),
)


def full_text(name: str) -> str:
    """A file of ``license_files``."""
    return (files("roadflow.llm") / "license_files" / f"{name}.txt").read_text("utf-8")


def license_texts() -> list[LicenseText]:
    """All built-in texts of several lines."""
    found = list(_SHORT)
    for license, name, start, end in _FILES:
        text = full_text(name)
        first = text.index(start)
        last = text.index(end, first) if end else len(text)
        found.append(LicenseText(license, text[first:last], f"{text[:first]} | {text[last:]}"))
    return found


#: Names by SPDX identifier, as they follow "licensed under" in a notice.
NAMES = (
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache-2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("GPL-2.0-only", "GNU General Public License, version 2"),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    ("LGPL-2.1-only", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
)
