"""Wordings of license notices, by SPDX id.

Words in {braces} tell a license from its relatives: they must stand in a text
as they do here, without other words between them.
"""

from __future__ import annotations

import re
from importlib.resources import files

LEADS = ("", "Licensed", "Released", "This work is licensed")

NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License",
                   "Apache-2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause License", "2-Clause BSD License",
                     "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause License", "3-Clause BSD License",
                     "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0", "Creative Commons Zero 1.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "EUPL-1.2": ["EUPL, Version 1.2", "EUPL-1.2", "European Union Public Licence, Version 1.2"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
GNU = {
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL",
             "LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
}
GNU_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
LATER = ("or later", "or any later version", "or (at your option) any later version", "or newer",
         "or higher")
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

MIT_GRANT = """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this
{permission notice shall be included} in all copies or substantial portions of the Software. """
BSD_CONDITIONS = """{Redistribution and use in source and binary forms}, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_ADVERTISING = """3. {All advertising materials} mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the organization. """
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to {endorse or promote products} derived from this software without specific prior written permission. """
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
ISC_GRANT = """{Permission to use, copy, modify}, and/or distribute this software for any purpose with or
without fee is hereby granted"""

TEXTS = {
    "MIT": [MIT_GRANT + MIT_CONDITION + MIT_WARRANTY],
    "MIT-0": [MIT_GRANT + ". " + MIT_WARRANTY],
    "JSON": [MIT_GRANT + MIT_CONDITION + "The Software shall be used for {Good, not Evil}. "
             + MIT_WARRANTY],
    "X11": [MIT_GRANT + MIT_CONDITION + MIT_WARRANTY + """ {Except as contained in this notice}, the name
of the copyright holders shall not be used in advertising or otherwise to promote the sale, use or other
dealings in this Software without prior written authorization."""],
    "BSD-2-Clause": [BSD_CONDITIONS + BSD_WARRANTY],
    "BSD-3-Clause": [BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY],
    "BSD-4-Clause": [BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES + BSD_WARRANTY],
    "ISC": [ISC_GRANT + """, provided that the above {copyright notice and this permission notice appear} in
all copies. """ + ISC_WARRANTY],
    "0BSD": [ISC_GRANT + ". " + ISC_WARRANTY],
    "Apache-2.0": ["""Licensed under {the Apache License, Version 2.0} (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of {the Mozilla Public License, v. 2.0}.""",
                """This Source Code Form is subject to the terms of {the Mozilla Public License, v. 2.0}. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
    "Zlib": ["""This software is provided 'as-is', without any express or implied warranty. In no event will
the authors be held liable for any damages arising from the use of this software. Permission is granted to
anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions: 1. {The origin of this software must not be
misrepresented}; you must not claim that you wrote the original software. If you use this software in a
product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""],
    "Unlicense": ["""This is {free and unencumbered software} released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""],
    "BSL-1.0": ["""Distributed under {the Boost Software License, Version 1.0}. (See accompanying file
LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)""",
                """{Boost Software License - Version 1.0 - August 17th, 2003} Permission is hereby granted, free
of charge, to any person or organization obtaining a copy of the software and accompanying documentation
covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the
Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software
is furnished to do so, all subject to the following:"""],
}

GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the
{%s} as published by the Free Software Foundation; %s. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the %s for more details."""

# Files with whole licenses, and the title that each begins with. A text alone
# doesn't allow later versions.
WHOLE = {
    "Apache-2.0": ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    "CC0-1.0": ("CC0-1.0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GPL-2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0-only": ("GPL-3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "LGPL-2.1-only": ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0-only": ("LGPL-3", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "MPL-2.0": ("MPL-2.0", "Mozilla Public License Version 2.0"),
}


def named(name: str) -> list[str]:
    """One-line notices that name a license, with and without an article."""
    return [f"{lead} {under}" for lead in LEADS
            for under in (f"under {{the {name}}}", f"under {{a {name}}}", f"{{under {name}}}",
                          f"under the terms of {{the {name}}}")]


def whole(file: str, title: str) -> str:
    text = (files("deckwatch.llm") / "license_texts" / f"{file}.txt").read_text("utf-8")
    return re.sub(r"\s+".join(map(re.escape, title.split())), r"{\g<0>}",
                  re.sub("[{}]", "", text), count=1)


def usual_notices() -> dict[str, list[str]]:
    """One-line notices, file headers and whole texts of the usual licenses."""
    found = {name: list(texts) for name, texts in TEXTS.items()}

    def add(license_id: str, texts: list[str]) -> None:
        found.setdefault(license_id, []).extend(texts)

    for license_id, names in NAMES.items():
        for name in names:
            add(license_id, named(name))
    for short, names in GNU.items():
        for version in GNU_VERSIONS[short]:
            only, later = f"{short}-{version}-only", f"{short}-{version}-or-later"
            for name in names:
                numbered = [f"{name} version {version}", f"version {version} of the {name}"]
                if name == short:
                    numbered += [f"{short}v{version}", f"{short}-{version}"]
                for text in numbered:
                    add(only, named(text))
                    for end in LATER:
                        add(later, named(f"{text} {end}"))
                add(later, named(f"{name} version {version}+") + named(f"{short}v{version}+"))
            for name in names[:-2]:
                add(only, [GNU_HEADER % (name, f"{{version {version}}} of the License", name),
                           GNU_HEADER % (f"{name} version {version}", "", name)])
                add(later, [GNU_HEADER % (name, f"either {{version {version}}} of the License, or (at "
                                          "your option) {any later version}", name)])
    for short, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            for text in (f"CC {short} {version}", f"CC-{short}-{version}",
                         f"Creative Commons {name} {version}"):
                add(f"CC-{short}-{version}", named(text))
    for license_id, (file, title) in WHOLE.items():
        add(license_id, [whole(file, title)])
    # The GNU Affero license has the terms of the GPL up to section 12.
    terms = re.search(r"0\. Definitions.*(?=13\. Use with)", whole(*WHOLE["GPL-3.0-only"]), re.S)
    add("AGPL-3.0-only", ["{GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007} " + terms[0]])
    return found
