"""Public licence texts and standard notices, each with its SPDX identifier where it has one."""

from patronage.llm.license_bodies import LICENSE_BODIES

# Licence names used in notices of the form "... under the <name>".
_VERSIONED_NAMES = (
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
    ("GPL-1.0", "GNU General Public License, version 1"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "ISC License"),
    ("LGPL-2.0", "GNU Library General Public License, version 2"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
)

# Without these, an unversioned notice would be reported as a partial match of a versioned one.
_UNVERSIONED_NAMES = (
    ("LicenseRef-AGPL", "GNU Affero General Public License"),
    ("LicenseRef-GFDL", "GNU Free Documentation License"),
    ("LicenseRef-GPL", "GNU General Public License"),
    ("LicenseRef-LGPL", "GNU Lesser General Public License"),
    ("LicenseRef-LGPL", "GNU Library General Public License"),
)

# Headings of long licences, which identify them even when the body is omitted.
_HEADINGS = (
    ("AGPL-3.0", "GNU Affero General Public License, Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License, Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License, Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License, Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License, Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3, 29 June 2007"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
)

# Start and end markers of each licence's terms. Copies often omit the preamble and appendix.
_TERMS_MARKERS = (
    ("Apache-2.0", "TERMS AND CONDITIONS", "END OF TERMS"),
    ("GFDL-1.2", "1. APPLICABILITY", "ADDENDUM"),
    ("GFDL-1.3", "1. APPLICABILITY", "ADDENDUM"),
    ("GPL-1.0", "TERMS AND CONDITIONS", "END OF TERMS"),
    ("GPL-2.0", "TERMS AND CONDITIONS", "END OF TERMS"),
    ("GPL-3.0", "TERMS AND CONDITIONS", "END OF TERMS"),
    ("LGPL-2.0", "TERMS AND CONDITIONS", "END OF TERMS"),
    ("LGPL-2.1", "TERMS AND CONDITIONS", "END OF TERMS"),
    ("MPL-1.1", "1. Definitions", "EXHIBIT A"),
    ("MPL-2.0", "1. Definitions", "Exhibit A - Source"),
)

# The conditions of the Creative Commons licences, abbreviated and in full.
_CREATIVE_COMMONS_VARIANTS = (
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-SA", "Attribution-ShareAlike"),
)

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_ARTISTIC = """
The intent of this document is to state the conditions under which a Package may be copied, such
that the Copyright Holder maintains some semblance of artistic control over the development of the
package
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} {grant}.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.
"""

# The licences that use the GNU notice, and the common wordings of its version clause.
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
_GNU_GRANTS = (
    "as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version",
    "as published by the Free Software Foundation, version {} of the License",
    "version {} as published by the Free Software Foundation",
)

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", _APACHE),
    ("Artistic-1.0", _ARTISTIC),
    ("BSD-2-Clause", _BSD.format(third_clause="")),
    ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", _ISC),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    ("Zlib", _ZLIB),
    *LICENSE_BODIES.items(),
    *(
        (
            spdx,
            LICENSE_BODIES[spdx][
                LICENSE_BODIES[spdx].index(start) : LICENSE_BODIES[spdx].index(end)
            ],
        )
        for spdx, start, end in _TERMS_MARKERS
    ),
    *_HEADINGS,
    *(
        (spdx, _GNU.format(name=name, grant=grant.format(version)))
        for spdx, name, version in _GNU_LICENSES
        for grant in _GNU_GRANTS
    ),
    *(
        (spdx, f"under the {name}")
        for spdx, name in _VERSIONED_NAMES + _UNVERSIONED_NAMES
    ),
    *(
        (spdx, f"under the terms of the {name}")
        for spdx, name in _VERSIONED_NAMES + _UNVERSIONED_NAMES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_VERSIONED_NAMES)),
    *(
        (f"CC-{short}-4.0", f"CC {short} 4.0")
        for short, _ in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        (f"CC-{short}-4.0", f"Creative Commons {full} 4.0")
        for short, full in _CREATIVE_COMMONS_VARIANTS
    ),
)
