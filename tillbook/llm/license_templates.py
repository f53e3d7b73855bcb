"""Text templates for licence detection, labelled with SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """Reference text for a licence. A passage must contain the ``marker`` word to match it."""

    license: str
    marker: str
    text: str


# Prefixes that precede the licence name in a one-line notice.
_LEAD_INS = (
    "Licensed under the",
    "This work is licensed under the",
    "Released under the",
    "Distributed under the terms of the",
    "SPDX-License-Identifier:",
)

# (SPDX identifier, required marker word, common name) for each way a licence is named.
_LICENSE_NAMES = (
    ("MIT", "mit", "MIT License"),
    ("ISC", "isc", "ISC License"),
    ("Apache-2.0", "apache", "Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "Apache-2.0"),
    ("BSD-2-Clause", "bsd", "BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd", "BSD 3-Clause License"),
    ("GPL-2.0", "gnu", "GNU General Public License, version 2"),
    ("GPL-2.0", "gpl", "GPL-2.0"),
    ("GPL-3.0", "gnu", "GNU General Public License, version 3"),
    ("GPL-3.0", "gpl", "GPL-3.0"),
    ("LGPL-2.1", "lesser", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "lgpl", "LGPL-2.1"),
    ("LGPL-3.0", "lesser", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "lgpl", "LGPL-3.0"),
    ("AGPL-3.0", "affero", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "agpl", "AGPL-3.0"),
    ("MPL-2.0", "mozilla", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "mpl", "MPL-2.0"),
    ("CC0-1.0", "cc0", "CC0 1.0"),
    ("CC-BY-4.0", "cc", "CC BY 4.0"),
    ("CC-BY-4.0", "attribution", "Creative Commons Attribution 4.0 License"),
    ("CC-BY-SA-4.0", "sa", "CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "sharealike",
        "Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    ("CC-BY-NC-4.0", "nc", "CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "noncommercial",
        "Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    ("Unlicense", "unlicense", "Unlicense"),
)

# Standard licence headers and grant clauses.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {family} Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Warranty disclaimers that usually follow the header or grant clause.
_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {family} Public License for more details. You should have received a copy of the GNU
{family} Public License along with this program."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_GNU_LICENSES = (
    ("GPL-2.0", "gnu", "General", "2"),
    ("GPL-3.0", "gnu", "General", "3"),
    ("LGPL-2.1", "lesser", "Lesser General", "2.1"),
    ("LGPL-3.0", "lesser", "Lesser General", "3"),
    ("AGPL-3.0", "affero", "Affero General", "3"),
)
_GRANTS = (
    ("MIT", "sublicense", _MIT_GRANT, _MIT_DISCLAIMER),
    ("ISC", "fee", _ISC_GRANT, _ISC_DISCLAIMER),
    ("Apache-2.0", "apache", _APACHE_HEADER, _APACHE_DISCLAIMER),
    ("BSD-2-Clause", "redistribution", _BSD_GRANT, _BSD_DISCLAIMER),
    ("BSD-3-Clause", "endorse", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}", _BSD_DISCLAIMER),
    *(
        (
            spdx_id,
            marker,
            _GNU_HEADER.format(family=family, version=version),
            _GNU_DISCLAIMER.format(family=family),
        )
        for spdx_id, marker, family, version in _GNU_LICENSES
    ),
)

# Long licences are matched by title.
_TITLES = (
    LicenseTemplate("Apache-2.0", "apache", "Apache License Version 2.0, January 2004"),
    LicenseTemplate(
        "GPL-2.0", "gnu", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"
    ),
    LicenseTemplate(
        "GPL-3.0", "gnu", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"
    ),
    LicenseTemplate(
        "LGPL-2.1",
        "lesser",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ),
    LicenseTemplate(
        "LGPL-3.0",
        "lesser",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    LicenseTemplate(
        "AGPL-3.0",
        "affero",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    LicenseTemplate("MPL-2.0", "mozilla", "Mozilla Public License Version 2.0"),
    LicenseTemplate("CC0-1.0", "cc0", "CC0 1.0 Universal"),
)

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, marker, f"{prefix} {name}")
        for spdx_id, marker, name in _LICENSE_NAMES
        for prefix in _LEAD_INS
    ),
    *(LicenseTemplate(spdx_id, marker, grant) for spdx_id, marker, grant, _ in _GRANTS),
    *(
        LicenseTemplate(spdx_id, marker, f"{grant} {disclaimer}")
        for spdx_id, marker, grant, disclaimer in _GRANTS
    ),
    *_TITLES,
    LicenseTemplate("MPL-2.0", "mozilla", _MOZILLA_HEADER),
    LicenseTemplate(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "reserved", "All rights reserved."),
)
