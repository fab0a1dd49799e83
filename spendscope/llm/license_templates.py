"""Templates for standard licence texts and licence notices, by SPDX identifier."""

from importlib.resources import files
from typing import NamedTuple

from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


class LicenseTemplate(NamedTuple):
    """A text template that identifies a document as licensed under ``license``.

    For a full licence, ``text`` is its opening and ``rest`` is the remainder, or empty if unknown.
    For a notice, ``rest`` is None.
    """

    license: str
    text: str
    rest: str | None = None


def _load_license_terms(license_id: str, after: str) -> str:
    """Return a licence's text from the ``after`` marker to the end of its terms.

    The result is empty if the licence is not bundled.
    """
    file = files("spendscope.llm") / "license_texts" / f"{license_id}.txt"
    text = file.read_text(encoding="utf-8") if file.is_file() else ""
    terms, end_marker, _ = text.partition(after)[2].partition(
        "END OF TERMS AND CONDITIONS"
    )
    return terms + end_marker


# The names used for each licence in one-sentence notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0",),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0",),
    "CC0-1.0": ("Creative Commons Zero",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "under the terms of",
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_REMAINDER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_REMAINDER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_REMAINDER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_TITLE = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_MOZILLA_TITLE = "Mozilla Public License Version 2.0 1. Definitions"

_CC0_TITLE = "Creative Commons Legal Code CC0 1.0 Universal"

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_UNLICENSE_REMAINDER = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public
domain. We make this dedication for the benefit of the public at large and to the detriment of our
heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License"""

_GNU_TITLE = "GNU {} PUBLIC LICENSE Version {}, {} Copyright (C)"

# The variant, version and release date of each GNU licence.
_GNU_VERSIONS = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}

# The licence field is empty because the SPDX expression after the tag identifies the licence.
SPDX_TAG = LicenseTemplate("", "SPDX-License-Identifier:")

TEMPLATES = (
    LicenseTemplate("Apache-2.0", _APACHE_NOTICE),
    LicenseTemplate(
        "Apache-2.0",
        _APACHE_TITLE,
        _load_license_terms("Apache-2.0", after="AND DISTRIBUTION"),
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_2, _BSD_REMAINDER),
    LicenseTemplate("BSD-3-Clause", _BSD_3, _BSD_REMAINDER),
    LicenseTemplate(
        "CC0-1.0", _CC0_TITLE, _load_license_terms("CC0-1.0", after="CC0 1.0 Universal")
    ),
    LicenseTemplate("ISC", _ISC, _ISC_REMAINDER),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("MIT", _MIT, _MIT_REMAINDER),
    LicenseTemplate("MPL-2.0", _MOZILLA_NOTICE),
    LicenseTemplate(
        "MPL-2.0",
        _MOZILLA_TITLE,
        _load_license_terms("MPL-2.0", after="1. Definitions"),
    ),
    LicenseTemplate("Unlicense", _UNLICENSE, _UNLICENSE_REMAINDER),
    *(
        LicenseTemplate(license_id, template.format(*version_info), remainder)
        for license_id, version_info in _GNU_VERSIONS.items()
        for template, remainder in (
            (_GNU_NOTICE, None),
            (_GNU_TITLE, _load_license_terms(license_id, after="Copyright (C)")),
        )
    ),
    *(
        LicenseTemplate(license_id, f"{prefix} {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in (license_id, *names)
        for prefix in _NOTICE_PREFIXES
    ),
)
