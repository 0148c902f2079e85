"""Built-in licence catalog keyed by SPDX id: short texts, headers and notices, plus digests of long texts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, concat_ws, explode, inline, lit

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Alternative names used for each licence in titles and notices.
_LICENSE_ALIASES = {
    "0BSD": ("BSD Zero Clause", "Zero-Clause BSD"),
    "AGPL-3.0": (
        "AGPLv3",
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3.0",
    ),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "Modified BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": (
        "GPLv2",
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
    ),
    "GPL-3.0": (
        "GPLv3",
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
    ),
    "ISC": (),
    "LGPL-2.1": ("LGPLv2.1", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("LGPLv3", "GNU Lesser General Public License, version 3"),
    "MIT": ("Expat", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "Unlicense": (),
}

# A notice consists of a subject, verb, connector and licence name, e.g. "This work is licensed under the MIT License".
_NOTICE_SUBJECTS = (
    "",
    "This code is",
    "This file is",
    "This project is",
    "This software is",
    "This work is",
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "published", "released")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")

# The published licence texts and their standard headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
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
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Affero General Public License"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-3.0-or-later": _GNU_HEADER.format(name="GNU General Public License"),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Lesser General Public License"),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    RIGHTS_RESERVED: "All rights reserved.",
}

# Digests of the normalized text of long licences. A licence has several if it is also published without its appendix,
# or if its usual wrapping starts a line with something that looks like a list number or a copyright line.
_DIGESTS = {
    "Apache-2.0": (
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    ),
    "Artistic-1.0-Perl": (
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    "CC0-1.0": ("b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",),
    "GFDL-1.2": ("addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",),
    "GFDL-1.3": (
        "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
        "01ec3873ddc8f40c2b3117d3ffe2de0cab035e8aaaa7c2313b9227e86969239b",
    ),
    "GPL-1.0": (
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
        "a915ada760c09db8d8aabd434228bd2c8b2f56198b5d4cf843318e2176402074",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
        "d3f01adbe321d7d5151351a82dfddb5a7cef0519564d1468f3776a5f3df85dc0",
    ),
    "GPL-2.0": (
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "59ee3749c932f6779716a29783989632cfc9d7230254cdbcab08149b1e1db1d6",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "9f7a2ef323cec625ac8e7c24c82c00be680e9d7deb53973019c6922cbc85e4b1",
    ),
    "GPL-3.0": (
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
        "3524de49f507a5b434654557b07bee76019a08de52d2be070c5bb47ac2fb97b2",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
        "dabfb75de39b6221c11ecab13ecad48206556c606662276024c30cceebfcfa91",
    ),
    "LGPL-2.0": (
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    "LGPL-2.1": (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    "LGPL-3.0": ("a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",),
    "MPL-1.1": (
        "0d31d602d1413323cad3dba30efdb924abbe723f9bd8c72245146ddbdbf3270b",
        "4afe7ddb8fd6907283dfd542c26953b77c559b0871bd65292588fc967f6dfedd",
    ),
    "MPL-2.0": ("86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",),
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for each licence text (titled and untitled), SPDX tag and notice variant."""
    names = [
        (spdx_id, name)
        for spdx_id, aliases in _LICENSE_ALIASES.items()
        for name in (spdx_id, *aliases)
    ]
    titles = [
        (spdx_id, f"{name} {suffix}")
        for spdx_id, name in names
        for suffix in ("", "License")
    ]
    titled_texts = [
        (spdx_id, f"{article} {title}\n{LICENSE_TEXTS[spdx_id]}")
        for spdx_id, title in titles
        if spdx_id in LICENSE_TEXTS
        for article in ("", "The")
    ]
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_ALIASES | LICENSE_TEXTS
    ]
    notices = _table(spark, titles)
    for choices in (_NOTICE_CONNECTORS, _NOTICE_VERBS, _NOTICE_SUBJECTS):
        notices = notices.withColumn("choice", explode(lit(list(choices))))
        notices = notices.select(
            "license_id", concat_ws(" ", "choice", "text").alias("text")
        )
    return _table(spark, [*LICENSE_TEXTS.items(), *titled_texts, *tags]).union(notices)


def known_digests(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and a precomputed ``digest`` for licences that are too long to embed in full."""
    entries = [
        (spdx_id, digest) for spdx_id, digests in _DIGESTS.items() for digest in digests
    ]
    return _table(spark, entries).toDF("license_id", "digest")


def _table(spark: SparkSession, entries: Iterable[tuple[str, str]]) -> DataFrame:
    columns = [lit(list(values)) for values in zip(*entries)]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(*columns)))
        .toDF("license_id", "text")
    )
