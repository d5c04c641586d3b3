"""Built-in license catalog: short licenses and notices as text, long ones as digests. Load more with `read_catalog`."""

import re
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from railtally.runtime import create_local_dataframe

CATALOG_SCHEMA = StructType(
    [StructField("license_id", StringType()), StructField("text", StringType())]
)
_DIGEST_SCHEMA = StructType(
    [StructField("license_id", StringType()), StructField("digest", StringType())]
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Canonical text of the short permissive licenses and the Apache license's file header.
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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.

"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "Zlib": _ZLIB,
}

# Output of `licenses.license_digests` for the long licenses in Debian's common-licenses directory. Licenses with an
# appendix have three digests: the full text, truncated after "END OF TERMS AND CONDITIONS", and truncated before it.
DIGESTS = [
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    ("Apache-2.0", "8fc89300d6144d798e99174525314a7abbea202e511feb0823b819c3612a6376"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188"),
    ("GFDL-1.2", "091d3d8b9fecc67ae1858f4c2d21c09ef1757c90b3919f795c6e8ff6e83f8019"),
    ("GFDL-1.3", "02c039ff6013ec01dc618dc26d1a2106e605e7a23bdcda805cc1b3543d57ba83"),
    ("GPL-1.0", "652eeefe4542a613bbc824b2d3125883eeb0dba3f1a7500aaf53e3f42c7a7609"),
    ("GPL-1.0", "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa"),
    ("GPL-1.0", "bcb38aa2b8a0b1776101ad89387d706cf24c12d638b887588720591a839339e0"),
    ("GPL-2.0", "a74f1eeb28b124d61f4b41d1dfdae0bbf57f0626948953dde2fcf7105aed65f5"),
    ("GPL-2.0", "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119"),
    ("GPL-2.0", "8522c85260f2761e626c297e5181d805cd00fe055ef16ca2338d518921154343"),
    ("GPL-3.0", "f1c58b3b6ae9cddab1a787a6f5d9a6d65b0f1b47d5d7e0bef0ec522397af3f00"),
    ("GPL-3.0", "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d"),
    ("GPL-3.0", "dbb87851cec14256d7e26c612cdea702c7f05f5ed1dad90ff6b95d629115d12f"),
    ("LGPL-2.0", "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6"),
    ("LGPL-2.0", "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93"),
    ("LGPL-2.0", "f6926cbd839519a95b12d33aa21195ad0f478c6048c208e041d66218f3dbac0a"),
    ("LGPL-2.1", "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f"),
    ("LGPL-2.1", "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"),
    ("LGPL-2.1", "4cb0a757d858efdedd252d4a0eb87fd9361ad812c440caa7de4f81c9767a0988"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847"),
    ("MPL-2.0", "b203b68ce18fc8813145291e137d23b974d9d04de13b0366be0bb4431a2d1cb1"),
]

# License families keyed by SPDX id prefix: (full name, versions in use).
_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["2.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_NOTICE_ARTICLES = ["", "a", "the", "the terms of the"]


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id in TEXTS:
        yield from (
            (license_id, name) for name in (license_id, f"{license_id} License")
        )
    for family, (title, versions) in _FAMILIES.items():
        for version, name, marker in product(
            versions, (family, title), ("", "v", "version")
        ):
            alias = (
                f"{version} International License"
                if family.startswith("CC")
                else version.removesuffix(".0")
            )
            yield from (
                (f"{family}-{version}", f"{name} {marker} {label}")
                for label in sorted({version, alias})
            )


def _iter_catalog_entries() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, text in TEXTS.items():
        titles = [
            "",
            f"{license_id} License",
            f"The {license_id} License",
            f"The {license_id} License ({license_id})",
        ]
        bulleted = re.sub(r"(?m)^\d\.", "*", text)
        for parts in product(
            [*titles, "License"], ["", "All rights reserved."], sorted({text, bulleted})
        ):
            yield license_id, "\n".join(parts)
    for license_id in sorted(dict(_iter_license_names())):
        yield license_id, f"SPDX-License-Identifier: {license_id}"


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return (license_id, text) for short licenses with their usual titles, and one-line notices of common licenses."""
    prefixes = F.lit(
        [
            " ".join(words)
            for words in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES)
        ]
    )
    names = create_local_dataframe(
        spark, _iter_license_names(), CATALOG_SCHEMA
    ).withColumn("lead", F.explode(prefixes))
    notices = names.select("license_id", F.concat_ws(" ", "lead", "text").alias("text"))
    return create_local_dataframe(spark, _iter_catalog_entries(), CATALOG_SCHEMA).union(
        notices
    )


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return (license_id, digest) for the full texts of the Apache, GNU, Mozilla, Artistic and CC0 licenses."""
    return create_local_dataframe(spark, DIGESTS, _DIGEST_SCHEMA)


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read (license_id, text) from a directory with one `<license_id>.txt` file per license, as published by SPDX."""
    texts = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(license_id.alias("license_id"), F.col("value").alias("text"))
