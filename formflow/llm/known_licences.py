"""Default reference texts for licence scanning, keyed by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.storage.partitions import create_small_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# One-line notices are built from a subject, a verb and a licence name.
_SUBJECTS = [
    "",
    *(
        f"This {noun} is"
        for noun in ("work", "project", "software", "file", "code", "document")
    ),
]
_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "licensed under the terms of",
]


def _versioned_names(version: str, *titles: str) -> list[str]:
    version_variants = dict.fromkeys([version, version.removesuffix(".0")])
    return [
        f"{title} {prefix}{variant}"
        for title in titles
        for prefix in ("", "v", "version ")
        for variant in version_variants
    ]


def _creative_commons_names(code: str, terms: str) -> list[str]:
    return [
        f"CC {code} 4.0",
        *(
            f"Creative Commons {terms} 4.0{suffix}"
            for suffix in ("", " International License")
        ),
    ]


# Aliases for each licence.
_NAMES = {
    "MIT": ["MIT", "MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Unlicense": ["Unlicense"],
    "Apache-2.0": _versioned_names("2.0", "Apache", "Apache License"),
    "MPL-2.0": _versioned_names("2.0", "MPL", "Mozilla Public License"),
    "GPL-2.0-only": _versioned_names(
        "2.0", "GPL", "GNU GPL", "GNU General Public License"
    ),
    "GPL-3.0-only": _versioned_names(
        "3.0", "GPL", "GNU GPL", "GNU General Public License"
    ),
    "LGPL-2.1-only": _versioned_names(
        "2.1", "LGPL", "GNU Lesser General Public License"
    ),
    "LGPL-3.0-only": _versioned_names(
        "3.0", "LGPL", "GNU Lesser General Public License"
    ),
    "AGPL-3.0-only": _versioned_names(
        "3.0", "AGPL", "GNU Affero General Public License"
    ),
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": _creative_commons_names("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_names("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_names("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_names("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_names(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_names(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
}

# Published texts of the short licences, and standard headers of the long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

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
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Template for the first paragraph of the standard GNU header, followed by each licence's title and version.
GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Each licence text, with the optional titles that can precede it.
_TEXTS = {
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (ISC, ["ISC License", "The ISC License"]),
    "BSD-2-Clause": (BSD_2_CLAUSE, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (BSD_3_CLAUSE, ["BSD 3-Clause License"]),
    "Apache-2.0": (APACHE_HEADER, []),
    "MPL-2.0": (MPL_HEADER, []),
    ALL_RIGHTS_RESERVED: ("All rights reserved.", []),
}


def load_published_texts() -> dict[str, str]:
    """Load the full texts from the ``licences`` directory, keyed by file stem (the licence identifier)."""
    paths = (files("formflow.llm") / "licences").iterdir()
    return {
        path.name.removesuffix(".txt"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".txt")
    }


def _text_variants(text: str) -> list[str]:
    """Return the full text and a terms-only variant.

    Copies of a licence often omit or fill in the appendix, and differ in the publisher's address.
    """
    terms = text.partition("END OF TERMS AND CONDITIONS")[0]
    return [text, terms[max(terms.find("Preamble"), 0) :]]


def _spdx_tags() -> list[tuple[str, str]]:
    """Return (licence, tag) pairs for single- and dual-licence SPDX tags, including deprecated GNU identifiers."""
    suffix_map = {"": "-only", "+": "-or-later", "-or-later": "-or-later"}
    canonical_ids = {spdx_id: spdx_id for spdx_id in _NAMES} | {
        gnu_id + old: gnu_id + new for gnu_id in _GNU for old, new in suffix_map.items()
    }
    compound_exprs = [
        (left, operator, right)
        for left, right in permutations(canonical_ids, 2)
        for operator in ("OR", "AND")
    ]
    ids_by_tag = {
        "SPDX-License-Identifier: " + " ".join(tokens): tokens[::2]
        for tokens in [*zip(canonical_ids), *compound_exprs]
    }
    return [
        (canonical_ids[spdx_id], tag)
        for tag, spdx_ids in ids_by_tag.items()
        for spdx_id in spdx_ids
    ]


def known_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for every known text variant. Append your own rows to recognise more."""

    def create_licence_df(rows: list[tuple[str, str]]) -> DataFrame:
        return create_small_df(spark, "licence STRING, text STRING", rows)

    titled_rows = [
        (licence, f"{title}\n{text}")
        for licence, (text, titles) in _TEXTS.items()
        for title in ["", *titles]
    ]
    published_rows = [
        (licence, variant)
        for licence, text in load_published_texts().items()
        for variant in _text_variants(text)
    ]
    nouns = ("program", "library", "file")
    header_rows = [
        (f"{gnu_id}-or-later", GNU_HEADER.format(noun, *header_args))
        for gnu_id, header_args in _GNU.items()
        for noun in nouns
    ]
    notices_df = create_licence_df(
        [(licence, alias) for licence, aliases in _NAMES.items() for alias in aliases]
    )
    for prefixes in (["", "the", "a"], _VERBS, _SUBJECTS):
        notices_df = notices_df.withColumn("beginning", F.explode(F.lit(prefixes)))
        notices_df = notices_df.select(
            "licence", F.concat_ws(" ", "beginning", "text").alias("text")
        )
    return create_licence_df(
        titled_rows + published_rows + header_rows + _spdx_tags()
    ).unionByName(notices_df)
