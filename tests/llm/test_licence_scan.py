import re
import textwrap
from collections import defaultdict
from itertools import accumulate

from formflow.llm import known_licences
from formflow.llm.known_licences import ALL_RIGHTS_RESERVED
from formflow.llm.licence_scan import SPELLINGS, scan_licences
from formflow.llm.queries import document_licences
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support.plans import executed_plan

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_detects_licence_notices(result_of, corpus_dir):
    results = index_by_doc_id(result_of(document_licences, corpus_dir))
    for row in read_table_rows(corpus_dir):
        lines = enumerate((row["text"] or "").split("\n"))
        matches = {
            f"{NOTICES[line]}:{i}:{i + 1}": NOTICES[line]
            for i, line in lines
            if line in NOTICES
        }
        assert results[row["doc_id"]]["matches"] == ",".join(matches)
        assert results[row["doc_id"]]["licences"] == ",".join(
            sorted(set(matches.values()))
        )


def test_plan_has_no_python_operators(spark, odd_texts_dir):
    plan = executed_plan(document_licences(spark, odd_texts_dir))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))


def test_matching_tolerates_formatting_and_spelling_variants_but_not_rewording(spark):
    # The copyright holders in this test are fictional.
    british = (
        known_licences.MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    bulleted = (
        known_licences.BSD_3_CLAUSE.replace("1.", " *")
        .replace("2.", "(b)")
        .replace("HOLDER ", "OWNER ")
    )
    header = textwrap.indent(
        f"Copyright 2021 Example Ltd\n\n{known_licences.APACHE_HEADER}", " * "
    )
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2020 A. Nobody\r\n\r\n{textwrap.fill(british.upper(), 31)}\n",
            ["MIT"],
        ),
        (f"© 1999 Example Inc.\nAll rights reserved.\n\n{bulleted}", ["BSD-3-Clause"]),
        (
            known_licences.BSD_2_CLAUSE.replace("above copyright", "above\ncopyright"),
            ["BSD-2-Clause"],
        ),
        (f"/*\n{header.replace('http:', 'https:')}\n */", ["Apache-2.0"]),
        (
            f"{generate_text(0, 30)}\n\n{textwrap.fill(known_licences.ISC)}\n\n{generate_text(1, 30)}",
            ["ISC"],
        ),
        (
            "// SPDX-License-Identifier: MPL-2.0\nx\n# This file is released under GPLv2",
            ["GPL-2.0-only", "MPL-2.0"],
        ),
        (known_licences.MIT.replace("free of charge", "for a fee"), []),
        ("This is not released under the MIT License.", []),
        ("Copyright 2020 A. Nobody\n\n---", []),
    ]
    results = index_by_doc_id(
        scan_licences(make_documents_df(spark, enumerate(text for text, _ in cases)))
    )
    assert [results[doc_id]["licences"] for doc_id in range(len(cases))] == [
        licences for _, licences in cases
    ]


def test_detects_multi_paragraph_licences_embedded_in_other_text(spark):
    header = textwrap.indent(known_licences.APACHE_HEADER, "# ")
    texts = [
        f"{header}\n\nimport os",
        f"#!/bin/sh\n{header}\nexit 0",
        f"{generate_text(0, 12)}\n\n{known_licences.MIT}\n\n{generate_text(1, 30)}",
        "\n\n".join(["Before", *known_licences.ISC.split(), "After"]),
        f"{generate_text(0, 12)}\n\n{known_licences.MIT.replace('sell', 'rent')}",
    ]
    assert [
        row.matches
        for row in sorted(
            scan_licences(make_documents_df(spark, enumerate(texts))).collect()
        )
    ] == [
        [(0, 8, "Apache-2.0")],
        [(1, 9, "Apache-2.0")],
        [(2, 14, "MIT")],
        [(2, 2 * len(known_licences.ISC.split()) + 1, "ISC")],
        [],
    ]


def test_matches_long_licences_by_full_text(spark):
    published_texts = known_licences.load_published_texts()
    assert {"Apache-2.0", "CC0-1.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(
        published_texts
    )
    cases = [
        (variant, [licence])
        for licence, text in published_texts.items()
        for variant in (
            text,
            f"{generate_text(0, 30)}\n{text.partition('END OF TERMS')[0]}\n{generate_text(1, 30)}",
        )
    ]
    # Modified terms no longer match the licence, so the standard header in its appendix is matched on its own.
    modified_text = published_texts["GPL-3.0-only"].replace(
        "royalty-free", "royalty-paid"
    )
    cases += [
        (modified_text.partition("END OF TERMS")[0], []),
        (modified_text, ["GPL-3.0-or-later"]),
    ]
    results = index_by_doc_id(
        scan_licences(make_documents_df(spark, enumerate(text for text, _ in cases)))
    )
    assert [results[doc_id]["licences"] for doc_id in range(len(cases))] == [
        licences for _, licences in cases
    ]


def test_supports_custom_catalogue(spark):
    entries = [
        ("Own", "Do as you please."),
        ("Alias", "do as you PLEASE"),
        ("Blank", "..."),
        (None, "a"),
        ("b", None),
    ]
    catalogue_df = spark.createDataFrame(entries, "licence string, text string")
    results = index_by_doc_id(
        scan_licences(
            make_documents_df(spark, enumerate(["Do as\nyou please!", "", "a"])),
            catalogue_df,
        )
    )
    assert [results[doc_id]["licences"] for doc_id in range(3)] == [
        ["Alias", "Own"],
        [],
        [],
    ]


def test_matches_licences_regardless_of_line_wrapping(spark):
    # The copyright holder in this test is fictional.
    texts = known_licences.load_published_texts() | {
        "MIT": f"MIT License Copyright (c) 2020 A Nobody {known_licences.MIT}",
        "BSD-3-Clause": f"Copyright 2020 A. Nobody. All rights reserved. {known_licences.BSD_3_CLAUSE}",
        "GPL-3.0-or-later": known_licences.GNU_HEADER.format("program", "General", "3"),
        ALL_RIGHTS_RESERVED: "Copyright 2020 A. Nobody. All rights reserved.",
    }
    wrappers = [
        textwrap.TextWrapper(width, break_long_words=False)
        for width in (23, 60, 79, 10**6)
    ]
    cases = [
        (wrapper.fill(text), [licence])
        for licence, text in texts.items()
        for wrapper in wrappers
    ]
    tags = {
        "GPL-2.0": ["GPL-2.0-only"],
        "GPL-2.0+": ["GPL-2.0-or-later"],
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    }
    cases += [
        (f"// SPDX-License-Identifier: {tag}", licences)
        for tag, licences in tags.items()
    ]
    cases.append(("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007\n" * 8000, []))
    results = index_by_doc_id(
        scan_licences(make_documents_df(spark, enumerate(text for text, _ in cases)))
    )
    assert [results[doc_id]["licences"] for doc_id in range(len(cases))] == [
        licences for _, licences in cases
    ]


def test_query_matches_brute_force_scan_of_all_line_ranges(
    spark, result_of, sample_dir
):
    def normalize(text):
        return "".join(
            SPELLINGS.get(word, word)
            for word in re.findall(r"[^\W_]+|&|(?<=\d)\+", text.lower())
        )

    licences_by_text = defaultdict(set)
    results = index_by_doc_id(result_of(document_licences, sample_dir))
    for licence, text in known_licences.known_licences(spark).collect():
        licences_by_text[normalize(text)].add(licence)
    for row in read_table_rows(sample_dir):
        lines = [
            (i, normalized)
            for i, line in enumerate(row["text"].split("\n"))
            if (normalized := normalize(line))
        ]
        matches = [
            f"{licence}:{start}:{last + 1}"
            for offset, (start, _) in enumerate(lines)
            for (last, _), span_text in zip(
                lines[offset:],
                accumulate(normalized for _, normalized in lines[offset:]),
            )
            for licence in sorted(licences_by_text.get(span_text, ()))
        ]
        assert results[row["doc_id"]]["matches"] == ",".join(matches)
