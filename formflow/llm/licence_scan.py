"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

The canonical form follows the SPDX matching guidelines: case, whitespace, punctuation, list numbers, copyright
lines and spelling variants are ignored, and all other words must match. Any span of whole lines can match, even
across paragraphs, so the scan finds licence files as well as licences, headers and notices embedded in other
documents. Only spans with the same prefix and length as a catalogue entry are hashed, since no others can match.

In rewrapped text, there is no way to tell where a copyright holder's name ends. A text with a copyright notice is
therefore also scanned in an as-written variant that keeps the notice. In that variant, a match may start at any
capitalised word on the copyright line or the next line.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.functions.base import let
from formflow.llm.bloom import bloom_join
from formflow.llm.documents import document_key
from formflow.llm.known_licences import known_licences
from formflow.storage.scratch import materialize

# Maps spelling variants and equivalent words to their canonical form.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilise": "utilize",
    "whilst": "while",
}
# Larger catalogues use a shuffle join on the digests instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 200_000
# Prefix length for candidate lookup, capped at the length of the shortest catalogue entry.
_PREFIX_CHARS = 32
_LONG_LICENCE_CHARS = 5000

# Strips list numbers anywhere in the text but preserves version numbers. This also removes the "c)" from "(c)".
_LIST_NUMBER = (
    r"(?i)((?:version|gpl|mpl|apache|licen[sc]e)[^\p{L}\p{N}]*+[0-9]+)"
    r"|(?<![\p{L}\p{N}.'’])(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)](?!\S)"
)
# Require a symbol, year or placeholder to distinguish a notice from prose that mentions the "copyright notice".
_COPYRIGHT = (
    r"(?i:copyright[\s:]*(\(c\)|\(\s|©|[0-9]{4}|[<\[{])|©|\((c\)|\s)\s*[0-9]{4})"
)
_COPYRIGHT_LINE = r"^[^\p{L}\p{N}]*?" + _COPYRIGHT
_WORD = r"[\p{L}\p{N}]+|&|(?<=[0-9])\+"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
# Never appears in canonical text, so a match cannot span both variants.
_VARIANT_SEPARATOR = "/"


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, sorted ``licences`` and their ``matches`` for every input row, including duplicates.

    A match is (``start``, ``end``, ``licence``), with zero-based line numbers and an exclusive end. ``catalogue`` has
    ``licence`` and ``text`` columns and defaults to ``known_licences``. Catalogue rows containing a null are ignored,
    and a text listed under two licences reports both. "All rights reserved" on or directly below a copyright line
    is reported only if nothing else matches. Matches may be nested, e.g. a licence with and without its title. Null,
    empty and unrecognised texts have no matches.
    """
    digests = _build_catalogue_digests(
        known_licences(docs.sparkSession) if catalogue is None else catalogue
    )
    digest_count, prefix_len = digests.agg(
        F.count("*"), F.least(F.min("length"), F.lit(_PREFIX_CHARS))
    ).first()
    by_prefix = digests.groupBy(F.col("opening").substr(1, prefix_len).alias("opening"))
    prefixes = by_prefix.agg(F.collect_set("length").alias("lengths"))
    if digest_count <= MAX_BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
        prefixes = F.broadcast(prefixes)

    texts = docs.select(document_key(), "text")
    lines = _non_empty_lines(F.col("text"))
    prefix_matches = texts.select(
        "doc", F.inline(let(lines, lambda lines: _line_prefixes(lines, prefix_len)))
    ).join(prefixes, "opening")
    candidates = materialize(
        prefix_matches.groupBy("doc").agg(
            F.collect_set(F.struct("first", "lengths")).alias("beginnings")
        )
    )
    spans = let(lines, lambda lines: _hash_candidate_spans(lines, F.col("beginnings")))
    span_digests = bloom_join(texts, candidates, "doc").select("doc", F.inline(spans))
    matches = _collect_matches(span_digests.join(digests, "digest"))
    joined = docs.select(document_key()).join(matches, "doc", "left")
    sorted_matches = joined.select(
        "doc.doc_id", F.sort_array(F.coalesce("matches", F.array())).alias("matches")
    )
    return sorted_matches.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.licence")).alias("licences"),
        "matches",
    )


def _collect_matches(hits: DataFrame) -> DataFrame:
    """Collect ``matches`` per document, excluding notices quoted in a long licence, such as the GPL's sample header."""
    spans_expr = "collect_set(struct(start, end, licence))"
    is_quoted = "exists(texts, text -> text.licence <> own.licence AND text.start <= own.start AND own.end <= text.end)"
    per_document = hits.groupBy("doc").agg(
        F.expr(
            f"if(bool_and(is_reservation), {spans_expr}, {spans_expr} FILTER (WHERE NOT is_reservation)) AS found"
        ),
        F.expr(f"{spans_expr} FILTER (WHERE length > {_LONG_LICENCE_CHARS}) AS texts"),
    )
    return per_document.selectExpr(
        "doc",
        f"filter(found, own -> array_contains(texts, own) OR NOT {is_quoted}) matches",
    )


def _build_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return ``licence``, ``digest``, ``length`` and prefix (``opening``) for each entry's canonical variants."""

    def to_digest_struct(text: Column) -> Column:
        prefix = text.substr(1, _PREFIX_CHARS).alias("opening")
        return F.struct(
            _digest(F.array(text)).alias("digest"),
            F.length(text).alias("length"),
            prefix,
        )

    variants = F.split(
        F.array_join(_non_empty_lines(F.col("text"))["text"], ""), _VARIANT_SEPARATOR
    )
    digests = catalogue.select(
        "licence", F.inline(F.transform(variants, to_digest_struct))
    )
    return materialize(digests.distinct()).dropna()


def _digest(lines: Column) -> Column:
    return let(
        F.array_join(lines, ""),
        lambda text: F.when(text != "", F.unhex(F.sha2(text, 256))),
    )


def _canonicalize_line(line: Column) -> Column:
    """Normalise and concatenate the line's words so that wrapping and hyphenation do not affect matching."""
    spellings = F.from_json(F.lit(json.dumps(SPELLINGS)), "map<string,string>")

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*SPELLINGS), spellings[word]).otherwise(word)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(F.lower(line), F.lit(_WORD), 0), normalize_spelling
        ),
        "",
    )


def _non_empty_lines(text: Column) -> Column:
    """Return the ``text`` and ``number`` of each non-empty canonical line, followed by any ``as_written`` variant."""

    def to_line_struct(
        canonical: Column, line_number: Column, as_written: bool
    ) -> Column:
        return F.struct(
            canonical.alias("text"),
            line_number.alias("number"),
            F.lit(as_written).alias("as_written"),
        )

    def drop_rights_reserved(lines: Column) -> Column:
        def null_if_rights_reserved(line: Column, idx: Column) -> Column:
            return F.when(
                (line != _RIGHTS_RESERVED_TEXT)
                | (idx == 0)
                | F.isnotnull(F.get(lines, idx - 1)),
                line,
            )

        return F.transform(
            lines,
            lambda line, idx: to_line_struct(
                null_if_rights_reserved(line, idx), idx, False
            ),
        )

    def split_copyright_line(line: Column, idx: Column, lines: Column) -> Column:
        may_contain_holder = F.concat_ws(" ", F.get(lines, idx - 1), line).rlike(
            _COPYRIGHT
        )
        parts = F.when(may_contain_holder, F.split(line, r"\s(?=\p{Lu})")).otherwise(
            F.array(line)
        )
        return F.transform(
            parts, lambda part: to_line_struct(_canonicalize_line(part), idx, True)
        )

    def build_variants(lines: Column) -> Column:
        canonical = F.transform(
            lines,
            lambda line: F.when(~line.rlike(_COPYRIGHT_LINE), _canonicalize_line(line)),
        )
        separator = to_line_struct(F.lit(_VARIANT_SEPARATOR), F.lit(0), True)
        as_written_lines = F.concat(
            F.array(separator),
            F.flatten(
                F.transform(
                    lines, lambda line, idx: split_copyright_line(line, idx, lines)
                )
            ),
        )
        return F.concat(
            let(canonical, drop_rights_reserved),
            F.when(text.rlike(_COPYRIGHT), as_written_lines).otherwise(F.array()),
        )

    unnumbered_lines = F.split(F.regexp_replace(text, _LIST_NUMBER, "$1"), "\n")
    return F.filter(
        let(unnumbered_lines, build_variants), lambda line: line["text"] != ""
    )


def _line_prefixes(lines: Column, prefix_len: int) -> Column:
    """Return each line's index (``first``) and the ``prefix_len`` characters starting at that line (``opening``)."""

    def get_prefix(line: Column, idx: Column) -> Column:
        lookahead = F.transform(
            F.sequence(idx, idx + prefix_len - 1),
            lambda next_idx: F.get(lines, next_idx)["text"].substr(1, prefix_len),
        )
        head = line["text"].substr(1, prefix_len)
        return F.when(F.length(head) == prefix_len, head).otherwise(
            F.array_join(lookahead, "").substr(1, prefix_len)
        )

    return F.transform(
        lines,
        lambda line, idx: F.struct(
            idx.alias("first"), get_prefix(line, idx).alias("opening")
        ),
    )


def _hash_candidate_spans(lines: Column, candidates: Column) -> Column:
    """Return ``start``, ``end`` and ``digest`` for spans matching a candidate's ``first`` line and ``lengths``."""
    bits = F.sequence(F.log2(F.size(lines)).cast("int"), F.lit(0))
    strides = F.transform(bits, lambda bit: F.pow(2, bit).cast("int"))

    def prefix_sum_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, idx: value + F.coalesce(F.get(sums, idx - stride), F.lit(0)),
        )

    def hash_span(first: Column, last: Column) -> Column:
        first_line = F.get(lines, first)
        return F.struct(
            first_line["number"].alias("start"),
            (F.get(lines, last)["number"] + 1).alias("end"),
            _digest(
                F.transform(
                    F.sequence(first, last), lambda idx: F.get(lines, idx)["text"]
                )
            ).alias("digest"),
            (
                first_line["as_written"]
                & F.lit(_RIGHTS_RESERVED_TEXT).startswith(first_line["text"])
            ).alias("is_reservation"),
        )

    def build_spans(candidate: Column, end_offsets: Column) -> Column:
        def find_line_ending_at(offset: Column) -> Column:
            def bisect_step(idx: Column, stride: Column) -> Column:
                return F.when(
                    F.get(end_offsets, idx + stride) <= offset, idx + stride
                ).otherwise(idx)

            return F.aggregate(
                strides,
                F.lit(-1),
                bisect_step,
                lambda idx: F.when(F.get(end_offsets, idx) == offset, idx),
            )

        start_offset = F.coalesce(F.get(end_offsets, candidate["first"] - 1), F.lit(0))
        last_indices = F.array_compact(
            F.transform(
                candidate["lengths"],
                lambda length: find_line_ending_at(start_offset + length),
            )
        )
        return F.transform(
            last_indices, lambda last: hash_span(candidate["first"], last)
        )

    # Prefix sum of line lengths: add the values 1, 2, 4, ... positions back. The stride order does not matter.
    end_offsets = F.aggregate(
        strides,
        F.transform(lines, lambda line: F.length(line["text"])),
        prefix_sum_step,
    )
    return let(
        end_offsets,
        lambda end_offsets: F.flatten(
            F.transform(
                candidates, lambda candidate: build_spans(candidate, end_offsets)
            )
        ),
    )
