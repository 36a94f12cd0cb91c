"""Detect secrets with regex patterns, and random strings by their tokenizer compression ratio.

A byte-pair encoding (BPE) vocabulary encodes words and names at three or more characters per token. A generated key
matches none of its merges and splits into tokens of one or two characters. Digests, UUIDs and word-based identifiers
are benign regardless of their ratio, so they are excluded first. Single-case runs longer than a typical word are not
exempt and must still pass the compression check.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from formflow.llm.documents import row_struct

# Known secret formats as kind -> (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 32 << 20
# Single-case runs longer than this are not assumed to be words.
MAX_WORD_LENGTH = 19
# Long compound words in underrepresented languages also compress poorly, so long runs use a lower threshold.
_LONG_RUN_FACTOR = 0.95
# Pre-tokenization regex, applied before the BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Public digests and IDs, standalone or within a path: UUIDs, hex MD5 and SHA digests, and subresource integrity hashes.
_DIGEST = re.compile(
    r"(?i)(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|sha(?:1|256|384|512)-[a-z0-9+/]+=*)(?![a-z0-9])"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ONE_CASE_RUN = re.compile(
    r"[A-Z]?[a-z]+(?:[0-9]{1,3}[a-z]+)*|[A-Z]+(?:[0-9]{1,3}[A-Z]+)*(?![a-z])"
)
_SEPARATORS = re.compile(r"[+/_=-]")
_DIGITS_IN_A_WORD = re.compile(r"[0-9](?=[A-Za-z])")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each input row, including duplicates.

    Spans are (``kind``, ``start``, ``end``) structs sorted by start, then kind. Offsets are zero-based code points with
    an exclusive end. Each of the ``SECRET_PATTERNS`` is matched independently, so spans may overlap. Any other run of
    at least ``min_length`` base64 or URL-safe characters is reported as ``random`` if its compression ratio is below
    ``max_chars_per_token``. A word-like string is reported only if it has an overlong single-case run more than 5%
    below that threshold. To catch keys surrounded by words, each long separator-delimited part and each run of
    equal-length groups is also tested. Null and empty texts have no spans.

    An assignment's span covers only its value. With ``whole_matches``, it starts at the keyword instead.

    ``vocabulary_path`` is a tiktoken rank file and defaults to the one in ``TOKENIZER_DIR``. It is read on the driver
    and serialized with the tasks, so executors do not need a local copy.
    """
    spans = _secret_spans(
        vocabulary_path, min_length, max_chars_per_token, whole_matches
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    mask: str = "[SECRET]",
    **options,
) -> DataFrame:
    """Return all rows, replacing each span that ``find_secrets`` reports for the same options with ``mask``.

    Overlapping or adjacent spans share one mask. Texts without secrets, including null and empty ones, are unchanged.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist())
        redacted = [
            (
                _mask_spans(text.decode(errors="replace"), row_spans, mask)
                if row_spans
                else None
            )
            for text, row_spans in pairs
        ]
        return pa.array(redacted, pa.string())

    spans_df = docs.select(
        row_struct(), _secret_spans(vocabulary_path, **options).alias("spans")
    )
    masked = F.arrow_udf(redact_batch, "string")(
        F.when(F.size("spans") > 0, F.col("row.text")), "spans"
    )
    return spans_df.select(
        F.col("row").withField("text", F.coalesce(masked, "row.text")).alias("row")
    ).select("row.*")


def is_benign(candidate: str) -> bool:
    """Return whether the string contains only digests, numbers and words, e.g. ``parseHttp2Frame`` or a path."""
    return _looks_like_words(candidate) and not _find_long_runs(candidate)


def _find_equal_length_groups(candidate: str) -> Iterator[str]:
    """Yield runs of three or more equal-length parts, as in product keys. All-digit runs are skipped."""
    for length, run in groupby(_SEPARATORS.split(candidate), len):
        if (
            len(parts := list(run)) >= 3
            and length >= 4
            and not "".join(parts).isdigit()
        ):
            yield "-".join(parts)


def _find_long_runs(candidate: str) -> list[str]:
    return [
        run
        for run in _ONE_CASE_RUN.findall(_DIGEST.sub("", candidate))
        if len(run) > MAX_WORD_LENGTH
    ]


def _looks_like_words(candidate: str) -> bool:
    without_digests = _DIGEST.sub("", candidate)
    lengths = [len(part) for part in _NAME_PART.findall(without_digests)]
    num_word_chars = sum(length for length in lengths if length >= 3)
    return (
        num_word_chars >= 0.75 * sum(lengths)
        and len(_DIGITS_IN_A_WORD.findall(without_digests)) <= 1
    )


def _secret_spans(
    vocabulary_path: str | None,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
    whole_matches: bool = False,
) -> Column:
    ranks = _read_vocabulary(vocabulary_path)
    candidate_regex = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
    prefilter = "|".join(
        f"(?:{pattern})"
        for pattern in [
            candidate_regex.pattern,
            *(regex for regex, _ in SECRET_PATTERNS.values()),
        ]
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _build_encoding(ranks)

        def compresses_poorly(string: str, factor: float = 1.0) -> bool:
            return len(string) < factor * max_chars_per_token * len(
                encoding.encode_ordinary(string)
            )

        def is_random(string: str) -> bool:
            without_digests = _DIGEST.sub("", string)
            parts = [
                part
                for part in _SEPARATORS.split(without_digests)
                if len(part) >= min_length
            ]
            groups = [
                run
                for run in _find_equal_length_groups(without_digests)
                if len(run) >= min_length
            ]
            return any(map(is_key, [string, *parts])) or any(
                map(compresses_poorly, groups)
            )

        def is_key(string: str) -> bool:
            if is_benign(string):
                return False
            if _looks_like_words(string):
                return any(
                    compresses_poorly(run, _LONG_RUN_FACTOR)
                    for run in _find_long_runs(string)
                )
            return compresses_poorly(string)

        for texts in batches:
            spans = [[] for _ in range(len(texts))]
            # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python can.
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, prefilter).fill_null(False)
            ):
                text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
                spans[row] = _find_spans(
                    text, candidate_regex, is_random, whole_matches
                )
            yield pa.array(spans, _SPANS_TYPE)

    return F.arrow_udf(scan, from_arrow_type(_SPANS_TYPE))("text")


def _find_spans(
    text: str,
    candidate_regex: re.Pattern,
    is_random: Callable[[str], bool],
    whole_matches: bool,
) -> list[Span]:
    spans = [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    reported = np.zeros(len(text), bool)
    for _, start, end in spans:
        reported[start:end] = True
    for match in candidate_regex.finditer(text):
        if not reported[match.start() : match.end()].all() and is_random(match[0]):
            spans.append((RANDOM_KIND, *match.span()))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    """Mask spans in a single pass, avoiding O(text length * spans) work. Spans must be sorted by start."""
    segments = [text[: spans[0]["start"]]]
    masked_end = spans[0]["end"]
    for span in spans[1:]:
        if span["start"] > masked_end:
            segments.append(text[masked_end : span["start"]])
        masked_end = max(masked_end, span["end"])
    return mask.join([*segments, text[masked_end:]])


def _read_vocabulary(path: str | None) -> bytes:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tiktoken rank file, or set TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary.")
    return file.read_bytes()


def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    fields = ranks.split()
    merges = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )
