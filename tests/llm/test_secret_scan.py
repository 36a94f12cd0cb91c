"""Test secret detection and redaction. All keys, tokens and passwords in this module are fake."""

import hashlib
import random
import string
from itertools import batched

import pyarrow.parquet as pq

from formflow.llm.queries import document_secrets
from formflow.llm.secret_scan import RANDOM_KIND, find_secrets, redact_secrets
from tests.llm.brute_force import find_secrets_by_pattern
from tests.llm.corpus import (
    index_by_doc_id,
    document_table,
    make_documents_df,
    read_table_rows,
)


def find_secret_spans(spark, texts: list[str]) -> list[list[tuple]]:
    return [
        list(map(tuple, row.spans))
        for row in sorted(
            find_secrets(make_documents_df(spark, enumerate(texts))).collect()
        )
    ]


def test_query_reports_known_patterns_and_ignores_prose(result_of, corpus_dir):
    results = index_by_doc_id(result_of(document_secrets, corpus_dir))
    for row in read_table_rows(corpus_dir):
        spans = find_secrets_by_pattern(row["text"], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert results[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }


def test_query_reports_assignment_span_starting_at_keyword(spark, tmp_path):
    text = f"\U0001f600 Token = '{'ab' * 12}' passwd=12345 api_key:AKIA{'A' * 16}"
    pq.write_table(document_table([(1, text)]), tmp_path / "documents.parquet")
    serialized_spans = "assign:2:35,hex:11:35,assign:50:78,access:58:78"
    [row] = document_secrets(spark, str(tmp_path)).collect()
    assert tuple(row) == (
        1,
        2,
        1,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_pattern_edge_cases_match_brute_force(spark):
    texts = [
        "\U0001f600é API_KEY : 'abc.12' passwd=12345 toKen=abcdefg ſecret=abcdefg",
        "token=token=abcdef token=token: abcdef secret\t=abcdef",
        f"xAKIA{'A' * 16} AKIA{'B' * 15} akia{'C' * 16} {'a' * 23} {'0' * 24}G",
        f'"password":"{"ab" * 12}" token=AKIA{"7" * 24}',
    ]
    assert find_secret_spans(spark, texts) == [
        find_secrets_by_pattern(text) for text in texts
    ]


def test_detects_random_strings(spark):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(24, 124)
    ]
    results = find_secret_spans(spark, [f"größe {key}, and more" for key in keys])
    assert sum(
        spans == [(RANDOM_KIND, 6, 6 + len(key))] for key, spans in zip(keys, results)
    ) >= 0.98 * len(keys)


def test_detects_single_case_random_strings(spark):
    rng = random.Random(0)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (32, 64) * 50
    ]
    keys += [f"{key[:15]}7{key[16:]}" for key in keys] + [
        f"service_account_{key}" for key in keys
    ]
    results = find_secret_spans(spark, [f"use {key} here" for key in keys])
    assert sum(
        spans == [(RANDOM_KIND, 4, 4 + len(key))] for key, spans in zip(keys, results)
    ) >= 0.95 * len(keys)


def test_query_detects_keys_in_urls_and_hyphenated_keys(spark, tmp_path):
    rng = random.Random(0)
    upper_alphanumeric = string.ascii_uppercase + string.digits
    webhook_prefix = "com/services/incoming/webhooks/notifications/channel/"
    keys = [
        webhook_prefix
        + "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(500)
    ]
    for alphabet in (
        upper_alphanumeric,
        upper_alphanumeric.lower(),
        string.ascii_uppercase,
        string.ascii_lowercase,
    ):
        keys += [
            "-".join("".join(rng.choices(alphabet, k=5)) for _ in range(5))
            for _ in range(500)
        ]
    texts = [f"see https://example.{key} left-hand-side-rule-book" for key in keys]
    pq.write_table(document_table(enumerate(texts)), tmp_path / "documents.parquet")
    results = index_by_doc_id(document_secrets(spark, str(tmp_path)))
    hits = [
        results[doc_id]["spans"] == f"{RANDOM_KIND}:20:{20 + len(key)}"
        for doc_id, key in enumerate(keys)
    ]
    assert all(sum(format_hits) >= 0.95 * 500 for format_hits in batched(hits, 500))


def test_does_not_flag_long_words(spark):
    words = [
        "antidisestablishmentarianism KRAFTFAHRZEUGHAFTPFLICHTVERSICHERUNG Stromkennzeichnungsverordnung",
        f"internationalization/{hashlib.sha256(b'').hexdigest().upper()}",
    ]
    assert find_secret_spans(spark, words) == [[]] * len(words)


def test_does_not_flag_digests_or_identifiers(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha256(b"").hexdigest().upper(),
        f"repo/commit/{hashlib.sha1(b'').hexdigest().upper()}",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "AbstractSingletonProxyFactoryBean parseHttp2FrameHeaders MAX_QUEUE_SIZE_X86_64_V2",
        "/usr/lib/python3/site-packages/pkg 2024-01-01_2024-12-31_0001 Donaudampfschifffahrtsgesellschaft",
    ]
    assert find_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)


def test_redacts_overlapping_secrets_once(spark):
    texts = [f"é token = '{'ab' * 12}' and xK9mQ2vL7pZ4wR8tB3nY6cJ1", "nothing", None]
    redacted = sorted(
        redact_secrets(make_documents_df(spark, enumerate(texts)), mask="***").collect()
    )
    assert [row.text for row in redacted] == [
        "é token = '***' and ***",
        "nothing",
        None,
    ]


def test_redacts_all_secrets_in_long_text(spark):
    lines = [
        f"{hashlib.sha1(str(i).encode()).hexdigest()} größe.txt" for i in range(6_000)
    ]
    [redacted] = redact_secrets(
        make_documents_df(spark, [(1, "\n".join(lines))]), mask="*"
    ).collect()
    assert redacted.text.split("\n") == ["* größe.txt"] * len(lines)


def test_redaction_accepts_scan_options(spark):
    docs_df = make_documents_df(spark, [(1, "use xK9mQ2vL7pZ4 here")])
    assert redact_secrets(docs_df).first().text == "use xK9mQ2vL7pZ4 here"
    assert redact_secrets(docs_df, min_length=12).first().text == "use [SECRET] here"
