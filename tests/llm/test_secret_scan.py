"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorweir.llm import queries
from sensorweir.llm.checksums import BASE58, BASE62, base58_check_holds, bech32_holds
from sensorweir.llm.secret_scan import (
    RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, get_physical_plan

UNANCHORED_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: \"'\né😀?",
    *["token", "PassWord", "passwd", "API_KEY", "apikey", "\u017fecret", "to\u212aen"],
    *["secretoken", "AKIA", "akia", "ABCDEFGH", "0123456789ab", "abc", "x-y"],
]


def scan_unanchored(text: str) -> list[tuple]:
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            UNANCHORED_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def make_crc_token(prefix: str) -> str:
    body = "MadeUpForTheTest" + "Z" * 14
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(42) + b"made up for the test".ljust(32)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum, "big"), BASE58, 111)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_full_text_scan(text):
    assert [
        finding[:3] for finding in SecretScanner(RULES).findings(text)
    ] == scan_unanchored(text)


def test_rejected_match_still_suppresses_overlapping_matches():
    assert SecretScanner(RULES).findings("token=token: abcdefgh") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("wallet", make_wallet_key()),
    ],
    ids=["github", "npm", "wallet"],
)
def test_checksum_validation_rejects_false_positives(kind, secret):
    scanner = SecretScanner(RULES)
    end = 2 + len(secret)
    assert scanner.findings(f"é {secret}.") == [(kind, 2, end, 2, end)]
    assert scanner.findings(f"é {secret[:20]}k{secret[21:]}.") == []


def test_checksums_accept_published_vectors_and_reject_corrupted_ones():
    assert bech32_holds("A12UEL5L") and not bech32_holds("A12UEL5M")
    assert base58_check_holds("1111111111111111111114oLvT2")
    assert not base58_check_holds("1111111111111111111114oLvT3")


def test_detects_entire_pem_block():
    kind = "TEST PRIVATE KEY"
    block = f"-----BEGIN {kind}-----\nProc-Type: 4\nbWFkZSB1cA==\n-----END {kind}-----"
    assert [finding[:3] for finding in SecretScanner(RULES).findings(block)] == [
        ("pem", 0, len(block))
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "word " * 500_000 + "secret=abcdef"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(9, "token: " + "a" * 24)] * 2,
    ]
    findings_df = find_secrets(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        findings_df.select("doc_id", "secrets.start"),
        [
            (doc_id, [start for _, start, _ in scan_unanchored(text or "")])
            for doc_id, text in rows
        ],
    )


def test_redaction_masks_values_and_preserves_clean_rows(spark):
    rows = [
        (1, f"é token: {'a' * 24} and AKIA{'X' * 16}.", 99),
        (2, "clean", 99),
        (3, None, None),
        (4, "", 0),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert get_physical_plan(redacted_df).count("over_slices") == 1
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [(1, "é token: [REDACTED] and [REDACTED].", 35), *rows[1:]],
    )


def test_redaction_handles_chained_assignments(spark):
    expected_by_input = {
        'api_key = token = "madeup123"': 'api_key = token = "[REDACTED]"',
        "secret: db.password='madeup123'": "secret: [REDACTED]'[REDACTED]'",
        "token=" * 200_000 + " madeup123": "token=[REDACTED] [REDACTED]",
        "secret: token: none": "secret: token: none",
    }
    docs_df = documents(spark, enumerate(expected_by_input))
    assert_same_rows(redact_secrets(docs_df), enumerate(expected_by_input.values()))


def test_query_matches_full_text_scan(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        findings = scan_unanchored(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in findings)
        counts = [
            sum(span[0] == kind for span in findings) for kind in UNANCHORED_PATTERNS
        ]
        return doc_id, *counts, digest(serialized_spans), serialized_spans

    expected = [
        build_expected_row(*row)
        for row in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_report(spark, sample_dir), expected)
