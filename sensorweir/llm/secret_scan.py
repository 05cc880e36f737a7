"""Credential detection and redaction, in a single pass over each text and without a shuffle.

An Aho-Corasick automaton finds the keywords of all rules at once. Each rule's regex is evaluated
only at its keyword positions, anchored there, and matches are validated with the rule's checksum.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from sensorweir.llm.checksums import (
    BASE58,
    BECH32,
    base58_check_holds,
    bech32_holds,
    crc32_suffix_holds,
)
from sensorweir.llm.columns import slice_udf, text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    The secret is the pattern's `value` capture group, or the whole match if there is no such group.
    Every match must start with one of `keywords` (case-insensitive). A rule without keywords sets
    `alphabet` instead, and is evaluated at runs of at least `min_length` of those characters.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", ("AKIA",), min_length=20),
    SecretRule("hex", r"[0-9a-f]+", alphabet="0123456789abcdef", min_length=24),
)

# Rules for the published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "github",
        r"gh[pousr]_[A-Za-z0-9]{36}",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        checksum=crc32_suffix_holds,
    ),
    SecretRule("npm", r"npm_[A-Za-z0-9]{36}", ("npm_",), checksum=crc32_suffix_holds),
    SecretRule(
        "age",
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        ("AGE-SECRET-KEY-1",),
        checksum=bech32_holds,
    ),
    SecretRule(
        "wallet",
        rf"[xt]prv[{BASE58}]{{107}}",
        ("xprv", "tprv"),
        checksum=base58_check_holds,
    ),
    SecretRule(
        "pem",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[^-]*(?:-[^-]+)*-----END \1-----",
        ("-----BEGIN ",),
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


class Finding(NamedTuple):
    """The spans of a match and its secret value, as 0-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


_FINDINGS_SCHEMA = (
    "array<struct<kind string, start int, end int, value_start int, value_end int>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **dict.fromkeys(Finding._fields[1:], pa.int32())})
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column with every `Finding` in `text`, sorted by start and then rule order.

    Matches of one kind are leftmost and non-overlapping; matches of different kinds may overlap.
    Matches that are too short or fail their checksum are dropped.

    Null or empty text gives an empty list, and long text is never truncated. All rows are kept,
    including duplicates. An existing `secrets` column is replaced. Empty input gives empty output.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(SecretScanner(rules).findings, texts.to_pylist()), _FINDINGS_ARROW_TYPE
        )

    return docs.withColumn(
        "secrets", slice_udf(scan, _FINDINGS_SCHEMA)(text_or_empty("text"))
    )


def redact_text(
    text: Column, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> Column:
    """Replace each secret value with `mask`. Return null if the text is null or has no secrets.

    Overlapping values share one mask, and chained assignments are redacted through their last value.
    Texts without secrets are not sent back from the Python worker.
    """

    def redact(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules, chained=True)
        redacted = [
            _mask_findings(text, scanner.findings(text), mask)
            for text in texts.to_pylist()
        ]
        return pa.array(redacted, pa.string())

    return slice_udf(redact, "string")(text_or_empty(text))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Redact the secrets in `text`, and update `n_chars` if that column exists.

    All rows are kept. Rows without secrets, including those with null or empty text, are unchanged.
    """
    redacted = redact_text(col("text"), rules)
    updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(F.length(redacted), "n_chars")
    return docs.withColumns(updates)


class SecretScanner:
    """Scans text for secrets that match a set of rules.

    If `chained`, a keyword that ends one match may start the next, as in `token = secret = x`.
    Only the last few characters of a match are rescanned, which keeps the scan linear.
    """

    def __init__(self, rules: Sequence[SecretRule], chained: bool = False):
        self._rules = rules
        max_keyword_len = max(
            (len(keyword) for rule in rules for keyword in rule.keywords), default=0
        )
        self._overlap = max_keyword_len + len("=") if chained else 0
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        self._alphabets = {}
        for rule_idx, rule in enumerate(rules):
            for keyword in map(str.lower, rule.keywords):
                entries = self._automaton.get(keyword, [])
                self._automaton.add_word(keyword, [*entries, (len(keyword), rule_idx)])
            if rule.alphabet:
                self._alphabets[rule_idx] = bytes(
                    chr(byte) in rule.alphabet for byte in range(256)
                )
        self._automaton.make_automaton()

    def findings(self, text: str) -> list[Finding]:
        results = []
        resume_offsets = [0] * len(self._rules)
        for start, rule_idx in sorted(self._hits(text)):
            match = start >= resume_offsets[rule_idx] and self._patterns[
                rule_idx
            ].match(text, start)
            if not match:
                continue
            resume_offsets[rule_idx] = match.end() - self._overlap
            rule = self._rules[rule_idx]
            group = match.re.groupindex.get("value", 0)
            value = match[group]
            if len(value) >= rule.min_length and (
                not rule.checksum or rule.checksum(value)
            ):
                results.append(Finding(rule.kind, *match.span(), *match.span(group)))
        return results

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each candidate match."""
        # Encode one byte per code point so that byte offsets equal offsets in the text.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._automaton):
            for last_idx, entries in self._automaton.iter(ascii_bytes.lower().decode()):
                yield from (
                    (last_idx + 1 - length, rule_idx) for length, rule_idx in entries
                )
        for rule_idx, alphabet_table in self._alphabets.items():
            in_alphabet = ascii_bytes.translate(alphabet_table) + b"\0"
            min_run = b"\1" * self._rules[rule_idx].min_length
            start = in_alphabet.find(min_run)
            while start >= 0:
                yield start, rule_idx
                start = in_alphabet.find(min_run, in_alphabet.index(b"\0", start))


def _mask_findings(text: str, findings: Sequence[Finding], mask: str) -> str | None:
    if not findings:
        return None
    unmasked_parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.value_end) for finding in findings
    ):
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
