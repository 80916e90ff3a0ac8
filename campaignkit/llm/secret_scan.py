"""Secrets in texts: passwords and tokens in assignments, cloud access keys, long hex strings,
and service tokens that carry a checksum.

An Aho-Corasick automaton finds the fixed words of all kinds in one pass over a text, and a
kind's regular expression is tried only where one of its words begins. Tokens with an embedded
checksum count only when it is right. Long hex strings have no fixed word: they are the one
kind found by a direct scan.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, texts, with_results, with_text

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SERVICE = re.compile(r"(?:gh[oprsu]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "service")
# Fixed words in lower case, by kind.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "service": ("gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"),
}
SPAN = "array<struct<kind: string, start: int, end: int>>"
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits, as in service tokens."""
    value = 0
    for digit in check:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum_holds(match[1], match[2])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in code points, by start and then by kind.

    Spans of one kind never overlap: the leftmost match wins, also when it then proves too
    short to be a secret. Spans of different kinds may.
    """
    lowered = text.lower()
    if len(lowered) != len(text):  # some letters grow when lower-cased
        lowered = text.translate(_ASCII_LOWER)
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    patterns = {"assign": ASSIGN, "access": ACCESS, "service": SERVICE}
    done = dict.fromkeys(patterns, 0)
    hits = sorted((last - length + 1, kind) for last, (kind, length) in _keywords().iter(lowered))
    for start, kind in hits:
        if start >= done[kind] and (match := patterns[kind].match(text, start)):
            done[kind] = match.end()
            if _accepted(kind, match):
                found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every secret replaced by its kind in brackets; overlapping ones by the first."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind} secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``secrets``, the spans in every text, and ``redacted``.

    ``redacted`` is the text without its secrets, null when it has none. Null texts are empty.
    ``keep`` must not hold either name.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        spans, redacted = [], []
        for text in texts(batch, "text"):
            found = find_secrets(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            redacted.append(redact(text, found) if found else None)
        return {"secrets": spans, "redacted": redacted}

    return with_results(docs, f"secrets {SPAN}, redacted string", lambda: compute, keep)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by a placeholder; no document is dropped.

    All columns are kept, and texts without a secret are unchanged.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    return with_text(scan_secrets(packed, ["document"]), "document", F.coalesce("redacted", "document.text"))


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of secrets per kind and their spans.

    ``spans`` lists all as ``kind:start:end`` joined by commas; ``base_sha256`` is the digest
    of that list without the checksummed service tokens.
    """
    found = scan_secrets(read(spark, root, "documents"), ["doc_id"])

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "service")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("service").alias("n_service"),
    )
