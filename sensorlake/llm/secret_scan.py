"""Secrets in texts: plain patterns, and credentials that only their parts together give away.

An access identifier, a secret and an endpoint often stand on separate lines, and each alone may be
harmless: a user name, a short password, a web address.  Such weak candidates are reported only where the
parts that complete them lie in their scope: the same paragraph, at most ``SCOPE`` characters apart.
Scopes are joined with the sorted spans of the other parts, so a text with many parts takes no comparison of all pairs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 200

# Kinds that are always reported, in order of rank, and those that need the other parts of a credential.
KINDS = ("assign", "access", "hex", "user", "key", "endpoint")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_USER = re.compile(r"""\b(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""", re.I | re.A)
# A password under a short name, or a run of 20 or more characters with digits and letters of both cases, as generated keys have.
_KEY = re.compile(r"""\b(?i:pwd|pass|passphrase|pin|credentials?)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}"""
                  r"""|(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}""", re.A)
_ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?:host|server|endpoint|url)["']?\x20*[:=]\x20*["']?[a-z0-9.-]+)""", re.I | re.A)
# A value of an assignment is a secret by itself from this length on; shorter ones are weak.
_STRONG_LENGTH = 6

Span = tuple[int, int, str]


class _Part:
    """Spans of one part of credentials in a text, ready to be joined with scopes."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans)
        self.starts = [s[0] for s in self.spans]
        self.reach = list(accumulate((s[1] for s in self.spans), max))

    def within(self, low: int, high: int) -> bool:
        """Whether a span overlaps the interval."""
        at = bisect_right(self.starts, high) - 1
        return at >= 0 and self.reach[at] >= low


def _scope(text: str, span: Span) -> tuple[int, int]:
    start, end, _ = span
    low, high = max(0, start - SCOPE), min(len(text), end + SCOPE)
    before, after = text.rfind("\n\n", low, start), text.find("\n\n", end, high)
    return (low if before < 0 else before + 2), (high if after < 0 else after)


def find_secrets(text: str | None) -> list[Span]:
    """(start, end, kind) of every secret in a text by start and rank of kind; NULL counts as empty."""
    if not text:
        return []
    assigned = [(m.start(), m.end(), m.end(1) - m.start(1)) for m in _ASSIGN.finditer(text)]
    assign = [(a, b, "assign") for a, b, n in assigned if n >= _STRONG_LENGTH]
    access, digits = ([(*m.span(), kind) for m in pattern.finditer(text)] for pattern, kind in ((_ACCESS, "access"), (_HEX, "hex")))
    strong = assign + access + digits
    users = [(*m.span(), "user") for m in _USER.finditer(text)]
    # Without an identifier no credential is complete, so the other weak parts need no search.
    if users or access:
        taken = _Part(strong)
        keys = [(a, b, "key") for a, b, n in assigned if n < _STRONG_LENGTH] + [(*m.span(), "key") for m in _KEY.finditer(text)]
        ends = [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
        identifiers, secrets = _Part(access + users), _Part(assign + digits + keys)
        for weak, others in ((users, [secrets]), (keys, [identifiers]), (ends, [identifiers, secrets])):
            # A weak span that overlaps a reported one adds nothing.
            free = {s for s in weak if not taken.within(s[0] + 1, s[1] - 1)}
            strong += [s for s in free if all(part.within(*_scope(text, s)) for part in others)]
    return sorted(strong, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        found = [[{"kind": kind, "start": a, "end": b} for a, b, kind in find_secrets(t)] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``), for every row of ``docs``.

    Positions count code points from 0, the end is exclusive.  A NULL text has no secrets; repeated rows
    have a row each; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {id_type}, secrets array<struct<kind: string, start: int, end: int>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts, a SHA-256 of the spans found by plain patterns, and all spans as ``kind:start:end``, comma-joined."""
    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(told(of(*KINDS[:3])), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"))
