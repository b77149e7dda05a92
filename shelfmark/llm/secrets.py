"""Secrets in texts, confirmed by the structure that their encoding must have.

Plain patterns find assignments of passwords and tokens, access key ids and long hex strings. Beyond
those, runs of base64 or hex characters are decoded and reported only where the
bytes parse as a private key (DER with lengths that nest exactly, or OpenSSH's length-prefixed
fields) or where a dotted token opens with a JSON header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.llm.spans import Span, joined, sha256

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "private_key", "signed_token"]

LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/=_.-])[A-Za-z0-9+/=_.-]{32,}")
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def plain_secrets(text: str) -> list[Span]:
    """Matches of the three plain patterns, leftmost and non-overlapping within each kind."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER values that fill ``data`` exactly; None where lengths do not fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            more = length & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            length, at = int.from_bytes(data[at : at + more]), at + more
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a PKCS#1, PKCS#8 (also encrypted) or SEC1 private key, or an OpenSSH one."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each after a four-byte length
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 < len(data)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE or not (inner := der_items(outer[0][1])):
        return False
    tags = [tag for tag, _ in inner]
    if tags[:1] == [INTEGER] and len(inner[0][1]) == 1:
        rsa = len(tags) >= 9 and set(tags[:9]) == {INTEGER}
        wrapped = tags[1:3] == [SEQUENCE, OCTETS] and _names_algorithm(inner[1][1])
        curve = tags[1:2] == [OCTETS] and inner[0][1] == b"\1" and len(inner[1][1]) >= 16
        return rsa or wrapped or curve
    return tags == [SEQUENCE, OCTETS] and _names_algorithm(inner[0][1])


def _names_algorithm(data: bytes) -> bool:
    items = der_items(data)
    return bool(items) and items[0][0] == OBJECT_ID


def _decoded(run: str) -> Iterator[bytes]:
    if len(run) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", run):
        yield bytes.fromhex(run)
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        yield base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        pass


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the first two parts of a dotted token are base64url JSON objects and the header names an algorithm."""
    try:
        parts = [json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in (header, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def confirmed_secrets(text: str) -> list[Span]:
    """Encoded private keys and signed tokens whose decoded structure holds."""
    found: list[Span] = []
    if "PRIVATE KEY-----" in text:
        found += [
            ("private_key", *m.span()) for m in PEM.finditer(text) if any(map(is_private_key, _decoded("".join(m[2].split()))))
        ]
    armored = list(found)
    for run in LONG_RUN.finditer(text):
        at = run.start()
        if any(a <= at < b for _, a, b in armored):
            continue
        for m in ENCODED.finditer(run[0]):
            if any(map(is_private_key, _decoded(m[0]))):
                found.append(("private_key", at + m.start(), at + m.end()))
        for m in SIGNED.finditer(run[0]):
            if is_signed_token(m[1], m[2]):
                found.append(("signed_token", at + m.start(), at + m.end()))
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_private_key, n_signed_token.

    ``spans`` lists all places as kind:start:end, ``base_sha256`` is the SHA-256
    of that list for the plain patterns alone. A null text counts as empty and has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, every = [], []
            for text in batch.column("text").fill_null("").to_pylist():
                plain.append(plain_secrets(text))
                every.append(plain[-1] + confirmed_secrets(text))
            count = lambda kind: pa.array([sum(s[0] == kind for s in spans) for spans in every], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    count("assign"),
                    count("access"),
                    count("hex"),
                    pa.array([sha256(joined(s, KINDS)) for s in plain], pa.string()),
                    pa.array([joined(s, KINDS) for s in every], pa.string()),
                    count("private_key"),
                    count("signed_token"),
                ],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_private_key", "n_signed_token"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
        "n_private_key long, n_signed_token long",
    )
