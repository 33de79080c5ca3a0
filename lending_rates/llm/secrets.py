"""Secrets in texts: credentials by their look, keys and signed tokens by their structure.

Assigned passwords, access key ids and long hex digits are told by their look alone.
Private keys and signed tokens are encoded, so that any long run of characters may hold
one.  Such runs are decoded, and reported only if what they hold parses as a key (all
nested lengths add up) or as a token's header and claims.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table

KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
# The look-behind only spares attempts within shorter runs.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_VALUE = 6

ARMOUR = re.compile(
    r"-----BEGIN (?:[A-Z0-9]{1,16} ){0,3}PRIVATE KEY-----\s*+(?P<encrypted>(?:(?:Proc-Type|DEK-Info): [^\n]*+\n\s*+)*+)"
    r"(?P<body>[A-Za-z0-9+/=\s]*+)-----END (?:[A-Z0-9]{1,16} ){0,3}PRIVATE KEY-----")
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}+={0,2}")
# A JSON object's first two characters, encoded, start a token.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?=e[yw])([A-Za-z0-9_-]{8,}+)\.([A-Za-z0-9_-]{2,}+)\.([A-Za-z0-9_-]*+)")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
# Object ids of password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
ENCRYPTION_IDS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
OPENSSH = b"openssh-key-v1\0"


def decoded(text: str) -> bytes | None:
    """Base64 text, also in its URL form and without padding, as bytes."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def fields(data: bytes) -> list[tuple[int, bytes]]:
    """The tagged fields that fill ``data`` exactly; none if their lengths do not add up."""
    out, at = [], 0
    while at + 2 <= len(data):
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size - 0x80
            size, at = int.from_bytes(data[at:at + width], "big") if width else len(data), at + width
        out.append((tag, data[at:at + size]))
        at += size
    return out if at == len(data) else []


def is_encoded_key(data: bytes) -> bool:
    """True for a private key of the common tagged encodings (RSA, DSA, elliptic curve, wrapped or encrypted)."""
    outer = fields(data) if data[:1] == b"\x30" else []
    if len(outer) != 1:
        return False
    parts = fields(outer[0][1])
    tags = [tag for tag, _ in parts]
    if tags[:1] == [INTEGER]:
        version = parts[0][1]
        numbers = tags == [INTEGER] * 6 or tags[:9] == [INTEGER] * 9
        wrapped = tags[1:3] == [SEQUENCE, OCTETS] and fields(parts[1][1])[:1] and fields(parts[1][1])[0][0] == OBJECT_ID
        return version in (b"\0", b"\1") and bool(numbers or wrapped or version == b"\1" and tags[1:2] == [OCTETS])
    if tags == [SEQUENCE, OCTETS]:
        method = fields(parts[0][1])
        return bool(method) and method[0][0] == OBJECT_ID and method[0][1].startswith(ENCRYPTION_IDS)
    return False


def is_openssh_key(data: bytes) -> bool:
    """True for an OpenSSH private key: three strings, the number of keys, their public parts and one private part."""
    if not data.startswith(OPENSSH):
        return False
    at, strings, left = len(OPENSSH), 0, 3
    while left and at + 4 <= len(data):
        at, strings, left = at + 4 + int.from_bytes(data[at:at + 4], "big"), strings + 1, left - 1
        if strings == 3:
            left, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4
    return strings > 4 and not left and at == len(data)


def holds_key(data: bytes | None) -> bool:
    """True if the bytes are a private key, or text that is an armoured one."""
    if not data:
        return False
    if data.startswith(b"-----BEGIN "):
        armour = ARMOUR.match(data.decode("latin-1"))
        return bool(armour) and is_armoured_key(armour)
    return is_encoded_key(data) or is_openssh_key(data)


def is_armoured_key(armour: re.Match) -> bool:
    data = decoded("".join(armour["body"].split()))
    if armour["encrypted"]:
        return bool(data) and len(data) % 8 == 0
    return bool(data) and (is_encoded_key(data) or is_openssh_key(data))


def is_signed_token(header: str, claims: str) -> bool:
    """True if header and claims are JSON objects and the header names a signing method."""
    try:
        head, body = (json.loads(decoded(part) or b"") for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what looks like a credential.  An assigned value that is too short is dropped whole."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def confirmed_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of private keys and signed tokens whose structure holds."""
    keys = [m.span() for m in ARMOUR.finditer(text) if is_armoured_key(m)]
    armoured = iter([*keys, (len(text), len(text))])
    start, end = next(armoured)
    for m in RUN.finditer(text):
        while end <= m.start():
            start, end = next(armoured)
        if m.end() > start:
            continue
        digits = m[0] if len(m[0]) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", m[0]) else ""
        if holds_key(bytes.fromhex(digits)) or holds_key(decoded(m[0])):
            keys.append(m.span())
    tokens = [m.span() for m in TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
    return [("private_key", *k) for k in keys] + [("signed_token", *t) for t in tokens]


def _sorted(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, plain, found)``: what looks like a credential in every whole text, and that with confirmed secrets.

    Spans are arrays of ``(kind, start, end)`` in code points, the end exclusive, by start,
    then kind.  Null and empty texts have none.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {span}, found {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            rows.append([[{"kind": k, "start": a, "end": b} for k, a, b in _sorted(spans)]
                         for spans in (plain, plain + confirmed_spans(text or ""))])
        return pd.DataFrame(rows, columns=["plain", "found"])

    return docs.select("doc_id", find("text").alias("spans")).select("doc_id", "spans.*")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of credentials of each look, a digest of them, and the list of all secrets."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return with_secrets(read_table(spark, root, "documents")).selectExpr(
        "doc_id", *(f"cast(size(filter(found, s -> s.kind = '{kind}')) AS long) AS n_{kind}" for kind in KINDS),
        f"sha2({listed.format('plain')}, 256) AS base_sha256", f"{listed.format('found')} AS spans")
