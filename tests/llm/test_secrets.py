"""Secrets by look and by structure.  All credentials, keys and tokens here are made up for the tests."""

import base64
import json
import random
import re
import time

import pytest

from lending_rates.llm import secrets


def field(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def number(value):
    return field(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))


def string(body):
    return len(body).to_bytes(4, "big") + body


RSA = field(0x30, number(0), *(number(3 ** (40 + i)) for i in range(8)))
WRAPPED = field(0x30, number(0), field(0x30, field(6, b"\x2a\x86\x48")), field(4, RSA))
CURVE = field(0x30, number(1), field(4, b"k" * 32))
LOCKED = field(0x30, field(0x30, field(6, bytes.fromhex("2a864886f70d01050d")), field(0x30)), field(4, b"e" * 64))
OPENSSH = secrets.OPENSSH + string(b"none") + string(b"none") + string(b"") + b"\0\0\0\1" + string(b"p" * 40) + string(b"s" * 90)
KEYS = [RSA, WRAPPED, CURVE, LOCKED, OPENSSH]


def armoured(data, name="RSA "):
    text = base64.encodebytes(data).decode()
    return f"-----BEGIN {name}PRIVATE KEY-----\n{text}-----END {name}PRIVATE KEY-----"


def token(*parts):
    return ".".join(base64.urlsafe_b64encode(p if isinstance(p, bytes) else json.dumps(p).encode()).decode().rstrip("=")
                    for p in parts)


@pytest.mark.parametrize("data", KEYS)
def test_keys_are_found_in_every_encoding(data):
    for text in (armoured(data), base64.b64encode(data).decode(), data.hex(), data.hex().upper(),
                 base64.b64encode(armoured(data).encode()).decode()):
        found = secrets.confirmed_spans(f"é key: {text} end")
        assert found == [("private_key", 7, 7 + len(text))]
    for broken in (data[:-1], data + b"\0", b"\x31" + data[1:]):
        assert not secrets.confirmed_spans(base64.b64encode(broken).decode())
        assert not secrets.confirmed_spans(armoured(broken))


def test_tokens_need_a_header_and_claims():
    good = token({"alg": "HS256"}, {"sub": "made up"}, b"signature")
    assert secrets.confirmed_spans(f"Bearer {good}.") == [("signed_token", 7, 7 + len(good))]
    for bad in (token({"typ": "x"}, {"a": 1}, b"s"), token({"alg": "x"}, [1], b"s"), token({"alg": "x"}, b"\xff\xfe\xfd", b"s")):
        assert not secrets.confirmed_spans(bad)


def test_plain_spans_equal_the_plain_patterns():
    def brute(text):
        out = [("assign", *m.span()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
            if len(m[2]) >= 6]
        out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return out + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]

    pick = random.Random(8)
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", " ", "=", ":", '"', "'", "abcdef", "0123456789ab", "AKIA",
             "ABCDEFGH", "é", "ſecret", "\n", "xyz."]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=12))
        assert secrets.plain_spans(text) == brute(text)


def test_long_texts_take_linear_time():
    start = time.perf_counter()
    for part in ("secret ", "secret" + " " * 50, "a", "-----BEGIN PRIVATE KEY-----\n", "eyJhbGciOi.", "AKIA", "0f", " ", "="):
        secrets.plain_spans(part * 100_000)
        secrets.confirmed_spans(part * 100_000)
    assert time.perf_counter() - start < 30


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "token=abcdef1 " + "word " * 50_000, "x")],
                                 "doc_id long, text string, spans string")
    rows = secrets.with_secrets(docs).collect()
    assert sorted(len(r.found) for r in rows) == [0, 0, 0, 1]
    assert secrets.with_secrets(docs.limit(0)).count() == 0
