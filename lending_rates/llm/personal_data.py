"""Personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it is.  Then the text is normalised:
look-alike characters, spelled digits and written-out at and dot signs become
what they stand for, while each normalised character remembers where it came
from.  Identifiers found there are mapped back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind only spare attempts that cannot match; the matches are those of the plain patterns.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")

# Letters of other scripts that look like Latin ones, each above its likeness.
LOOK_ALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТХаеіјорсухѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαοινıİ",
    "ABESIJKMHOPCTXaeijopcyxsdqwABEZHIKMNOPTYXaoiviI")
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
          "eight": "8", "nine": "9"}
NUMBER = "|".join(DIGITS)
# Words that go on after a full stop read aloud; none of them is a top-level domain.
NO_ENDING = "and|but|the|then|there|these|they|this|that|those|when|where|which|while|what|after|before|because"
# Written-out signs: bracketed anywhere, bare words only inside what reads as an address or a number.
DISGUISE = re.compile(
    r"[(\[{<]\s*(?P<at>at|@)\s*[)\]}>]\s*|[(\[{<]\s*(?P<dot>dot|\.)\s*[)\]}>]\s*"
    r"|(?<=[a-z0-9_%+-])\s+(?P<bare_at>at)\s+(?=[a-z0-9-]+(?:(?:\.|\s+dot\s+)[a-z0-9-]+)*?"
    rf"\s+dot\s+(?!(?:{NO_ENDING})(?![a-z0-9]))[a-z]{{2,}}+(?![a-z0-9]))"
    r"|(?<=[a-z0-9-])\s+(?P<bare_dot>dot)\s+(?=[a-z0-9-])"
    rf"|(?<![a-z])(?P<plus>plus)\s+(?=[0-9]|(?:{NUMBER})(?![a-z]))"
    rf"|(?<![a-z])(?P<digit>{NUMBER})(?![a-z])", re.IGNORECASE)
SIGNS = {"at": "@", "bare_at": "@", "dot": ".", "bare_dot": ".", "plus": "+"}
# Found wherever DISGUISE is, but faster.
HINT = re.compile(rf"[(\[{{<]\s*(?:at|@|dot|\.)\s*[)\]}}>]|\bdot\b|(?<![a-z])(?:plus\s+[0-9]|(?:{NUMBER})(?![a-z]))",
                  re.IGNORECASE)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str):
    """Matches of local part, at sign and dotted domain, found from the at signs so that long words cost one pass."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of undisguised identifiers, by kind, then start.

    Within a kind the leftmost matches count; one that fails its check is dropped whole.
    """
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _usual(char: str) -> str:
    """The ASCII character that an unusual one stands for; nothing for invisible ones."""
    kind = unicodedata.category(char)
    if kind == "Cf":
        return ""
    if kind == "Nd":
        return str(unicodedata.decimal(char))
    if kind == "Pd":
        return "-"
    plain = unicodedata.normalize("NFKC", char).translate(LOOK_ALIKES)
    return plain if len(plain) == 1 else char


class _Usual(dict):
    """A table for ``str.translate`` that works out each character once."""

    def __missing__(self, code: int) -> str:
        self[code] = _usual(chr(code))
        return self[code]


USUAL = _Usual({code: chr(code) for code in range(128)})


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and for each of its characters where its source starts and ends."""
    starts = [i for i, char in enumerate(text) if USUAL[ord(char)]]
    ends = [i + 1 for i in starts]
    plain, done = text.translate(USUAL), 0
    out, out_starts, out_ends = [], [], []
    for m in DISGUISE.finditer(plain):
        start = m.start()
        # A bracketed sign takes the white space before it along.
        while m.lastgroup in ("at", "dot") and start > done and plain[start - 1].isspace():
            start -= 1
        out += [plain[done:start], SIGNS.get(m.lastgroup) or DIGITS[m[0].lower()]]
        out_starts += [*starts[done:start], starts[start]]
        out_ends += [*ends[done:start], ends[m.end() - 1]]
        done = m.end()
    return "".join([*out, plain[done:]]), out_starts + starts[done:], out_ends + ends[done:]


def all_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and those together with disguised ones.

    A disguised identifier is added unless it only stretches a plain one over
    white space: digits spelled after a phone number are not part of it.
    """
    plain = plain_spans(text)
    if not HINT.search(text) and (text.isascii() or text.translate(USUAL) == text):
        return plain, plain
    normal, starts, ends = normalise(text)
    found = list(plain)
    for kind, lo, hi in plain_spans(normal):
        lo, hi = starts[lo], ends[hi - 1]
        met = [(a, b) for k, a, b in plain if k == kind and a < hi and lo < b]
        more = "".join(text[lo:a] + text[b:hi] for a, b in met)
        if not met or more and kind == "email" or more and not re.search(r"\s", more):
            found.append((kind, lo, hi))
    return plain, sorted(set(found), key=lambda s: (KINDS.index(s[0]), *s[1:]))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, plain, found)``: the undisguised and all spans of every whole text.

    Spans are arrays of ``(kind, start, end)`` in code points, the end exclusive.  Null and empty texts have none.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {span}, found {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [all_spans(text or "") for text in texts]
        named = [[[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in row] for row in rows]
        return pd.DataFrame(named, columns=["plain", "found"])

    return docs.select("doc_id", find("text").alias("spans")).select("doc_id", "spans.*")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of identifiers of each kind, a digest of the plain ones and the list of all."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return with_personal_data(read_table(spark, root, "documents")).selectExpr(
        "doc_id", *(f"cast(size(filter(found, s -> s.kind = '{kind}')) AS long) AS n_{kind}" for kind in KINDS),
        f"sha2({listed.format('plain')}, 256) AS base_sha256", f"{listed.format('found')} AS spans")
