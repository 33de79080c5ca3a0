"""Decoding of contract return data, as Spark SQL expressions.

Fixed-layout results are ``0x`` followed by 64-hex-digit words; each word is
an unsigned 256-bit integer.  Stored values are ``DECIMAL(38,0)``, so a word is
kept only when it is below 10^38: its top 32 hex digits must be zero, and the
low 128 bits are rebuilt from two 64-bit limbs with overflow-checked decimal
arithmetic (``conv`` alone stops at 64 bits).  A word of 10^38 or more decodes
to NULL, never to a truncated value.

Variable-length results are JSON arrays of positional records, read with
``from_json`` into arrays of raw JSON text and picked by position.
"""

from __future__ import annotations

WORD_HEX = 64
TWO_POW_64 = "18446744073709551616"
HEX_RESULT = "^0[xX]([0-9a-fA-F]{64})+$"
DIGITS = "^[0-9]{1,38}$"
ZERO_HALF = "0" * 32


def is_word_hex(h: str) -> str:
    """True when the text is ``0x`` plus a positive multiple of 64 hex digits."""
    return f"coalesce({h} RLIKE '{HEX_RESULT}', false)"


def word_count(h: str) -> str:
    return f"CAST(floor((length({h}) - 2) / {WORD_HEX}) AS INT)"


def word_text(h: str, index: int | str) -> str:
    """The 64 hex digits of word ``index`` (an int or a SQL expression), 0-based."""
    start = 3 + WORD_HEX * index if isinstance(index, int) else f"({index}) * {WORD_HEX} + 3"
    return f"substr({h}, {start}, {WORD_HEX})"


def hex_word_to_decimal(w: str) -> str:
    """A 64-hex-digit word as DECIMAL(38,0); NULL when it is 10^38 or more."""
    hi = f"CAST(conv(substr({w}, 33, 16), 16, 10) AS DECIMAL(20,0))"
    lo = f"CAST(conv(substr({w}, 49, 16), 16, 10) AS DECIMAL(20,0))"
    value = f"try_add(try_multiply({hi}, CAST('{TWO_POW_64}' AS DECIMAL(20,0))), {lo})"
    return (f"CASE WHEN length({w}) = {WORD_HEX} AND substr({w}, 1, 32) = '{ZERO_HALF}' "
            f"THEN try_cast({value} AS DECIMAL(38,0)) END")


def word_value(h: str, index: int) -> str:
    """Word ``index`` of a fixed-layout result as DECIMAL(38,0); NULL if too wide or absent."""
    return (f"CASE WHEN {is_word_hex(h)} AND {word_count(h)} > {index} "
            f"THEN {hex_word_to_decimal(word_text(h, index))} END")


def word_address(h: str, index: int) -> str:
    """Word ``index`` read as an address: ``0x`` plus its last 40 hex digits, lower case."""
    return (f"CASE WHEN {is_word_hex(h)} AND {word_count(h)} > {index} "
            f"THEN concat('0x', lower(substr({word_text(h, index)}, 25, 40))) END")


def _whole_json(j: str, kind: str) -> str:
    """A JSON text as ``kind``; NULL if it is something else, or if more text follows it.

    The text is parsed inside an outer array, which must then hold this one element.
    """
    outer = f"from_json(concat('[', {j}, ']'), 'array<{kind}>')"
    return f"try_element_at(filter(array({outer}), a -> size(a) = 1), 1)[0]"


def json_records(j: str) -> str:
    """A JSON array of positional records as ``array<array<string>>`` of raw JSON text.

    NULL when the text is not a JSON array of arrays.
    """
    return _whole_json(j, "array<array<string>>")


def json_array(j: str) -> str:
    """A JSON array as ``array<string>`` of raw element text; NULL if not an array."""
    return _whole_json(j, "array<string>")


def json_int(t: str) -> str:
    """A JSON number or decimal text holding an integer, as DECIMAL(38,0).

    NULL when absent, not an integer, or 10^38 or more.
    """
    return f"CASE WHEN trim({t}) RLIKE '{DIGITS}' THEN try_cast(trim({t}) AS DECIMAL(38,0)) END"
