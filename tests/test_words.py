"""Decoding of 256-bit words and positional JSON, against exact Python integers."""

import random

from pyspark.sql import functions as F

from lending_rates.functions import words


def _hex_words(values):
    return "0x" + "".join(f"{v:064x}" for v in values)


def test_words_round_trip_and_wide_values(spark):
    rng = random.Random(7)
    values = [0, 1, 10**38 - 1, 10**38, 2**128 - 1, 2**128, 2**256 - 1, 2**64, 2**64 - 1]
    values += [rng.randrange(0, 10**38) for _ in range(200)] + [rng.randrange(10**38, 2**256) for _ in range(50)]
    rows = [(i, _hex_words([v])) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, h string")
    got = {r["i"]: r["v"] for r in df.select("i", F.expr(words.word_value("h", 0)).alias("v")).collect()}
    for i, v in enumerate(values):
        expected = v if v < 10**38 else None
        assert (None if got[i] is None else int(got[i])) == expected, v


def test_word_positions_and_addresses(spark):
    addr = 0xAB << 152 | 0x1234
    h = _hex_words([addr, 5, 7])
    df = spark.createDataFrame([(h,)], "h string")
    r = df.select(F.expr(words.word_value("h", 2)).alias("w2"), F.expr(words.word_value("h", 3)).alias("w3"),
                  F.expr(words.word_address("h", 0)).alias("a")).collect()[0]
    assert int(r["w2"]) == 7 and r["w3"] is None
    assert r["a"] == "0x" + f"{addr:040x}"


def test_bad_hex_is_not_decoded(spark):
    df = spark.createDataFrame([("0x12",), ("0x" + "g" * 64,), (None,), ("0X" + "0" * 63 + "F",)], "h string")
    got = [r[0] for r in df.select(F.expr(words.word_value("h", 0))).collect()]
    assert got[:3] == [None, None, None] and int(got[3]) == 15


def test_json_integers(spark):
    df = spark.createDataFrame([("123",), ('"456"',), ("1" + "0" * 38,), ("1.5",), ("-1",), (None,)], "t string")
    got = [r[0] for r in df.select(F.expr(words.json_int("regexp_replace(t, '\"', '')"))).collect()]
    assert [None if g is None else int(g) for g in got] == [123, 456, None, None, None, None]
