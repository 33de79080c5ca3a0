"""Operators that work on one text at a time.  All texts here are made up for the tests."""

import base64
import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lending_rates.llm import byte_bpe, language_id, personal_data, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = [(1, None, None, None, "x"), (2, "", "en", "a", "x"), (2, "", "en", "a", "x"), (None, "word " * 40_000, "en", "a", "x"),
       (5, "été 😀  two  spaces\n\n ", "fr", None, None)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))


def test_encoding_equals_tiktoken_and_decodes_back(ranks):
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    ours = byte_bpe.ByteBpe(table)
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    pick = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "12", "é", "中", "😀", "\x85", "\xa0", " ", "!!", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(3000)] + ["ab" * 3000, "a" * 999]
    for batch in byte_bpe.batches(texts):
        for text, ids in zip(batch, ours.encode(batch), strict=True):
            assert ids.tolist() == theirs.encode_ordinary(text)
            assert ours.decode(ids.tolist()) == text.encode()


def test_encoding_odd_rows(spark, ranks):
    docs = spark.createDataFrame(ODD, SCHEMA)
    rows = byte_bpe.with_decoded(byte_bpe.with_token_ids(docs, ranks), ranks).collect()
    assert len(rows) == len(ODD)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows)
    assert byte_bpe.with_token_ids(docs.limit(0), ranks).count() == 0


def test_longest_match_counts_equal_brute_force():
    def greedy(tokens, word):
        n = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in tokens), 0)
            if not size:
                return 1
            n, word = n + 1, word[size:]
        return n

    pick = random.Random(2)
    for _ in range(400):
        tokens = {bytes(pick.choices(b"abc", k=pick.randint(1, 5))) for _ in range(pick.randint(1, 12))}
        automaton = token_counts.LongestMatch(tokens)
        for _ in range(20):
            word = bytes(pick.choices(b"abc", k=pick.randint(1, 12)))
            assert automaton.count(word) == greedy(tokens, word)


def test_token_counts_odd_rows(spark):
    rows = token_counts.with_token_counts(spark.createDataFrame(ODD, SCHEMA), [b"word\0", b"w", b"t"]).collect()
    assert sorted(r.n_words for r in rows) == [0, 0, 0, 4, 40_000]


@pytest.mark.parametrize("text, found", [
    ("write to jo@mail.example.com now", ["email:9:28"]),
    ("jo (at) mail [dot] example [dot] com", ["email:0:36"]),
    ("jo at example dot com", ["email:0:21"]),
    ("plus one five five five 0123 4567", ["phone:0:33"]),
    ("call plus 49 171 2345678", ["phone:5:24"]),
    ("𝐣𝐨@𝐞𝐱.𝐜𝐨𝐦", ["email:0:9"]),
    ("১০.০.০.১ and ๑๐.๐.๐.๒", ["ip:0:8", "ip:13:21"]),
    ("jo at example dot dev", ["email:0:21"]),
    ("jo at mail dot example dot online", ["email:0:33"]),
    ("plus one fıve five five 0123 4567", ["phone:0:33"]),
    ("look at noon dot then", []),
    ("card 4532 0151 1283 0366, not 4532 0151 1283 0367", ["card:5:24"]),
    ("10.0.0.1 and 10.0.0.256", ["ip:0:8"]),
    ("+1 (555) 123-4567 one", ["phone:0:17"]),
])
def test_personal_data(text, found):
    assert [":".join(map(str, s)) for s in personal_data.all_spans(text)[1]] == found


def test_long_white_space_takes_linear_time():
    start = time.perf_counter()
    for text in ("one" + " " * 1_000_000, "one" + " \n" * 500_000 + "(at) x.com", "( " * 300_000 + "one"):
        personal_data.all_spans(text)
    assert time.perf_counter() - start < 10
    text = "jo" + " " * 9 + "( at )  x.com"
    assert personal_data.all_spans(text)[1] == [("email", 0, len(text))]


def test_no_disguise_is_skipped():
    pick = random.Random(6)
    parts = [" ", "  ", "\n", "at", "dot", "plus", "(", "]", "@", ".", "-", "4", "one", "Nine", "x", "com", "_"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=8))
        assert personal_data.HINT.search(text) or not personal_data.DISGUISE.search(text)


def test_personal_data_odd_rows(spark):
    rows = personal_data.with_personal_data(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(rows) == len(ODD) and not any(r.found for r in rows)


def test_toxicity_learns_from_confirmed_and_unlabelled_texts(spark):
    pick = random.Random(4)

    def text(toxic):
        words = [f"w{pick.randint(0, 60)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(30)]
        return " ".join(words + ["grumblefoot"] * toxic)

    docs = [(i, text(i % 5 == 0)) for i in range(1500)]
    labels = [(i, 1 if i % 5 == 0 else 0) for i in range(0, 1500, 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.learn(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = frame.select("doc_id", toxicity.toxicity_score("text", *model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in rows]) > 0.98
    odd = spark.createDataFrame(ODD, SCHEMA).select(toxicity.toxicity_score("text", *model).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in odd)
    assert toxicity.learn(frame, spark.createDataFrame([], "doc_id long, toxic int"))[0] == {}


def test_every_language_is_learnt(spark):
    docs = [(i, f"text {i}", f"l{i % 230}") for i in range(2300)]
    network = language_id.learn(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert len(network.languages) == 230


def test_language_is_learnt_and_texts_without_letters_are_undetermined(spark):
    pick = random.Random(5)
    words = {"aa": ["blor", "krat", "vix"], "bb": ["éni", "ouma", "sele"]}
    docs = [(i, " ".join(pick.choices(words[lang], k=60)), lang) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame(docs + [(900, "12 !!", "aa"), (901, None, "bb"), (902, "", None)],
                                  "doc_id long, text string, lang string")
    found = language_id.language_of("text", language_id.learn(frame))
    rows = {r.doc_id: r for r in frame.select("doc_id", "lang", found.alias("found")).collect()}
    assert np.mean([rows[i].found.lang == rows[i].lang for i in range(300)]) > 0.98
    assert all(rows[i].found.lang == "und" for i in (900, 901, 902))
    assert language_id.keep_identified(frame).count() == 300
    assert language_id.learn(frame.limit(0)) is None
    unlabelled = frame.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.keep_identified(unlabelled).count() == 300
