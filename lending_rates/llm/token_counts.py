"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  Where no child goes on, a failure link leads to the
place that the rest of the word has reached after the longest tokens before it
are cut off; the link knows how many those are.  A word's tokens are thus
counted in one pass over its characters.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
CACHED_WORDS = 400_000
CACHED_LENGTH = 48
# Contractions, runs of letters, single digits and runs of other signs, as the vocabulary's own tokenizer cuts them.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class LongestMatch:
    """Counts the tokens that taking the longest match again and again gives.

    ``tokens`` are byte strings; one that ends with ``end`` matches only at a
    word's end.  A word that the tokens cannot cover counts as one unknown token.
    """

    def __init__(self, tokens: set[bytes], end: bytes = b""):
        self.end = end
        self.children: list[dict[int, int]] = [{}]
        token_ends = {self._insert(t) for t in tokens if t}
        self.fail, self.cut = [-1] * len(self.children), [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if node in token_ends:
                    self.fail[node], self.cut[node] = 0, 1
                    continue
                cut, at = self.cut[parent], self.fail[parent]
                while at > 0 and char not in self.children[at]:
                    cut, at = cut + self.cut[at], self.fail[at]
                if at >= 0 and char in self.children[at]:
                    self.fail[node], self.cut[node] = self.children[at][char], cut

    def _insert(self, token: bytes) -> int:
        node = 0
        for char in token:
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def count(self, word: bytes) -> int:
        node, tokens = 0, 0
        for char in word + self.end:
            while char not in self.children[node]:
                if self.fail[node] < 0:
                    return 1
                tokens, node = tokens + self.cut[node], self.fail[node]
            node = self.children[node][char]
        while node:
            if self.fail[node] < 0:
                return 1
            tokens, node = tokens + self.cut[node], self.fail[node]
        return tokens


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary(path: str) -> list[bytes]:
    """The tokens of a tokenizer file as bytes; the end of a word is one NUL byte."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    alphabet = byte_alphabet()
    return [bytes(alphabet[c] for c in t.removesuffix(WORD_END)) + b"\0" * t.endswith(WORD_END)
            for t in content["model"]["vocab"] if t not in special]


@lru_cache(maxsize=2)
def _automaton(tokens: tuple[bytes, ...]) -> tuple[LongestMatch, dict[str, int]]:
    return LongestMatch(set(tokens), b"\0"), {}


def with_token_counts(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every document: lower-cased whole texts, cut into words, then into tokens.

    Null and empty texts have neither.  The vocabulary is sent to every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        automaton, known = _automaton(shared.value)
        rows = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            n = 0
            for word in words:
                tokens = known.get(word)
                if tokens is None:
                    tokens = automaton.count(word.encode())
                    if len(word) <= CACHED_LENGTH:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        known[word] = tokens
                n += tokens
            rows.append((len(words), n))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select("doc_id", count("text").alias("counts")).select("doc_id", "counts.*")


def token_count_report(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_token_counts(read_table(spark, root, "documents"), vocabulary(path))
