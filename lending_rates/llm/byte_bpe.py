"""Byte-level BPE encoding and decoding with a vocabulary of ranked merges.

Within a pre-token, the pair with the lowest merge rank joins first, the leftmost
of equal ones before the others.  A queue finds that pair through bitmaps of the
ranks in use, so a pre-token of n bytes costs about n log n steps, however long it is.
All new pre-tokens of a batch share one queue.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 250_000
CACHED_LENGTH = 48
BATCH_CHARACTERS = 1 << 18
# A byte that UTF-8 never holds, put between pre-tokens so that none merges with the next.
GAP = b"\xff"


class RankQueue:
    """A bucket of positions for each merge rank.  One bitmap marks the ranks of a group in use, another the groups."""

    GROUP = 256

    def __init__(self, ranks: np.ndarray):
        """Start with the positions of all ranks that are not negative."""
        self.groups, self.ranks, self.buckets = 0, {}, {}
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
        used, starts = np.unique(ranks[order], return_index=True)
        positions, ends = order.tolist(), [*starts[1:].tolist(), len(order)]
        for rank, start, end in zip(used.tolist(), starts.tolist(), ends):
            self._mark(rank)
            self.buckets[rank] = positions[start:end]

    def _mark(self, rank: int) -> None:
        group, bit = divmod(rank, self.GROUP)
        self.ranks[group] = self.ranks.get(group, 0) | 1 << bit
        self.groups |= 1 << group

    def open(self, rank: int, position: int) -> None:
        """Start the bucket of a rank that has none or an empty one."""
        self._mark(rank)
        self.buckets[rank] = [position]

    def lowest(self) -> tuple[int, list[int]]:
        """The lowest rank in use and the heap of its positions."""
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.ranks[group]
        rank = group * self.GROUP + (bits & -bits).bit_length() - 1
        return rank, self.buckets[rank]

    def close(self, rank: int) -> None:
        """Unmark a rank whose positions are used up."""
        group, bit = divmod(rank, self.GROUP)
        self.ranks[group] ^= 1 << bit
        if not self.ranks[group]:
            self.groups ^= 1 << group


class ByteBpe:
    """Encodes texts to token ids and decodes them; ``ranks`` maps a token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.last: dict[str, bytes] = {}
        self.merged = {token: i for token, i in ranks.items() if GAP not in token}
        self.bytes = np.array([self.merged.get(bytes([b]), -2) for b in range(256)])
        self.pairs = np.full((256, 256), -1)
        for token, i in self.merged.items():
            if len(token) == 2:
                self.pairs[token[0], token[1]] = i

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, as 32-bit integers."""
        data = GAP + GAP.join(pieces) + GAP
        codes, rank_of = np.frombuffer(data, np.uint8), self.merged.get
        first = np.append(self.pairs[codes[:-1], codes[1:]], -1)
        queue = RankQueue(first)
        buckets = queue.buckets
        # By position: the token that starts there, the rank of its merge with the next, and its neighbours.
        ids, joined = self.bytes[codes].tolist(), first.tolist()
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data)))
        while queue.groups:
            rank, bucket = queue.lowest()
            lower = False
            while bucket and not lower:
                i = heappop(bucket)
                if joined[i] != rank:  # a neighbour has merged since
                    continue
                gone = after[i]
                after[i] = end = after[gone]
                before[end] = i
                ids[i], ids[gone], joined[gone] = rank, -1, None
                for left, right in ((before[i], end), (i, after[end])):
                    joined[left] = new = rank_of(data[left:right])
                    if new is not None:
                        if waiting := buckets.get(new):
                            heappush(waiting, left)
                        else:
                            queue.open(new, left)
                        if new < rank:
                            lower = True
            if not bucket:
                queue.close(rank)
        tokens = np.array(ids, "<i4")
        tokens = tokens[tokens != -1]
        gaps, packed = np.flatnonzero(tokens == -2).tolist(), tokens.tobytes()
        return [packed[4 * a + 4:4 * b] for a, b in zip(gaps, gaps[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.

        Short pre-tokens are remembered for later calls.  When the memory is
        full it starts anew, but takes over what the last filling still serves.
        """
        if len(self.known) > CACHED_PIECES:
            self.known, self.last = {}, self.known
        split = list(map(self.split, texts))
        needed = set().union(*split).difference(self.known)
        self.known.update((piece, self.last[piece]) for piece in needed if piece in self.last)
        new = list(needed.difference(self.last))
        long = [piece for piece in new if len(piece) > CACHED_LENGTH]
        coded = [piece.encode() for piece in new]
        whole = {piece: self.ranks[code] for piece, code in zip(new, coded) if code in self.ranks}
        self.known.update(zip(whole, (i.to_bytes(4, "little") for i in whole.values())))
        parted = [(piece, code) for piece, code in zip(new, coded) if piece not in whole]
        self.known.update(zip((piece for piece, _ in parted), self.merge([code for _, code in parted])))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4") for pieces in split]
        for piece in long:
            del self.known[piece]
        return out

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def batches(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in lists of about ``BATCH_CHARACTERS`` characters, or one longer text."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_CHARACTERS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def vocabulary(path: str) -> bytes:
    """The rank file's bytes: a token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> ByteBpe:
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def with_token_ids(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``token_ids array<int>`` of each whole text; null and empty texts have none.

    Special tokens are never made: their names are ordinary text.  Columns named
    ``token_ids`` are replaced.  Rank files are a few megabytes and go to every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids = [row for batch in batches(text.as_py() or "" for text in texts) for row in codec.encode(batch)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    # Not marked deterministic, or Spark would encode anew for each column made from the ids.
    return docs.withColumn("token_ids", encode.asNondeterministic()("text"))


def with_decoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``decoded binary``, the bytes that ``token_ids`` stand for; null ids stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        codec, ends = _codec(shared.value), ids.offsets.to_pylist()
        values = ids.values.to_numpy(zero_copy_only=False)
        return pa.array([codec.decode(values[a:b].tolist()) if known else None
                         for a, b, known in zip(ends, ends[1:], ids.is_valid().to_pylist())], pa.binary())

    return docs.withColumn("decoded", decode("token_ids"))


def encoding_report(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    ranks = vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_decoded(with_token_ids(docs, ranks), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
