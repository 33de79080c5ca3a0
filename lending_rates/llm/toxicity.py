"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so the classifier never sees negatives.
It minimises an unbiased estimate of its error: the unlabelled texts stand for
the whole corpus, and the share of toxic ones among them, the class prior, is
subtracted with the confirmed examples.  Where the estimate of the error on
harmless texts drops below zero the model is overfitting, and the step is undone
(the non-negative estimator).
"""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lending_rates.llm.common import held_out, read_table, unit_hash

FEATURES = 1 << 18
STEM = 5
MIN_TEXTS = 5
MIN_EVIDENCE = 4.0
CONFIRMED_TEXTS = 2_000
UNLABELLED_TEXTS = 6_000
CACHED_WORDS = 400_000
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().translate(LETTERS).split())


def features_of(word: bytes) -> tuple[int, int]:
    """Hashed features: the word itself and how it begins, which catches compounds."""
    return crc32(word) % FEATURES, crc32(b"^" + word[:STEM]) % FEATURES


@F.pandas_udf(BinaryType())
def packed_features(texts: pd.Series) -> pd.Series:
    """The distinct features of each text, packed as 32-bit integers."""
    return pd.Series([np.array(list({f for w in words_of(t) for f in features_of(w)}), np.int32).tobytes()
                      for t in texts])


def telling_features(confirmed: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Features whose share of texts differs between the two sets by ``MIN_EVIDENCE`` standard errors."""
    ours, all_ = (np.bincount(np.concatenate(texts), minlength=FEATURES) for texts in (confirmed, unlabelled))
    n, m = len(confirmed), len(unlabelled)
    share = (ours + all_ + 1) / (n + m + 2)
    z = (ours / n - all_ / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    return np.flatnonzero((ours + all_ >= MIN_TEXTS) & (abs(z) >= MIN_EVIDENCE))


def train(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 200,
          rate: float = 0.05, decay: float = 1e-5) -> tuple[dict[int, float], float]:
    """Weights by feature and the bias of a linear classifier; each text is an array of distinct features.

    ``prior`` is the share of toxic texts among the unlabelled.  Without examples every text scores 0.
    """
    if not confirmed or not unlabelled or not 0 < prior < 1:
        return {}, -np.inf
    known, texts = telling_features(confirmed, unlabelled), [*confirmed, *unlabelled]
    place = np.full(FEATURES, -1)
    place[known] = np.arange(len(known))
    column, row = place[np.concatenate(texts)], np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    row, column = row[column >= 0], column[column >= 0]
    toxic = np.arange(len(texts)) < len(confirmed)
    share = np.where(toxic, prior / len(confirmed), 1 / len(unlabelled))
    w = np.append(np.zeros(len(known)), np.log(prior / (1 - prior)))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        f = np.bincount(row, w[column], len(texts)) + w[-1]
        score = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        # The error of calling texts harmless: of all texts, less the part that the toxic ones have in it.
        signed = np.where(toxic, -share, share)
        harmless_error, harmless_pull = (np.logaddexp(0, f) * signed).sum(), score * signed
        toxic_pull = np.where(toxic, (score - 1) * share, 0)
        pull = toxic_pull + harmless_pull if harmless_error >= 0 else -harmless_pull
        gradient = np.append(np.bincount(column, pull[row], len(known)) + decay * w[:-1], pull.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return dict(zip(known.tolist(), w[:-1].tolist())), float(w[-1])


def learn(docs: DataFrame, labels: DataFrame) -> tuple[dict[int, float], float]:
    """Train on documents that are not held out: confirmed toxic ones, and any others as unlabelled.

    About ``CONFIRMED_TEXTS`` and ``UNLABELLED_TEXTS`` of them are drawn by a hash
    of the doc_id.  The class prior is the toxic share of all labelled rows that are not held out.
    """
    labelled = labels.where(~held_out()).where("toxic IS NOT NULL")
    toxic, total = labelled.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    size = docs.count()
    if not toxic or not size:
        return train([], [], 0)
    drawn = F.broadcast(labelled.where("toxic = 1").where(unit_hash("doc_id") < CONFIRMED_TEXTS / toxic)
                        .select("doc_id", F.lit(True).alias("confirmed")).distinct())
    texts = (docs.where(~held_out()).select("doc_id", "text").join(drawn, "doc_id", "left")
             .withColumn("drawn", unit_hash("doc_id", seed=1) < UNLABELLED_TEXTS / size)
             .where("confirmed OR drawn").select("confirmed", "drawn", packed_features("text").alias("features")))
    rows = [(c, d, np.frombuffer(f, np.int32)) for c, d, f in texts.collect()]
    return train([f for c, _, f in rows if c], [f for _, d, f in rows if d], toxic / total)


def toxicity_score(text: str, weights: dict[int, float], bias: float):
    """A column with the probability that ``text`` is toxic; null and empty texts score as texts without telling words."""
    known: dict[bytes, tuple[int, ...]] = {}

    def telling(word: bytes) -> tuple[int, ...]:
        found = known.get(word)
        if found is None:
            if len(known) >= CACHED_WORDS:
                known.clear()
            found = known[word] = tuple(f for f in features_of(word) if f in weights)
        return found

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [bias + sum(map(weights.__getitem__, set(chain.from_iterable(map(telling, words_of(t))))))
                for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -700, 700))))

    return score(text)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` marks those that the classifier has not learnt from."""
    docs = read_table(spark, root, "documents")
    weights, bias = learn(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", weights, bias).alias("score")) \
               .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
