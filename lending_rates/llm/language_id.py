"""Language identification with a byte convolutional network.

A text is cut into windows of equal length.  Filters over two to four bytes slide
over each window, the strongest response of each filter is kept, and a softmax
layer turns these into language probabilities.  A text has the mean of its windows.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lending_rates.llm.common import held_out, read_table, unit_hash

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
FILTERS = 12
DIMS = 8
WINDOW = 256
WINDOWS_AT_ONCE = 64
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 4
LEAST_TEXTS_PER_LANGUAGE = 10
TEXTS = 80_000
MIN_SCORE = 0.3
ABOVE_CHANCE = 1.2


class ByteNetwork:
    """Byte vectors, filters of several widths, maximum over positions, softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        used = np.zeros((max(WIDTHS), DIMS, len(WIDTHS) * FILTERS), np.float32)
        for i, width in enumerate(WIDTHS):
            used[:width, :, i * FILTERS:(i + 1) * FILTERS] = 1 / np.sqrt(width * DIMS)
        self.used = used.reshape(-1, used.shape[2])
        self.bytes = rng.standard_normal((256, DIMS)).astype(np.float32)
        self.filters = rng.standard_normal(self.used.shape).astype(np.float32) * self.used
        self.out = np.zeros((self.used.shape[1], len(languages)), np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    @cached_property
    def stride(self) -> int:
        return WINDOW - max(WIDTHS) + 1

    def windows(self, text: str) -> np.ndarray:
        """All of a text's bytes in rows of ``WINDOW``; neighbours overlap so that no filter position is lost."""
        data = np.frombuffer(text.lower().encode(), np.uint8)
        n = max(1, -(-(len(data) - max(WIDTHS) + 1) // self.stride))
        padded = np.zeros(n * self.stride + max(WIDTHS) - 1, np.uint8)
        padded[:len(data)] = data
        return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::self.stride]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        vectors = self.bytes[windows].reshape(len(windows), -1)
        return np.lib.stride_tricks.sliding_window_view(vectors, max(WIDTHS) * DIMS, axis=1)[:, ::DIMS]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            patches = np.ascontiguousarray(self._patches(windows[at:at + WINDOWS_AT_ONCE]))
            parts.append((patches.reshape(-1, patches.shape[2]) @ self.filters)
                         .reshape(*patches.shape[:2], -1).max(1))
        return self._softmax(np.maximum(np.concatenate(parts), 0))

    def _softmax(self, strongest: np.ndarray) -> np.ndarray:
        z = strongest @ self.out + self.bias
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def train(self, windows: np.ndarray, languages: np.ndarray, epochs: int = 12, rate: float = 0.01) -> None:
        """Minimise the cross-entropy of ``languages``, the place of each window's language."""
        rng, step = np.random.default_rng(5), 0
        weights = [self.bytes, self.filters, self.out, self.bias]
        mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), WINDOWS_AT_ONCE):
                step += 1
                picked = order[at:at + WINDOWS_AT_ONCE]
                for w, m, s, g in zip(weights, mean, spread, self._gradients(windows[picked], languages[picked])):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)

    def _gradients(self, windows: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        n, rows = len(windows), np.arange(len(windows))[:, None]
        patches = self._patches(windows)
        response = patches @ self.filters
        place = response.argmax(1)
        strongest = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0], 0)
        error = self._softmax(strongest)
        error[np.arange(n), languages] -= 1
        error /= n
        back = (error @ self.out.T) * (strongest > 0)
        seen = patches[rows, place]
        filters = np.einsum("nf,nfd->df", back, seen) * (self.used > 0)
        to_bytes = (back[:, :, None] * self.filters.T[None]).reshape(n, place.shape[1], max(WIDTHS), DIMS)
        vectors = np.zeros_like(self.bytes)
        np.add.at(vectors, windows[rows[:, :, None], place[:, :, None] + np.arange(max(WIDTHS))], to_bytes)
        return [vectors, filters, strongest.T @ error, error.sum(0)]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def learn(docs: DataFrame) -> ByteNetwork | None:
    """Train on windows of labelled documents that are not held out.

    About ``TEXTS_PER_LANGUAGE`` texts of each language are drawn by a hash of the
    doc_id, and ``WINDOWS_PER_TEXT`` windows from anywhere in each.  Every language is
    learnt; where there are many, each has fewer texts, so that about ``TEXTS`` are
    drawn in all.  None without labelled texts that have letters.
    """
    labelled = docs.select("doc_id", "lang", "text").where(~held_out()).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    texts = max(LEAST_TEXTS_PER_LANGUAGE, min(TEXTS_PER_LANGUAGE, TEXTS // len(sizes)))
    shares = docs.sparkSession.createDataFrame([(lang, texts / n) for lang, n in sizes], "lang string, share double")
    place = F.floor(unit_hash("doc_id", "part") * F.greatest(F.length("text") - WINDOW + 1, F.lit(1)))
    rows = (labelled.join(F.broadcast(shares), "lang").where(unit_hash("doc_id") < F.col("share"))
            .select("doc_id", "lang", "text")
            .withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(WINDOWS_PER_TEXT))))
            .select("lang", F.substring("text", place.cast("int") + 1, F.lit(WINDOW)).alias("passage")).collect())
    network = ByteNetwork(sorted(lang for lang, _ in sizes))
    rows = [(lang, network.windows(passage)[0]) for lang, passage in sorted(rows) if has_letter(passage)]
    if not rows:
        return None
    number = {lang: i for i, lang in enumerate(network.languages)}
    network.train(np.stack([w for _, w in rows]), np.array([number[lang] for lang, _ in rows]))
    return network


def language_of(text: str, network: ByteNetwork | None):
    """A column with the likeliest language ``lang`` of whole texts and its probability ``score``.

    Texts that are null or have no letter, and all texts without a network, are ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if network is None or not has_letter(text):
                rows.append((UNKNOWN, 0.0))
                continue
            mean = network.probabilities(network.windows(text)).mean(0, dtype=np.float64)
            best = int(mean.argmax())
            rows.append((network.languages[best], min(1.0, float(mean[best]))))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return predict(text)


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without those whose language cannot be told: no letters, or no language reaches ``min_score``.

    Where many languages share the probability, it is enough to be ``ABOVE_CHANCE`` times as likely as by guessing.
    Where no labelled text teaches any language, every text with a letter stays.
    """
    network = learn(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = min(min_score, ABOVE_CHANCE / len(network.languages))
    return docs.where(language_of("text", network)["score"] >= least)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; ``held_out`` marks those that the network has not learnt from."""
    docs = read_table(spark, root, "documents")
    found = language_of("text", learn(docs))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
