"""Language identification by averaged hashed subword embeddings and a linear softmax.

Subwords are runs of three and four bytes of the lower-cased text, digits and
punctuation counting as blanks. The model is trained by stochastic gradient
descent in numpy on a bounded sample; a held-back part of the sample sets the
softmax temperature, so that the score is the chance of being right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.sampling import SEED, labelled_sample, passage
from cohortkit.llm.words import byte_rows

BUCKET_BITS = 15
SUBWORD_FACTORS = {3: np.uint32(2654435761), 4: np.uint32(2246822519)}
CHUNK = 1 << 20  # bytes of a text that are looked at at once
UNKNOWN = "und"
RESULT = "lang string, score double"

SIMPLE = np.arange(256, dtype=np.uint8)  # ASCII letters and all beyond ASCII stay
SIMPLE[:0x80] = [c if chr(c).isalpha() else 0x20 for c in range(0x80)]


def subwords(text: np.ndarray) -> np.ndarray:
    """Buckets of the subwords of a simplified text, in order of length and place."""
    wide = text.astype(np.uint32)
    found = []
    for size, factor in SUBWORD_FACTORS.items():
        if len(text) >= size:
            runs = wide[:len(wide) - size + 1].copy()
            for i in range(1, size):
                runs |= wide[i:len(wide) - size + 1 + i] << np.uint32(8 * i)
            found.append((runs * factor) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # per bucket and language: embedding times softmax weights
    temperature: float

    def probabilities(self, text: np.ndarray) -> np.ndarray:
        """Calibrated probabilities for the bytes of a lower-cased text, however long."""
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), CHUNK):
            found = subwords(SIMPLE[text[start:start + CHUNK]])
            total += self.weights.take(found, axis=0).sum(axis=0)
            count += len(found)
        return _softmax(total / max(count, 1) / self.temperature)

    def predict(self, text: Column) -> Column:
        """Struct (lang, score) of a text column. A text that is null or has no letter gets `und` and score 0."""
        def predict(texts: pa.Array) -> pa.Array:
            langs, scores = [], []
            for row in byte_rows(pc.utf8_lower(texts)):
                p = self.probabilities(row)
                langs.append(self.languages[int(p.argmax())])
                scores.append(float(p.max()))
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                              ["lang", "score"])

        predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        found = F.arrow_udf(predict, RESULT)(text)
        return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)

    def accepts(self, text: Column, least: float = 0.3) -> Column:
        """Whether the language is known: false if `und` or if the calibrated score is below `least`."""
        found = self.predict(text)
        return (found["lang"] != UNKNOWN) & (found["score"] >= least)


def train_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                         per_language: int = 800, passage_length: int = 1500, max_languages: int = 100,
                         epochs: int = 5, rate: float = 0.5, size: int = 16) -> LanguageModel:
    """Fit on one passage of about `per_language` documents for each of the most frequent languages.

    Passages have `passage_length` characters or a fraction of it, so that
    short texts are learned and calibrated too. Rows without text, key or label teach nothing; without any row the model
    knows no language and calls every text `und`.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    known = known.where("key is not null and text is not null and label is not null")
    sample = labelled_sample(known, "key", "label", per_language, max_languages)
    length = F.floor(passage_length / F.pow(F.lit(4), F.pmod(F.xxhash64("key"), F.lit(4)))).cast("int")
    rows = sample.select("key", passage(F.col("text"), F.col("key"), length).alias("text"), "label").toArrow()
    rows = rows.sort_by([("key", "ascending"), ("text", "ascending"), ("label", "ascending")])
    languages = sorted(set(rows["label"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((2**BUCKET_BITS, 0), np.float32), 1.0)
    features = []
    for row in byte_rows(pc.utf8_lower(rows["text"].combine_chunks())):
        found, counts = np.unique(subwords(SIMPLE[row]), return_counts=True)
        features.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)[:, None]))
    labels = np.array([languages.index(x) for x in rows["label"].to_pylist()])

    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    embeddings = rng.uniform(-1 / size, 1 / size, (2**BUCKET_BITS, size)).astype(np.float32)
    softmax = np.zeros((size, len(languages)), np.float32)
    for step, i in enumerate(np.concatenate([rng.permutation(used) for _ in range(epochs)])):
        found, shares = features[i]
        mean = (embeddings[found] * shares).sum(axis=0)
        error = _softmax(mean @ softmax)
        error[labels[i]] -= 1
        now = rate * (1 - step / (epochs * len(used)))
        back = softmax @ error
        softmax -= now * np.outer(mean, error)
        embeddings[found] -= now * back * shares / max(float((shares**2).sum()), 1e-9)  # moves the mean by one step

    weights = embeddings @ softmax
    scores = np.array([(weights[found] * shares).sum(axis=0) for found, shares in (features[i] for i in held)])
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(np.array([_softmax(s / t)[labels[i]] for s, i in zip(scores, held)]) + 1e-12).sum()
              for t in temperatures]
    return LanguageModel(languages, weights, float(temperatures[int(np.argmin(losses))]) if len(held) else 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()
