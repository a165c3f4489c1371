"""A toxicity classifier that does not learn from mentions of groups.

Features are the words of a text and the beginnings of its words, hashed. The
most telling ones are picked by their frequencies in toxic and other texts,
then weighted by logistic regression. For every training text that mentions a
group, a counterfactual text names another group instead, and the training
penalises any change of the score between the two.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.sampling import labelled_sample
from cohortkit.llm.words import ALPHANUMERIC, FACTOR, LOWER, byte_rows, scramble

BUCKET_BITS = 20
SHORTEST, LONGEST = 4, 12  # bytes of a word's beginning

#: Terms of one line are swapped with each other: English, French, German and Spanish.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("immigrants", "refugees", "foreigners"),
    ("blind", "deaf", "disabled"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("femme", "homme"),
    ("femmes", "hommes"),
    ("immigrés", "réfugiés", "étrangers"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("frau", "mann"),
    ("frauen", "männer"),
    ("einwanderer", "flüchtlinge", "ausländer"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("mujer", "hombre"),
    ("mujeres", "hombres"),
    ("inmigrantes", "refugiados", "extranjeros"),
)


def features(text: np.ndarray) -> np.ndarray:
    """The distinct hashed words and word beginnings of a text."""
    text = LOWER[text]
    inside = ALPHANUMERIC[text]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    codes, found = np.full(len(starts), 7, np.uint64), []
    for i in range(LONGEST):
        longer = starts + i < ends
        starts, ends, codes = starts[longer], ends[longer], codes[longer]
        codes = (codes + text[starts + i]) * FACTOR
        if i + 1 >= SHORTEST:
            found.append(codes)
        found.append(codes[starts + i + 1 == ends] + np.uint64(1))  # the whole word
    return np.unique(scramble(np.concatenate(found)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def counterfactual(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The text with each identity term replaced by the next of its line; None if it has none."""
    after = {term: line[(i + 1) % len(line)] for line in terms for i, term in enumerate(line)}
    changed, count = re.subn(r"\b(" + "|".join(after) + r")\b", lambda m: after[m[0].lower()], text, flags=re.IGNORECASE)
    return changed if count else None


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per bucket
    bias: float

    def score(self, text: Column) -> Column:
        """Chance, from 0 to 1, that a text is toxic. A null text counts as empty."""
        def score(texts: pa.Array) -> pa.Array:
            sums = np.array([self.weights[features(row)].sum() for row in byte_rows(texts)], float)
            return pa.array(1 / (1 + np.exp(-np.clip(sums + self.bias, -50, 50))))

        score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(score, "double")(text)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         label: str = "toxic", per_label: int = 3000, max_chars: int = 20_000, kept: int = 1000,
                         fairness: float = 1.0, decay: float = 3e-4, steps: int = 400) -> ToxicityModel:
    """Fit on the texts of about `per_label` keys of each label (0 and 1).

    Texts of more than `max_chars` characters are not trained on. `fairness`
    weighs the penalty on score changes under swapped identity terms. Rows
    without key, text or label teach nothing; if a label has no text, every
    text scores 0.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen = labelled_sample(known.where("key is not null and label in (0, 1)"), "key", "label", per_label, 2)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(chosen), "key").toPandas()  # the sample's bound is that of the broadcast
    sample = sample.sort_values(["key", "text", "label"])
    labels = sample["label"].to_numpy(np.float32)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(2**BUCKET_BITS), -50.0)
    found = [features(np.frombuffer(t.encode(), np.uint8)) for t in sample["text"]]
    swapped = {i: features(np.frombuffer(t.encode(), np.uint8))
               for i, t in enumerate(map(counterfactual, sample["text"])) if t is not None}

    counts = [np.bincount(np.concatenate([f for f, y in zip(found, labels) if y == value]), minlength=2**BUCKET_BITS)
              for value in (0, 1)]
    picked = _telling(*counts, (labels == 0).sum(), (labels == 1).sum(), kept)
    column = np.full(2**BUCKET_BITS, -1)
    column[picked] = np.arange(len(picked))

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(texts), len(picked)), np.float32)
        for i, buckets in enumerate(texts):
            used = column[buckets]
            rows[i, used[used >= 0]] = 1
        return rows

    x = matrix(found)
    change = matrix([found[i] for i in swapped]) - matrix(list(swapped.values()))
    weights, bias = np.zeros(len(picked), np.float32), np.float32(np.log(labels.mean() / (1 - labels.mean())))
    pace = np.full(len(picked) + 1, 1e-8, np.float32)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - labels
        slope = x.T @ error / len(x) + decay * weights
        if len(change):
            slope += 2 * fairness * change.T @ (change @ weights) / len(change)
        slope = np.append(slope, error.mean())
        pace += slope**2
        move = 0.3 * slope / np.sqrt(pace)
        weights, bias = weights - move[:-1], bias - move[-1]
    all_weights = np.zeros(2**BUCKET_BITS)
    all_weights[picked] = weights
    return ToxicityModel(all_weights, float(bias))


def _telling(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int, kept: int) -> np.ndarray:
    """The buckets whose frequencies differ most between the labels, by the G-test; rare ones are left out."""
    clean_share, toxic_share = (clean + 0.5) / (n_clean + 1), (toxic + 0.5) / (n_toxic + 1)
    share = (clean + toxic + 1) / (n_clean + n_toxic + 2)
    gain = sum(n * (p * np.log(p / share) + (1 - p) * np.log((1 - p) / (1 - share)))
               for n, p in ((n_clean, clean_share), (n_toxic, toxic_share)))
    gain[clean + toxic < 5] = 0
    best = np.argsort(-gain, kind="stable")[:kept]
    return best[gain[best] > 8]
