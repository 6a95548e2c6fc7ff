"""Language identification with averaged embeddings of hashed character n-grams.

A text is the average of the embeddings of its n-grams; a linear softmax layer
turns it into language probabilities.  Both are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled rows.  As the model
is linear, the product of embeddings and weights is one small table, and a
prediction is the average of its rows over the whole text.

Some labelled texts are set aside to calibrate the probabilities (a
temperature) and the score under which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

BUCKETS = 1 << 16
SIZES = (2, 3)  # characters in an n-gram
UNKNOWN = "und"
_PIECE = 1 << 20  # characters hashed at once, which bounds the memory for long texts
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point, the lower-case letter, or 32 for what is none; higher code points stand for themselves."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x3000)], dtype=np.uint32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket occurs among the n-grams of a whole text; n-grams without letters are left out."""
    counts, table = np.zeros(BUCKETS, dtype=np.int64), _letters()
    text = f" {text} "
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at:at + _PIECE + max(SIZES) - 1].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        low = codes < len(table)
        codes = table[codes] if low.all() else np.where(low, table[np.where(low, codes, 0)], codes)
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]  # one space for several
        for size in SIZES:
            if len(codes) >= size:
                n = len(codes) - size + 1
                h = codes[:n] * _FACTORS[0]
                for k in range(1, size):
                    h = (h ^ (h >> np.uint32(15))) * _FACTORS[k] + codes[k:n + k]
                h = (h ^ (h >> np.uint32(13))) * _FACTORS[2]
                counts += np.bincount(h >> np.uint32(16), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # BUCKETS x languages: embeddings times weights
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, text: str) -> np.ndarray:
        counts = ngram_counts(text)
        return _softmax((counts @ self.table / max(1, counts.sum()) + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` and 0 for a text without letters."""
        if not has_letter(text):
            return UNKNOWN, 0.0
        p = self.probabilities(text)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], width: int = 16, epochs: int = 6, rate: float = 0.5,
          max_rejected: float = 0.001, seed: int = 0) -> LanguageModel:
    """Fit a model to labelled texts.

    Each text is learned whole and by a short random excerpt, so that short
    texts are known as well.  Every fifth text is kept for calibration: the
    temperature makes its likelihood largest, and the rejection score is the
    one that at most ``max_rejected`` of these texts fall below (0.5 at most).
    """
    if not texts:
        raise ValueError("no labelled text to learn from")
    random = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    examples: tuple[list, list] = ([], [])
    for i, (text, label) in enumerate(zip(texts, labels)):
        start = int(random.integers(0, max(1, len(text) - 80)))
        for part in (text, text[start:start + 80]):
            counts = ngram_counts(part)
            if total := counts.sum():
                buckets = np.flatnonzero(counts)
                examples[i % 5 == 4].append((buckets, (counts[buckets] / total)[:, None], languages.index(label)))
    learn, keep = examples
    embeddings = random.normal(0, 0.1, (BUCKETS, width))
    weights, bias = np.zeros((width, len(languages))), np.zeros(len(languages))
    steps, done = epochs * len(learn), 0
    for _ in range(epochs):
        for k in random.permutation(len(learn)):
            buckets, share, label = learn[k]
            step = rate * (1 - done / steps)
            mean = (embeddings[buckets] * share).sum(axis=0)
            error = _softmax(mean @ weights + bias)
            error[label] -= 1
            pull = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embeddings[buckets] -= step * 20 * share * pull  # shares are small, as an n-gram is a small part of a text
            done += 1
    table = embeddings @ weights
    keep = keep or learn
    logits = np.array([(table[b] * s).sum(axis=0) + bias for b, s, _ in keep])
    truth = np.array([label for *_, label in keep])
    fit = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.05, 20, 60), key=fit))
    scores = np.sort(_softmax(logits / temperature).max(axis=1))
    return LanguageModel(languages, table.astype(np.float32), bias, temperature,
                         float(min(0.5, scores[int(max_rejected * len(scores))])))


def labelled_sample(labelled: DataFrame, per_language: int = 400, max_chars: int = 20_000,
                    max_languages: int = 200) -> tuple[list[str], list[str]]:
    """At most ``per_language`` different texts of each language, picked by the hash of the text.

    Only whole texts of 1 to ``max_chars`` characters are taken, from the
    ``max_languages`` labels with most of them, which bounds what the driver gets.
    """
    usable = labelled.where(F.length("text").between(1, max_chars) & F.col("lang").isNotNull()).select("lang", "text")
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n"))
              .orderBy(F.desc("n"), "lang").limit(max_languages).collect()}
    if not counts:
        return [], []
    # A hash threshold per language takes about half more than needed, without a sort of all rows.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.5 * per_language / n + 20 / n))])
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.get(F.array(share[F.col("lang")]), F.lit(0)) * 1_000_000)
    rows = picked.select("lang", "text", F.xxhash64("text").alias("h")).dropDuplicates(["lang", "h"]).limit(
        2 * per_language * len(counts)).collect()
    rows.sort(key=lambda r: (r["h"], r["lang"]))
    taken: dict[str, int] = {}
    texts, labels = [], []
    for r in rows:
        if taken.setdefault(r["lang"], 0) < per_language:
            taken[r["lang"]] += 1
            texts.append(r["text"])
            labels.append(r["lang"])
    return texts, labels


def predicted(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct (lang, score, rejected) for each whole text.

    ``rejected`` holds for texts without letters and for scores below the
    model's calibrated limit.
    """
    shared = spark.sparkContext.broadcast(model)  # BUCKETS x languages floats

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        rows = [model.predict(t) for t in texts]
        return pd.DataFrame({"lang": [r[0] for r in rows], "score": [r[1] for r in rows],
                             "rejected": [r[0] == UNKNOWN or r[1] < model.reject_below for r in rows]})
    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, into: str = "language") -> DataFrame:
    """``documents`` with the column ``into``, a struct (lang, score, rejected) from each whole text.

    The model learns from rows with a lang whose id isn't held out.  Without
    any such row no language is known, and every text is ``und``, score 0 and
    rejected.  So are null texts and texts without a letter.  Repeated rows
    are judged alike; null ids count as not held out.  A column
    of that name is replaced; an empty table gives an empty result.
    """
    texts, labels = labelled_sample(documents.where(~held_out(F.col("doc_id"))))
    if not texts:
        return documents.withColumn(into, F.struct(
            F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")))
    return documents.withColumn(into, predicted(F.col("text"), train(texts, labels), documents.sparkSession))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, its score and whether it is rejected."""
    return identify_languages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.rejected")
