"""Language identification with averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table, held_out, sampled_per_class
from restock.session import ship_package

UNKNOWN = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
#: Documents of each language that training looks at.
DOCUMENTS_PER_LANGUAGE = 1_000
#: Words of a text that are held as numbers at once.
WORDS_AT_ONCE = 100_000

_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def subwords(words: list[str]) -> np.ndarray:
    """Buckets of all runs of two to four letters in the words, their ends counting as letters."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4")
    letter, found = codes != 32, []
    for n in (2, 3, 4):
        runs = len(codes) - n + 1
        mixed = np.full(runs, n, "u4")
        for i in range(n):
            mixed = (mixed ^ codes[i:i + runs]) * np.uint32(0x01000193)
        inside = np.ones(runs, bool)
        for i in range(1, n - 1):
            inside &= letter[i:i + runs]
        found.append(((mixed ^ mixed >> np.uint32(15)) % np.uint32(BUCKETS))[inside])
    return np.concatenate(found)


def subword_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that the words' subwords fall into, and how many fall into each."""
    total = np.zeros(BUCKETS, "<u4")
    for at in range(0, len(words), WORDS_AT_ONCE):
        total += np.bincount(subwords(words[at:at + WORDS_AT_ONCE]), minlength=BUCKETS).astype("<u4")
    ids = np.flatnonzero(total)
    return ids.astype("<u2"), total[ids]


@dataclass
class LanguageModel:
    """Scores of every subword bucket for every language; a text's logits are the average over its subwords."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = np.exp((logits - logits.max(-1, keepdims=True)) / self.temperature)
        return scaled / scaled.sum(-1, keepdims=True)


def train(samples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 4.0, seed: int = 0) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent on (language, buckets, counts) samples.

    A tenth of the samples is kept apart to set the temperature at which the probabilities are
    right as often as they say.
    """
    languages = sorted({lang for lang, _, _ in samples})
    random = np.random.default_rng(seed)
    embedding = random.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS)).astype("f4")
    softmax = random.uniform(-0.1, 0.1, (DIMENSIONS, len(languages))).astype("f4")
    rows = [(languages.index(lang), ids, n) for lang, ids, n in samples if len(ids)]
    apart = len(rows) // 10
    learn, check = rows[apart:], rows[:apart]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(learn)):
            lang, ids, n = learn[i]
            share = (n / n.sum()).astype("f4")
            mean = share @ embedding[ids]
            wrong = np.exp(logits := mean @ softmax - (mean @ softmax).max())
            wrong /= wrong.sum()
            wrong[lang] -= 1
            back = softmax @ wrong
            softmax -= step * 0.1 * np.outer(mean, wrong)
            embedding[ids] -= step * share[:, None] * back
    model = LanguageModel(languages, embedding @ softmax)
    if check:
        logits = np.stack([(n / n.sum()) @ model.scores[ids] for _, ids, n in check])
        right = np.array([lang for lang, _, _ in check])

        def loss(t: float) -> float:
            model.temperature = t
            return -np.log(model.probabilities(logits)[np.arange(len(right)), right] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    return model


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Train on ``text`` and ``lang``; rows without a language are left out.

    At most about ``DOCUMENTS_PER_LANGUAGE`` documents of each language are used, each with all
    its words.
    """
    ship_package(labelled.sparkSession)

    @F.arrow_udf("ids binary, counts binary")
    def buckets(texts: pa.Array) -> pa.Array:
        found = [[part.tobytes() for part in subword_counts(words_of(t.as_py()))] for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], ["ids", "counts"])

    sample = sampled_per_class(labelled.where(F.col("lang").isNotNull()), "lang", DOCUMENTS_PER_LANGUAGE)
    rows = sample.select("lang", buckets("text").alias("found"), F.xxhash64("doc_id").alias("order")).collect()
    return train([(r.lang, np.frombuffer(r.found.ids, "<u2"), np.frombuffer(r.found.counts, "<u4"))
                  for r in sorted(rows, key=lambda r: (r.order, r.lang))])


def language_of(text: Column, model: LanguageModel, reject_below: float = 0.0) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1), from all words of the text.

    A text that is null or has no letters is ``und`` with score 0, and so is every text of a
    model that has seen no language. A text whose calibrated probability is under
    ``reject_below`` is ``und`` too, with its score.
    """
    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            words = words_of(text.as_py())
            if not words or not model.languages:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            total, count = np.zeros(len(model.languages)), 0
            for at in range(0, len(words), WORDS_AT_ONCE):
                ids = subwords(words[at:at + WORDS_AT_ONCE])
                total += model.scores[ids].sum(0)
                count += len(ids)
            p = model.probabilities(total / count)
            best = int(p.argmax())
            langs.append(model.languages[best] if p[best] >= reject_below else UNKNOWN)
            scores.append(float(p[best]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
    return run(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model that has seen two thirds of them."""
    docs = corpus_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
