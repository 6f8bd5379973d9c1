"""Toxic language: a learned lexicon, met with its misspellings and judged by context."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table, held_out, sampled_per_class
from restock.session import checkpoint_root, ship_package

#: Documents of each class that the lexicon and the weights are learned from.
DOCUMENTS_PER_CLASS = 10_000
THRESHOLD = 0.7
#: Terms of at least this many letters are also found with one typing error.
MISSPELLED_FROM = 5
#: Words of one stem, of at least this many letters, are found in forms that no example had.
STEM_FROM = 4
#: Words on either side of a term that its context reaches to.
WINDOW = 6
REMEMBERED_WORDS = 200_000

_WORD = re.compile(r"\w+")
_QUOTE = re.compile("[\"“”„«»]")
#: A closing mark after the full stop still belongs to the sentence.
_SENTENCE_END = re.compile("[.!?]+[\"“”»]?|\n")
#: Words that announce that someone else's words follow.
REPORTING = frozenset("said says called calls wrote quote quoted word term dijo dit sagte".split())


class LexiconAutomaton:
    """The Levenshtein automaton of all terms at once: their trie, walked with a number of errors.

    A state is the set of (trie node, errors spent) that some term allows after the letters read.
    States and moves are made when a word first needs them, so most words end after a few
    look-ups. Node 0 is the root.
    """

    def __init__(self, terms, errors: int = 1):
        self.errors, self.children, self.ends = errors, [{}], {}
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepted: list[str | None] = []
        self.dead, self.start = self._state(set()), self._state({(0, 0)})

    def _state(self, places: set) -> int:
        """Number the state of these places and of those that leaving out letters of a term leads to."""
        reached, waiting = set(places), list(places)
        while waiting:
            node, spent = waiting.pop()
            if spent < self.errors:
                more = {(child, spent + 1) for child in self.children[node].values()} - reached
                reached |= more
                waiting += more
        key = frozenset(reached)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            self.accepted.append(min((self.ends[n] for n, _ in key if n in self.ends), default=None))
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, spent in self.states[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], spent))
            if spent < self.errors:  # the letter is one too many, or stands for another
                after |= {(node, spent + 1), *((child, spent + 1) for child in self.children[node].values())}
        self.moves[state][letter] = number = self._state(after)
        return number

    def nearby_term(self, word: str) -> str | None:
        """The first term, by code points, within the allowed errors of the word."""
        state, moves = self.start, self.moves
        for letter in word:
            after = moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state == self.dead:
                return None
        return self.accepted[state]


@dataclass
class ToxicityModel:
    terms: frozenset[str] = frozenset()
    #: Clean words that look like misspelled terms.
    clean: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-5.0, 0, 0, 0]))
    #: Beginnings that many terms share.
    stems: frozenset[str] = frozenset()

    def matcher(self):
        """A function of a word: 1 for a term, 0.5 for a misspelled one or another form of its stem, else 0."""
        near = LexiconAutomaton(t for t in self.terms if len(t) >= MISSPELLED_FROM).nearby_term
        lengths, beginnings = sorted({len(stem) for stem in self.stems}), {stem[:STEM_FROM] for stem in self.stems}

        @lru_cache(REMEMBERED_WORDS)
        def match(word: str) -> float:
            if word in self.terms:
                return 1.0
            if len(word) < MISSPELLED_FROM or word in self.clean:
                return 0.0
            inflected = word[:STEM_FROM] in beginnings and any(word[:n] in self.stems for n in lengths)
            return 0.5 if inflected or near(word) is not None else 0.0
        return match


def between_marks(place: int, marks: list[int], sentence_ends: list[int]) -> bool:
    """Whether a mark opens before the place and closes behind it, both in its sentence; stray marks elsewhere don't count."""
    end = bisect_right(sentence_ends, place)
    first = bisect_left(marks, sentence_ends[end - 1]) if end else 0
    last = bisect_left(marks, sentence_ends[end]) if end < len(sentence_ends) else len(marks)
    before = bisect_left(marks, place)
    return (before - first) % 2 == 1 and before < last


def evidence(text: str | None, match) -> np.ndarray:
    """What speaks for toxicity: 1, terms, misspelled terms and their density, each seen in context.

    A term between two quotation marks of its sentence, or soon after a reporting word, counts a quarter; one with
    another term nearby counts half as much again.
    """
    text = (text or "").lower()
    words = _WORD.findall(text)
    bad = {w for w in set(words) if match(w)}
    if not bad:
        return np.array([1.0, 0, 0, 0])
    marks = [m.start() for m in _QUOTE.finditer(text)]
    starts = [m.start() for m in _WORD.finditer(text)] if marks else []
    ends = [m.end() for m in _SENTENCE_END.finditer(text)] if marks else []
    hits = [i for i, w in enumerate(words) if w in bad]
    sums = {1.0: 0.0, 0.5: 0.0}
    for n, i in enumerate(hits):
        quoted = marks and between_marks(starts[i], marks, ends) or not REPORTING.isdisjoint(words[max(0, i - WINDOW):i])
        company = n and i - hits[n - 1] <= WINDOW or n + 1 < len(hits) and hits[n + 1] - i <= WINDOW
        sums[match(words[i])] += 0.25 if quoted else 1.5 if company else 1.0
    total = sum(sums.values())
    return np.array([1.0, math.log1p(sums[1.0]), math.log1p(sums[0.5]), math.log1p(100 * total / len(words))])


def evidence_of(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        match = model.matcher()
        return pa.array([evidence(t.as_py(), match) for t in texts], pa.list_(pa.float64()))
    return run(text)


def learn_terms(words: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Of ``word``, ``in_toxic`` and ``in_clean`` (documents with it), the words that mark toxic documents.

    They are ten times as common there, and too much so for chance by a likelihood ratio.
    """
    n, share = F.col("in_toxic") + F.col("in_clean"), toxic / (toxic + clean)
    ratio = ((F.col("in_toxic") + 0.1) / (toxic + 1)) / ((F.col("in_clean") + 0.5) / (clean + 1))
    surprise = (F.col("in_toxic") * F.log(F.col("in_toxic") / (n * share))
                + F.coalesce(F.col("in_clean") * F.log(F.col("in_clean") / (n * (1 - share))), F.lit(0.0)))
    return words.where((F.col("in_toxic") > 0) & (ratio >= 10) & (surprise >= 12))


def learn_stems(marking: list) -> frozenset[str]:
    """Of the beginnings (ending in ``*``) that mark toxic documents, the longest that covers the same documents.

    Those that say no more than one of their own words are left out.
    """
    covered = {r.word.rstrip("*"): 0 for r in marking}
    for r in marking:
        beginning = r.word.rstrip("*")
        for n in range(STEM_FROM, len(beginning) + (not r.word.endswith("*"))):
            if beginning[:n] in covered:
                covered[beginning[:n]] = max(covered[beginning[:n]], r.in_toxic)
    return frozenset(r.word[:-1] for r in marking if r.word.endswith("*") and r.in_toxic > covered[r.word[:-1]])


def logistic(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; each row counts as often as ``counts`` says."""
    w = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (counts * (p - labels)) + ridge * w
        w = w - np.linalg.solve((rows * (counts * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(w)), slope)
    return w


def fit_toxicity(labelled: DataFrame, stands_for: dict[int, float] | None = None) -> ToxicityModel:
    """Learn the lexicon, its look-alikes and the weights from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Equal texts count once. Without examples of both classes nothing is toxic. Where the rows are
    a sample, ``stands_for`` says how many documents one of each class stands for, so that scores
    follow how common toxic documents are and not how many were drawn.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    sample = (labelled.where(F.col("toxic").isin(0, 1))
              .groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint())
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = set(_WORD.findall((text.as_py() or "").lower()))
            found.append(sorted(words | {f"{w[:n]}*" for w in words for n in range(STEM_FROM, len(w))}))
        return pa.array(found, pa.list_(pa.string()))

    words = (sample.select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")).checkpoint())
    marking = learn_terms(words, sizes[1], sizes[0]).collect()
    model = ToxicityModel(frozenset(r.word for r in marking if not r.word.endswith("*")), stems=learn_stems(marking))

    @F.arrow_udf("double")
    def looks_like(found: pa.Array) -> pa.Array:
        match = model.matcher()
        return pa.array([match(w.as_py()) for w in found], pa.float64())

    # A word that clean documents use is no typing error.
    known = words.where(~F.endswith("word", F.lit("*")) & (F.length("word") >= MISSPELLED_FROM) & (F.col("in_clean") > 0))
    alike = known.where(looks_like("word") == 0.5)
    model.clean = frozenset(r.word for r in alike.select("word").collect())
    rows = sample.select("toxic", evidence_of(F.col("text"), model)).collect()
    counts = np.array([(stands_for or {}).get(r[0], 1.0) for r in rows])
    model.weights = logistic(np.array([r[1] for r in rows]), np.array([r[0] for r in rows], float), counts)
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 of the whole text; higher is likelier toxic. Null counts as empty."""
    weighted = F.zip_with(evidence_of(text, model), F.array(*(F.lit(float(w)) for w in model.weights)), lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b)))


def model_of_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learned from labelled documents outside the held-out third.

    About ``DOCUMENTS_PER_CLASS`` labels of each class are drawn first, a list short enough for
    every executor, so the texts of the others are never moved. Each drawn document counts for
    those of its class that were not.
    """
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    labels = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    drawn = F.broadcast(sampled_per_class(labels, "toxic", DOCUMENTS_PER_CLASS))
    stands_for = {r.toxic: max(1.0, r["count"] / DOCUMENTS_PER_CLASS) for r in labels.groupBy("toxic").count().collect()}
    return fit_toxicity(corpus_table(spark, data_dir, "documents").select("doc_id", "text").join(drawn, "doc_id"), stands_for)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has seen the labels of two thirds of them."""
    score = toxicity_of(F.col("text"), model_of_labels(spark, data_dir))
    return (corpus_table(spark, data_dir, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
