from itertools import product

import numpy as np
from pyspark.sql import functions as F

from restock.llm import toxicity
from restock.llm.toxicity import (THRESHOLD, LexiconAutomaton, ToxicityModel, document_toxicity, evidence, fit_toxicity,
                                  model_of_labels, toxicity_of)

from .rows import none, odd


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms = ["abba", "cab", "baca", "aaaa"]
    for errors in (0, 1, 2):
        automaton = LexiconAutomaton(terms, errors)
        for n in range(1, 6):
            for word in map("".join, product("abc", repeat=n)):
                near = [t for t in terms if distance(word, t) <= errors]
                assert automaton.nearby_term(word) == min(near, default=None), word


def test_context():
    # Mild made-up insults.
    match = ToxicityModel(frozenset({"numpty", "twerp"})).matcher()
    plain, typo = evidence("You utter numpty", match), evidence("You utter numpti", match)
    quoted, pair = evidence('He was a "numpty" to them', match), evidence("numpty and twerp", match)
    assert typo[1] == 0 and typo[2] > 0 and 0 < quoted[1] < plain[1] < pair[1]
    assert evidence(None, match).tolist() == [1, 0, 0, 0]


def test_only_marks_around_a_term_in_its_sentence_quote_it():
    match = ToxicityModel(frozenset({"numpty"})).matcher()
    plain = evidence("You are a numpty and you know it", match)
    for text in ('5" pipe. You are a numpty and you "know" it', 'You are a numpty and you "know it', '"You" are a numpty and you "know" it'):
        assert evidence(text, match)[1] == plain[1], text
    for text in ('They were "a numpty" to him', '"Yes." They were «a numpty», "no"'):
        assert 0 < evidence(text, match)[1] < plain[1], text


def test_other_forms_of_a_stem(spark):
    # Made-up words: many endings of one stem, each in a single document.
    rows = [(i, f"er ist numptisch{'abcdefghijklmnopqrst'[i % 20]}{i} heute", 1) for i in range(40)]
    rows += [(i, f"er ist gartenlich{i} heute numptische", 0) for i in range(100, 101)] + [(i, f"er ist gartenlich{i} heute", 0) for i in range(101, 400)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "numptisch" in model.stems and not any(s.startswith("garten") for s in model.stems)
    match = model.matcher()
    assert (match("numptischer"), match("numptische"), match("numpt"), match("gartenlich")) == (0.5, 0.0, 0.0, 0.0)


def test_held_out_documents_of_every_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").join(languages, "doc_id").toPandas()
    rows = rows[rows.held_out]
    assert rows[rows.toxic == 0].groupby("lang").predicted.mean().max() <= 0.02
    assert rows[rows.toxic == 1].groupby("lang").predicted.mean().min() >= 0.9


def test_scores_do_not_depend_on_how_many_labels_are_drawn(spark, tmp_path, monkeypatch):
    # Made-up documents: one in thirty clean ones and three in five toxic ones have a mild insult.
    clean = [(i, f"report {i} on {'numpty' if i % 30 == 0 else 'garden'} tools", 0) for i in range(4_000)]
    toxic = [(i, f"report {i} on {'numpty' if i % 5 < 3 else 'garden'} tools", 1) for i in range(4_000, 4_300)]
    rows = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    rows.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    rows.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))

    def score():
        text = spark.createDataFrame([("report 1 on numpty tools",)], "text string")
        return text.select(toxicity_of(F.col("text"), model_of_labels(spark, str(tmp_path))).alias("s")).first().s

    every = score()
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_CLASS", 150)
    assert abs(score() - every) < 0.15 and every < THRESHOLD


def test_odd_rows(spark):
    labelled = odd(spark).withColumn("toxic", F.when(F.col("source") == "b", 1).when(F.col("source") == "a", 0))
    for model in (fit_toxicity(labelled), fit_toxicity(labelled.limit(0)),
                  ToxicityModel(frozenset({"quick"}), frozenset(), np.array([-1.0, 3, 1, 0]))):
        scores = [r.s for r in odd(spark).select(toxicity_of(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    assert none(spark).select(toxicity_of(F.col("text"), ToxicityModel())).count() == 0
