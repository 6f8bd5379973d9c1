from itertools import product

from pyspark.sql import functions as F

from restock.llm.language_id import document_languages, fit_languages, language_of

from .rows import none, odd


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(docs, "doc_id").where("held_out").toPandas()
    assert len(rows) > 200 and (rows.lang == rows.lang_pred).mean() > 0.97 and rows.score.between(0, 1).all()


def test_learns_from_all_words_of_long_documents(spark):
    # Made-up languages that share 250 words and differ in one frequent word.
    shared = " ".join(map("".join, [*product("abcdefg", "hijklm", "nopqrst")][:250]))
    texts = {"one": f"{shared} {'wuvy ' * 100}", "two": f"{shared} {'zyxw ' * 100}"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["one", "two"] * 200)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([*texts.items()], "lang string, text string")
    found = asked.select("lang", language_of(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang and r.p.score > 0.9 for r in found)


def test_odd_rows_and_rejection(spark):
    model = fit_languages(odd(spark))
    assert model.languages == ["de", "en"]
    rows = odd(spark).select("doc_id", language_of(F.col("text"), model).alias("p")).collect()
    assert {r.doc_id for r in rows if r.p.lang == "und"} == {3, 4, 5, 8} and len(rows) == 9
    rejected = odd(spark).select(language_of(F.col("text"), model, reject_below=1.1).lang.alias("lang")).distinct().collect()
    assert [r.lang for r in rejected] == ["und"]
    blank = fit_languages(none(spark))
    assert odd(spark).select(language_of(F.col("text"), blank).lang.alias("lang")).distinct().count() == 1
    assert none(spark).select(language_of(F.col("text"), model)).count() == 0
