from collections import Counter

import corpus_pipeline

from .rows import none, odd


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "near duplicates", "benchmark decontamination", "source mixing", "sharding"]
    got = corpus_pipeline.run(spark, sf001).toPandas()
    assert list(got.columns) == [*docs.columns, "shard", "slot"]
    assert got.doc_id.isin(docs.toPandas().doc_id).all() and max(Counter(got.doc_id).values()) == 2
    sizes = got.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1


def test_odd_rows(spark, sf001, tmp_path):
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        for rows in (odd, none):
            out = stage(spark, rows(spark), sf001)
            assert set(rows(spark).columns) <= set(out.columns)
            out.write.parquet(str(tmp_path / f"{number}{rows.__name__}"))


def test_columns_with_names_that_stages_use(spark, sf001, tmp_path):
    names = ["size", "target", "copies", "source_size", "document", "component_id", "fingerprint", "stays", "gone_id", "_size", "a.b"]
    rows = [(i, f"text {i} " + "word " * i, "en", "ab"[i % 2], *(f"{n} {i}" for n in names)) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf001).write.parquet(str(tmp_path / str(number)))
        got = spark.read.parquet(str(tmp_path / str(number)))
        assert got.columns == docs.columns and got.count()
        assert {tuple(r) for r in got.collect()} <= set(rows)
