import pytest

from restock.llm.mixing import mix_by_words, mixed_documents, source_targets

from .rows import none, odd


def dealt(sizes, weights, share, most):
    """Deal by weight again and again until no source is above its most."""
    total, full, target = sum(sizes.values()) * share, set(), {}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 20, "c": 3000, "d": 5, "e": 700}, {"a": 5}, {"a": 100, "b": 100, "c": 100}])
def test_targets_match_repeated_dealing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), 1.5).collect()}
    assert got == pytest.approx(dealt(sizes, (5, 2, 1), 1.5, 2))


def test_sources_come_near_their_targets(spark, sf001):
    rows = mixed_documents(spark, sf001).toPandas()
    assert (rows.taken <= 2 * rows["size"]).all() and (rows.taken % rows["size"] == 0).all()
    by_source = rows.groupby("target").agg(taken=("taken", "sum"), largest=("size", "max"), sources=("source_size", "nunique"))
    assert ((by_source.taken - by_source.index * by_source.sources).abs() <= by_source.largest * by_source.sources).all()
    again = mixed_documents(spark, sf001).toPandas()
    assert rows.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_odd_rows(spark):
    got = mix_by_words(odd(spark)).collect()
    assert len(got) == 9 and all(0 <= r.copies <= 2 for r in got)
    assert {r.source_size for r in got if r.source is None} == {6}
    assert mix_by_words(none(spark)).count() == 0
