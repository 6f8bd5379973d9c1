import numpy as np
from pyspark.sql import functions as F

from restock.llm.simhash import connected, fingerprint, flips, near_duplicate_documents, near_duplicate_groups, near_links

from .rows import none, odd


def components(ids, prints, bits):
    """By comparing every pair."""
    label = {i: i for i in ids}
    links = [(a, b) for a, x in zip(ids, prints) for b, y in zip(ids, prints) if a < b and (x ^ y).bit_count() <= bits]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_hash_is_that_of_spark(spark):
    words = spark.createDataFrame([("Grüße aus dem Norden",)], "t string")
    ours = fingerprint("Grüße aus dem Norden")
    assert words.select(F.xxhash64(F.lower("t"))).first()[0] & (2**64 - 1) == ours


def test_matches_comparing_every_pair(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    label = components([d.doc_id for d in docs], [fingerprint(d.text) for d in docs], 4)
    got = near_duplicate_documents(spark, sf0001).collect()
    assert {r.doc_id: r.component_id for r in got} == label
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == {d.doc_id: fingerprint(d.text) for d in docs}


def test_dense_and_bordering_fingerprints(spark):
    random = np.random.default_rng(3)
    centres = [int(x) for x in random.integers(0, 2**63, 12)]
    masks = flips(64, 2)
    prints = {c ^ masks[int(random.integers(len(masks)))] ^ (1 << int(random.integers(64))) for c in centres for _ in range(30)}
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    roots = {r.node: r.root for r in connected(links).collect()}
    unsigned = [p & (2**64 - 1) for p in prints]
    label = components(list(range(len(prints))), unsigned, 4)
    got = {i: prints.index(roots.get(p, p)) for i, p in enumerate(prints)}
    assert got == label


def test_long_chains_meet(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(200, 100)], "a long, b long")
    assert {(r.node, r.root) for r in connected(links).collect()} == {(i, 0) for i in range(1, 61)} | {(200, 100)}


def test_odd_rows(spark):
    got = [(r.doc_id, r.component_id) for r in near_duplicate_groups(odd(spark)).collect()]
    assert sorted(got, key=str) == sorted([(1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 3), (None, None), (7, 7), (8, 8)], key=str)
    assert near_duplicate_groups(none(spark)).count() == 0
