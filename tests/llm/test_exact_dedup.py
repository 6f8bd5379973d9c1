import hashlib
import re
import time
from collections import defaultdict

import numpy as np
import pytest

from restock.llm.exact_dedup import counting_filter, duplicate_documents, entries, exact_duplicates, merge_runs

from .rows import ODD, none, odd


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[plain])[3]
        out.append((doc_id, keep, len(groups[plain]), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_grouping_by_text(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, duplicate_documents(spark, sf0001).collect()), key=str) == expected(docs)


def test_odd_rows(spark):
    assert sorted(map(tuple, exact_duplicates(odd(spark)).collect()), key=str) == expected([r[:2] for r in ODD])
    assert exact_duplicates(none(spark)).count() == 0


def test_merging_loses_no_count():
    random = np.random.default_rng(1)
    parts = [random.integers(0, 50, 200).astype("u8") for _ in range(5)]
    runs = [np.unique(p, return_counts=True) for p in parts]
    values, counts = merge_runs([v for v, _ in runs], [c for _, c in runs])
    whole = np.unique(np.concatenate(parts), return_counts=True)
    assert (values == whole[0]).all() and (counts == whole[1]).all()


def unpacked(packed, block_bits):
    values, counts = [], []
    for row in packed.to_pylist():
        own, n = entries(block_bits, row["quotient_bits"], row["remainders"], row["markers"], row["repeats"])
        values.append(own | np.uint64(row["block"] << (64 - block_bits)))
        counts.append(n)
    return np.concatenate(values), np.concatenate(counts)


@pytest.mark.parametrize("block_bits", [6, 9, 17, 30])
@pytest.mark.parametrize("n", [1, 2, 5_000])
def test_filter_gives_back_every_fingerprint_and_count(block_bits, n):
    random = np.random.default_rng(n)
    drawn = np.r_[random.integers(0, 2**64, n, "u8"), np.uint64(2**64 - 1), np.uint64(0), random.integers(0, 99, n, "u8")]
    values, counts = np.unique(drawn, return_counts=True)
    got = unpacked(counting_filter(values, counts, block_bits), block_bits)
    assert (got[0] == values).all() and (got[1] == counts).all()


def test_filter_is_smaller_than_the_hashes_and_its_cost_does_not_follow_the_blocks():
    values, counts = np.unique(np.random.default_rng(1).integers(0, 2**64, 100_000, "u8"), return_counts=True)
    packed = counting_filter(values, counts, 8)
    assert sum(len(v or b"") for c in ("remainders", "markers", "repeats") for v in packed.column(c).to_pylist()) < 6.5 * len(values)
    times = []
    for block_bits in (6, 20):
        start = time.process_time()
        for _ in range(5):
            counting_filter(values, counts, block_bits)
        times.append(time.process_time() - start)
    assert times[1] < 5 * times[0] + 0.1
