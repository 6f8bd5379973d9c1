"""SimHash near-duplicates by meet-in-the-middle ball hashing."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table
from restock.session import checkpoint_root, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Variants that a task holds at once (8 bytes each, a few arrays of them).
VARIANTS_AT_ONCE = 1 << 23

#: For each byte value, its eight bits, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").astype("i8")
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 bits that are set in over half the hashes of the text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z count as a-z. A shorter text is one
    shingle; one without words, or null, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(s, HASH_SEED) for s in map(b" ".join, shingles)], "<u8")
    by_byte = np.zeros(8 * 256, "i8")
    for at in range(0, len(hashes), 1 << 17):
        part = hashes[at:at + (1 << 17)].view("u1").reshape(-1, 8) + _BYTE_OFFSETS
        by_byte += np.bincount(part.ravel(), minlength=8 * 256)
    set_in = by_byte.reshape(8, 256) @ _BITS
    return int(np.packbits((2 * set_in > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a signed long with the same bits."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], "u8").view("i8"))
    return run(text)


def flips(bits: int, most: int) -> list[int]:
    """Masks that flip up to ``most`` of the lowest ``bits`` bits."""
    return [reduce(lambda a, b: a | 1 << b, c, 0) for n in range(most + 1) for c in combinations(range(bits), n)]


def variants_below(prints: np.ndarray, prefix: int, prefix_bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All variants of ``prints`` within ``radius`` bits that start with ``prefix``, and the index of each one's owner."""
    low = 64 - prefix_bits
    start = np.uint64(prefix << low)
    used = np.bitwise_count((prints ^ start) >> np.uint64(low)) if prefix_bits else np.zeros(len(prints), "u1")
    variants, owners = [], []
    for spent in range(radius + 1):
        own = np.flatnonzero(used == spent)
        masks = np.array(flips(low, radius - spent), "u8")
        moved = (prints[own] & np.uint64((1 << low) - 1)) | start
        variants.append((moved[:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    return np.concatenate(variants), np.concatenate(owners)


def collisions(variants: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Pairs (owner, first owner) for every variant that several fingerprints emit."""
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    # A small table of hashes leaves out most variants before the exact look-up.
    slot = lambda v: (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
    marked = np.zeros(1 << 22, bool)
    marked[slot(shared)] = True
    near = np.flatnonzero(marked[slot(variants)])
    near = near[np.isin(variants[near], shared)]
    near = near[np.lexsort((owners[near], variants[near]))]
    value, owner = variants[near], owners[near]
    starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]]) if len(value) else np.array([], int)
    first = np.repeat(owner[starts], np.diff(np.r_[starts, len(value)]))
    pairs = np.stack([owner, first], 1)[owner != first]
    return np.unique(pairs, axis=0)


def local_roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` indexes is linked to."""
    root, (a, b) = np.arange(n), pairs.T
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def _links_below(prefix_bits: int, max_bits: int):
    """Links between the fingerprints that have a variant with one prefix: each to one other of its group."""
    radius = max_bits // 2
    per_print = len(flips(64, radius))

    def run(key, group):
        prints = np.unique(group["fingerprint"].to_numpy().view("u8"))
        more = min(16, max(0, (len(prints) * per_print // VARIANTS_AT_ONCE).bit_length() - prefix_bits))
        pairs = [np.empty((0, 2), int)]
        for part in range(1 << more):
            pairs.append(collisions(*variants_below(prints, (key[0] << more) | part, prefix_bits + more, radius)))
        pairs = np.concatenate(pairs)
        pairs = pairs[np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= max_bits]
        root = local_roots(len(prints), pairs)
        linked = np.flatnonzero(root != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[linked].view("i8"), "b": prints[root[linked]].view("i8")})
    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    Every fingerprint emits all variants within half of ``max_bits``; two that are close share
    one. Variants travel by prefix: a fingerprint is sent once to each prefix that its variants
    have, and they are written out there. Whoever shares a variant is within ``max_bits``, so a
    link to the first of them replaces all pairs of a dense group.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    count, radius = prints.count(), max_bits // 2
    prefix_bits = max(6, (count * len(flips(64, radius)) // VARIANTS_AT_ONCE).bit_length())
    masks = F.array(*(F.lit(m).cast("long") for m in flips(prefix_bits, radius)))
    sent = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.shiftrightunsigned("fingerprint", 64 - prefix_bits).bitwiseXOR(F.col("mask")).alias("prefix"), "fingerprint")
    return sent.groupBy("prefix").applyInPandas(_links_below(prefix_bits, max_bits), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, by alternating large-star and small-star steps.

    Each step hangs a node's neighbours below the smallest of them, so paths shorten fast and
    the number of links never grows. Every round is written to the checkpoint folder.
    """
    def star(pairs: DataFrame, onto_smaller: bool) -> DataFrame:
        low = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = pairs.join(low, "a")
        if onto_smaller:
            moved = moved.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("p"))
            moved = moved.select("p.a", F.col("p.low").alias("b"))
        else:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.where("a <> b").distinct()

    state = lambda pairs: pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    now = state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = star(star(both, False), True).checkpoint()
        before, now = now, state(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Give each document the smallest ``doc_id`` that it reaches over links of close fingerprints.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, fingerprint (16 hex digits), component_id. Null and empty texts share fingerprint
    zero. Null ids never name a group that has another id. No rows give no rows.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_of(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected(near_links(firsts.select("fingerprint"), max_bits))
    rooted = (firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (prints.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
