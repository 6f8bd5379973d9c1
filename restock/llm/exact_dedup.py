"""Exact duplicates by counting quotient filters, checked on the bytes themselves."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table
from restock.session import checkpoint_root, ship_package

SPACES = b" \t\n\v\f\r"
#: Fingerprints that one block of the merged filters holds on average.
BLOCK_SIZE = 500_000
#: Repeated fingerprints up to this number (8 bytes each) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def _fingerprints(with_text: bool):
    """Per row: the digest of the text without white space, its first 8 bytes and the text's length."""
    def run(batches):
        for batch in batches:
            texts = [(t or "") for t in batch.column("text").to_pylist()]
            plain = [t.encode().translate(None, SPACES) for t in texts]
            digests = [hashlib.sha256(p).digest() for p in plain]
            first = np.frombuffer(b"".join(d[:8] for d in digests), ">i8").astype("i8")
            columns = [batch.column("doc_id"), pa.array(first), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(plain if with_text else [d.hex() for d in digests],
                                    pa.binary() if with_text else pa.string())],
                ["doc_id", "fingerprint", "n_points", "plain" if with_text else "text_sha256"])
    return run


def binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings of these lengths, cut from one array."""
    offsets = np.r_[0, np.cumsum(lengths)].astype("i4")
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data, "u1"))])


def counting_filter(values: np.ndarray, counts: np.ndarray, block_bits: int) -> pa.RecordBatch:
    """A counting quotient filter of sorted, distinct 64-bit fingerprints, in blocks by their first bits.

    The next bits are the quotient, as many as give about one fingerprint to each quotient. Slots
    hold only the remainders, in whole bytes. Of the marker bits, one is set for each slot and one
    clear ends each quotient's run, so a slot's quotient is the number of clear bits before it.
    Counts above one are listed with their slot.
    """
    quotient_bits = max(0, len(values).bit_length() - 1 - block_bits)
    rest = 64 - block_bits - quotient_bits
    blocks = (values >> np.uint64(64 - block_bits)).astype("i8")
    quotients = (values >> np.uint64(rest)).astype("i8") & ((1 << quotient_bits) - 1)
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    sizes = np.diff(np.r_[starts, len(values)])
    slots = np.arange(len(values)) - np.repeat(starts, sizes)
    marker_bytes = (sizes + (1 << quotient_bits) + 7) // 8
    markers = np.zeros(int(marker_bytes.sum()) * 8, bool)
    markers[np.repeat(np.r_[0, np.cumsum(marker_bytes)[:-1]] * 8, sizes) + slots + quotients] = True
    width, many = -(-rest // 8), np.flatnonzero(counts > 1)
    remainders = (values & np.uint64((1 << rest) - 1)).astype("<u8").view("u1").reshape(-1, 8)[:, :width]
    repeats = np.stack([slots[many], counts[many]], 1).astype("<i8")
    own_repeats = np.add.reduceat(counts > 1, starts, dtype="i8")
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks[starts]), pa.array(np.full(len(starts), quotient_bits)), binaries(remainders.ravel(), sizes * width),
         binaries(np.packbits(markers), marker_bytes), binaries(repeats.ravel().view("u1"), own_repeats * 16)],
        ["block", "quotient_bits", "remainders", "markers", "repeats"])


def entries(block_bits: int, quotient_bits: int, remainders: bytes, markers: bytes, repeats: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of one block, without the block's own bits, and their counts."""
    rest = 64 - block_bits - quotient_bits
    width = -(-rest // 8)
    slots = np.zeros((len(remainders) // width, 8), "u1")
    slots[:, :width] = np.frombuffer(remainders, "u1").reshape(-1, width)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(markers, "u1"))) - np.arange(len(slots))
    counts, repeated = np.ones(len(slots), "i8"), np.frombuffer(repeats, "<i8").reshape(-1, 2)
    counts[repeated[:, 0]] = repeated[:, 1]
    return slots.view("<u8").ravel() | quotients.astype("u8") << np.uint64(rest), counts


def _filter_of_partition(block_bits: int):
    def run(batches):
        parts = [np.unique(b.column("fingerprint").to_numpy().view("u8"), return_counts=True) for b in batches if b.num_rows]
        if parts:
            yield counting_filter(*merge_runs([v for v, _ in parts], [c for _, c in parts]), block_bits)
    return run


def merge_runs(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs into one; counts of equal entries add up, so nothing is lost."""
    every, count = np.concatenate(values), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.array([], int)
    return every[starts], np.add.reduceat(count, starts) if len(starts) else count


def _repeated_in_block(block_bits: int):
    def run(key, filters):
        columns = (filters[c] for c in ("quotient_bits", "remainders", "markers", "repeats"))
        values, counts = merge_runs(*map(list, zip(*(entries(block_bits, *row) for row in zip(*columns)))))
        repeated = values[counts > 1] | np.uint64(key[0] << (64 - block_bits))
        return pd.DataFrame({"fingerprint": repeated.view("i8")})
    return run


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Each partition builds a counting quotient filter over 64-bit fingerprints; the filters
    merge block by block, by sorted remainders. Only texts whose merged count is above one are compared,
    byte for byte, by grouping on the text itself; copies collapse before the shuffle, so a
    group may hold any share of the rows. The longest original text (in code points), then
    the smallest ``doc_id``, stays.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, keep_id, group_size, kept, text_sha256. A null text counts as empty. Of rows that
    repeat a ``doc_id`` with equal texts all are marked as kept when that id stays; a null id
    gives way to any other. No rows give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text")
    digests = rows.mapInArrow(_fingerprints(False), f"doc_id {id_type}, fingerprint long, n_points long, "
                                                    "text_sha256 string").checkpoint()
    bits = max(6, (digests.count() // BLOCK_SIZE).bit_length())
    repeated = (digests.select("fingerprint")
                .mapInArrow(_filter_of_partition(bits), "block long, quotient_bits long, remainders binary, markers binary, repeats binary")
                .groupBy("block").applyInPandas(_repeated_in_block(bits), "fingerprint long").checkpoint())
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    order = F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = (rows.mapInArrow(_fingerprints(True), f"doc_id {id_type}, fingerprint long, n_points long, plain binary")
              .join(repeated, "fingerprint", "left_semi")
              .groupBy("plain").agg(F.min(order).alias("first"), F.count("*").alias("size"))
              .select(F.sha2("plain", 256).alias("text_sha256"), "first", "size"))
    return (digests.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
                    .alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
