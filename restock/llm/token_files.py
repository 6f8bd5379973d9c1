"""Token ids in Arrow files of equal-length sequences, readable at any place without copying."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from restock.llm.corpus import absolute_uri, corpus_table, new_file, one_partition_each, open_file
from restock.session import scratch_path, ship_package

END_ID = 2
SEQUENCE_LENGTH = 1_024
SEQUENCES_PER_BATCH = 1_024
REMEMBERED_WORDS = 300_000

#: How byte-level BPE splits a text before merging, for texts of PLAIN characters.
SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: Letters, digits, punctuation and spaces that this split classes as the tokenizer does; texts
#: with others, such as fractions or rare spaces, go to the tokenizer whole.
PLAIN = re.compile("[\n\t\r\x20-\x7E\xA1-\xAC\xAE-\xB1\xB4-\xB8\xBA\xBB\xBF-\u024F\u2010-\u2027\u20AC]*+")


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


class Encoder:
    """Encodes texts, each different word once: merges never cross the split.

    Texts that contain a token added to the vocabulary, such as an end mark, go to the tokenizer
    whole: it gives such a token one id, wherever it stands.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model, self.letters, self.words = self.tokenizer.model, byte_letters(), {}

    def ids(self, text: str) -> np.ndarray:
        if not PLAIN.fullmatch(text) or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        parts, words, width = SPLIT.findall(text), self.words, self.dtype.itemsize
        for word in {p for p in parts if p not in words}:
            tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
            words[word] = b"".join([t.id.to_bytes(width, "little") for t in tokens])
        return np.frombuffer(b"".join(map(words.__getitem__, parts)), self.dtype)


@lru_cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


class SequenceWriter:
    """Cuts a stream of ids into sequences of equal length; the last one is padded and masked."""

    def __init__(self, out, dtype: np.dtype, length: int):
        self.length, self.waiting, self.count, self.dtype = length, [], 0, dtype
        of = lambda kind: pa.list_(kind, length)
        self.schema = pa.schema({"input_ids": of(pa.from_numpy_dtype(dtype)), "mask": of(pa.bool_())})
        self.file = pa.ipc.new_file(out, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.length * SEQUENCES_PER_BATCH)

    def _write(self, at_once: int) -> None:
        flat, start = np.concatenate([*self.waiting, np.empty(0, self.dtype)]), 0
        while len(flat) - start >= at_once:
            self._batch(flat[start:start + at_once], at_once)
            start += at_once
        self.waiting, self.count = [flat[start:].copy()], len(flat) - start

    def _batch(self, ids: np.ndarray, real: int) -> None:
        lists = (pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < real))
        self.file.write_batch(pa.RecordBatch.from_arrays([*lists], schema=self.schema))

    def close(self) -> None:
        self._write(self.length * SEQUENCES_PER_BATCH)
        if self.count:
            padding = np.zeros(-self.count % self.length, self.dtype)
            self._batch(np.concatenate([*self.waiting, padding]), self.count)
        self.file.close()


class SequenceReader:
    """Ids of a file by their place in it."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.per_batch = SEQUENCES_PER_BATCH * self.file.schema.field("input_ids").type.list_size

    def ids(self, start: int, n: int) -> np.ndarray:
        """A view of the mapped file where the range lies in one batch."""
        parts = []
        for batch in range(start // self.per_batch, (start + n - 1) // self.per_batch + 1):
            flat = self.file.get_batch(batch).column("input_ids").flatten().to_numpy(zero_copy_only=True)
            parts.append(flat[max(0, start - batch * self.per_batch):start + n - batch * self.per_batch])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every text, end each with ``end_id`` and write the ids in ascending ``doc_id`` order.

    Each partition writes ``<n>.ids.arrow``, whose record batches hold fixed-size lists of
    ``length`` ids and a mask (false: padding), and ``<n>.docs.arrow``, which says where each
    document begins. Documents follow each other without gaps. Takes ``doc_id`` and ``text``;
    null texts are empty, null ids come first. Returns one row per file: file, n_tokens. No
    rows give no files.
    """
    ship_package(docs.sparkSession)
    folder = absolute_uri(folder)

    def run(batches):
        number, encode, first = TaskContext.get().partitionId(), encoder(tokenizer_path), next(batches, None)
        if first is None:
            return
        ids, starts, total = [], [0], 0
        with new_file(folder, f"{number:06d}.ids.arrow") as out:
            writer = SequenceWriter(out, encode.dtype, length)
            for batch in _chain(first, batches):
                ids.append(batch.column("doc_id"))
                for text in batch.column("text"):
                    codes = np.append(encode.ids(text.as_py() or ""), np.array(end_id, encode.dtype))
                    writer.add(codes)
                    total += len(codes)
                    starts.append(total)
            writer.close()
        places = pa.table({"doc_id": pa.chunked_array(ids), "start": starts[:-1], "n_tokens": np.diff(starts)})
        with new_file(folder, f"{number:06d}.docs.arrow") as out, pa.ipc.new_file(out, places.schema) as file:
            file.write_table(places)
        yield pa.RecordBatch.from_pydict({"file": [number], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "file long, n_tokens long").checkpoint()


def _chain(first, rest):
    yield first
    yield from rest


def read_token_files(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Per document, from the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    folder, before, starts = absolute_uri(folder), 0, []
    for file, n in sorted((r.file, r.n_tokens) for r in files.collect()):
        starts.append((file, before))
        before += n
    listed = files.sparkSession.createDataFrame(starts, "file long, before long")

    def run(frames):
        for frame in frames:
            for number, ahead in frame.itertuples(index=False):
                reader = SequenceReader(open_file(folder, f"{number:06d}.ids.arrow"))
                places = pa.ipc.open_file(open_file(folder, f"{number:06d}.docs.arrow"))
                for i in range(places.num_record_batches):
                    batch = places.get_batch(i)
                    where = zip(batch.column("start").to_pylist(), batch.column("n_tokens").to_pylist(), strict=True)
                    yield pd.DataFrame({
                        "doc_id": batch.column("doc_id").to_pandas(integer_object_nulls=True),
                        "start": batch.column("start").to_numpy() + ahead, "n_tokens": batch.column("n_tokens").to_numpy(),
                        "ids_crc32": [crc32(reader.ids(s, n).astype("<u4").tobytes()) for s, n in where]})

    return one_partition_each(listed, "file", len(starts)).mapInPandas(
        run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document lies in the token files written for this run, and its ids' checksum."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_path(spark, "token-files")
    return read_token_files(write_token_files(corpus_table(spark, data_dir, "documents"), folder, path), folder)
