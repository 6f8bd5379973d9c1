import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from restock.llm.token_files import Encoder, read_token_files, tokenized_documents, write_token_files

from .rows import ODD, none, odd


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def checksum(tokenizer, text):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    return len(ids), crc32(np.array(ids, "<u4").tobytes())


def test_splitting_first_changes_no_id(path):
    whole, ours = Tokenizer.from_file(path), Encoder(path)
    for text in ["", "  two  spaces\n\n and\tmore ", "it's we'll WE'LL 'tis", "naïve Straße çà et là", "日本語 text　wide", "a\x1cb\x85c",
                 "x" * 1000 + "   ", "€5–10 — “so”…", "\r\n a\r\n", "12 345abc!?#"]:
        assert ours.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_every_common_character_splits_alike(path):
    whole, ours = Tokenizer.from_file(path), Encoder(path)
    for c in map(chr, [*range(0x250), *range(0x2000, 0x2070), 0x20AC, 0x3000]):
        text = f"a{c}b 1{c}2 .{c}, {c} {c}{c}x _{c}'s"
        assert ours.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_added_tokens_have_one_id(path):
    whole, ours = Tokenizer.from_file(path), Encoder(path)
    # Made-up texts that quote the end mark.
    for text in ["one<|endoftext|>two", "<|endoftext|>", " <|endoftext|> \n<|endoftext|>", "日本語<|endoftext|> text", "<|endoftext"]:
        want = whole.encode(text, add_special_tokens=False).ids
        assert ours.ids(text).tolist() == want, text
        assert want.count(whole.token_to_id("<|endoftext|>")) == text.count("<|endoftext|>")


def test_round_trip(spark, sf0001, path):
    tokenizer, start = Tokenizer.from_file(path), 0
    got = sorted(map(tuple, tokenized_documents(spark, sf0001, path).collect()))
    for row, doc in zip(got, spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect(), strict=True):
        n, crc = checksum(tokenizer, doc.text)
        assert row == (doc.doc_id, start, n, crc)
        start += n


def test_odd_rows_and_file_format(spark, path, tmp_path):
    files = write_token_files(odd(spark), str(tmp_path / "a"), path, length=16)
    got = read_token_files(files, str(tmp_path / "a")).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(((r[0], *checksum(tokenizer, r[1])) for r in ODD), key=str)
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=str) == want
    real = 0
    for name in (tmp_path / "a").glob("*.ids.arrow"):
        table = pa.ipc.open_file(pa.memory_map(str(name))).read_all()
        assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
        real += sum(map(sum, table.column("mask").to_pylist()))
    assert real == sum(n for _, n, _ in want)
    assert read_token_files(write_token_files(none(spark), str(tmp_path / "b"), path), str(tmp_path / "b")).count() == 0
