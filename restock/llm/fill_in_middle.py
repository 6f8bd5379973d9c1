"""Fill-in-the-middle training texts: a document's parts change places, so that its middle comes last."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table
from restock.session import ship_package

#: The marks that stand before prefix, middle and suffix.
MARKS = ("<P>", "<M>", "<S>")
#: The order in which each form gives prefix (0), middle (1) and suffix (2).
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: How many of a hundred documents stay plain, and how many of the others take the form ``spm``.
PLAIN_PERCENT, SPM_PERCENT = 10, 20
CHARACTERS_AT_ONCE = 1 << 20
ARRANGED = pa.struct({"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
                      "output": pa.string(), "output_sha256": pa.string()}.items())


class Piece(NamedTuple):
    """A stretch of one of the buffers; buffers never change."""
    buffer: int
    start: int
    end: int


TEXT, SENTINELS = 0, 1
#: The piece of the sentinel buffer that holds each part's mark.
MARK_PIECES = tuple(Piece(SENTINELS, a, b) for a, b in pairwise(np.cumsum([0, *map(len, MARKS)]).tolist()))


def cut(piece: Piece, places: Iterable[int]) -> list[Piece]:
    """Split a piece at places counted from its start."""
    ends = [piece.start, *(piece.start + p for p in places), piece.end]
    return [Piece(piece.buffer, a, b) for a, b in pairwise(ends)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    return [piece for part in FORMS[form] for piece in (MARK_PIECES[part], parts[part])]


def disarrange(output: str, form: str) -> list[Piece]:
    """The pieces of an arranged text, without marks and in their first order."""
    order = FORMS[form]
    marks = [output.index(MARKS[part]) for part in order]
    parts = [Piece(TEXT, at + len(MARKS[part]), end) for part, at, end in zip(order, marks, [*marks[1:], len(output)])]
    return [parts[i] for i in np.argsort(order)]


def content(pieces: list[Piece], text: str) -> Iterator[str]:
    """The characters of the pieces, a bounded stretch at a time."""
    buffers = (text, "".join(MARKS))
    for buffer, start, end in pieces:
        for at in range(start, end, CHARACTERS_AT_ONCE):
            yield buffers[buffer][at:min(end, at + CHARACTERS_AT_ONCE)]


def digest(pieces: list[Piece], text: str) -> str:
    """SHA-256 of what the pieces spell, without putting it together."""
    total = sha256()
    for stretch in content(pieces, text):
        total.update(stretch.encode())
    return total.hexdigest()


def unit_ends(text: str) -> np.ndarray:
    """Where each unit ends: runs of the letters A-Z and a-z, and every other character alone."""
    letter = (np.frombuffer(text.encode("utf-32-le"), "<u4") | 32) - 97 < 26
    return np.flatnonzero(~letter | ~np.r_[letter[1:], False]) + 1


def rearranged(text: str, key: str) -> tuple:
    """(units, form, characters of prefix and middle, pieces); ``key`` decides both cuts and the form."""
    draws = sha256(key.encode()).digest()
    first, second, plain, swapped = (int.from_bytes(draws[i:i + 4], "big") for i in range(0, 16, 4))
    ends, whole = unit_ends(text), Piece(TEXT, 0, len(text))
    n = len(ends)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in MARKS):
        return n, "plain", None, None, [whole]
    places = [int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1)))]
    form = "spm" if swapped % 100 < SPM_PERCENT else "psm"
    return n, form, places[0], places[1] - places[0], arrange(cut(whole, places), form)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Cut every text at two random units and put the middle behind prefix and suffix, each part marked.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, n (units), form (``psm``, ``spm`` or ``plain``), prefix_chars and middle_chars (code
    points; null if plain), output and its output_sha256. ``seed`` and ``doc_id`` decide
    everything, so reruns agree, and rows that repeat an id are cut at the same shares of their
    texts. Null and empty texts, a tenth of the others and texts that hold a mark stay plain.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string,output_sha256:string>")
    def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for text, key in zip(texts.to_pylist(), keys.to_pylist()):
            *facts, pieces = rearranged(text, key)
            rows.append(dict(zip(ARRANGED.names, (*facts, "".join(content(pieces, text)), digest(pieces, text)))))
        return pa.array(rows, ARRANGED)

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", run(F.coalesce("text", F.lit("")), key).alias("arranged")).select("doc_id", "arranged.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from what it made of it."""
    @F.arrow_udf("string")
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([text if form == "plain" else "".join(content(disarrange(text, form), text))
                         for text, form in zip(outputs.to_pylist(), forms.to_pylist())], pa.string())
    return run(output, form)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cuts and form, with the checksums of its output and of the text restored from that."""
    made = fill_in_middle(corpus_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
