"""What the corpus operations share: reading tables, learning folds and files in shared storage."""

from __future__ import annotations

from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.sources.tables import table_path

#: ASCII white space, the only characters that separate words here.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def sampled_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, or all of a label that has fewer.

    The choice hashes ``doc_id``, so reruns choose the same rows, and needs no shuffle: each
    label's rate follows from its count.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    rate = F.coalesce(*(F.when(F.col(label) == F.lit(k), F.lit(per_class / n)) for k, n in counts.items()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < rate * 1_000_003)


@contextmanager
def new_file(folder: str, name: str):
    """A binary file that appears under its name only when it is complete.

    A task that is run again, or twice at once, replaces the file with the same content;
    no reader ever sees half of one.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}-{uuid4().hex}"
    try:
        with store.open_output_stream(unfinished) as out:
            yield out
        store.move(unfinished, f"{path}/{name}")
    except BaseException:
        if store.get_file_info(unfinished).type != fs.FileType.NotFound:
            store.delete_file(unfinished)
        raise


def open_file(folder: str, name: str):
    """The file for random reads; mapped into memory where it is local."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return fs.LocalFileSystem(use_mmap=True).open_input_file(f"{path}/{name}")
    return store.open_input_file(f"{path}/{name}")


def absolute_uri(folder: str) -> str:
    """``folder`` as a URI; a plain path is a local one."""
    return folder if ":/" in folder else f"file://{folder}"


def one_partition_each(files: DataFrame, column: str, count: int) -> DataFrame:
    """Spread a list of ``count`` files so that each is read by a task of its own."""
    return files.repartitionByRange(max(1, count), column)

