"""WARC archives: writing captures, reading records and assembling them into transactions."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.corpus import absolute_uri, new_file, one_partition_each, open_file
from restock.session import checkpoint_root, ship_package

#: Record fields and the headers that carry them.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To"}
RECORD_SCHEMA = (", ".join(f"{name} string" for name in HEADERS)
                 + ", payload binary, payload_bytes long, payload_digest string")
CAPTURES, COMPANIONS = ("response", "revisit"), ("request", "metadata")
CONTENT_TYPES = {"request": "application/http; msgtype=request", "metadata": "application/warc-fields"}
#: Bytes of payload that a reader hands on at once.
BATCH_BYTES = 16 << 20
#: Records that a writer turns into Python objects at once.
SLICE_ROWS = 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def responses(captures: DataFrame, record_id: Column) -> DataFrame:
    """Records of captures with ``id``, ``url`` and ``body``: one per row, responses and revisits.

    Of equal bodies, that with the smallest id is a response; the others revisit it and carry no
    payload of their own. A null body is empty. A body that only rows without an id have is a
    response each time. ``record_id`` names a record, given the column ``id``.

    The table of repeated bodies is checkpointed, so that the join reads two plain shuffles:
    adaptive execution can then split the rows of a body that very many captures share.
    """
    checkpoint_root(captures.sparkSession)
    rows = captures.select("id", "url", F.coalesce(F.col("body"), F.lit("")).alias("body"))
    rows = rows.withColumn("digest", F.sha1("body"))
    first = (rows.select("id", "digest").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first").checkpoint())
    marked = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("id") != F.col("first"), F.col("first").isNotNull()))
    referred = marked.withColumn("own", record_id).withColumn("id", F.col("first")).withColumn("first_record", record_id)
    return referred.select(
        F.when(F.col("again"), "revisit").otherwise("response").alias("record_type"), F.col("own").alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("concurrent_to"),
        F.when(F.col("again"), F.col("first_record")).alias("refers_to"),
        F.when(~F.col("again"), F.col("body").cast("binary")).alias("payload"),
        F.octet_length("body").cast("long").alias("payload_bytes"), F.unhex("digest").alias("digest"))


def serialize(record: dict, date: str) -> bytes:
    """One record: headers, then an HTTP message or, for other kinds, the payload alone."""
    kind, payload = record["record_type"], record["payload"] or b""
    digest = base64.b32encode(record["digest"] or hashlib.sha1(payload).digest())
    block = payload
    if kind in CAPTURES:
        length = record["payload_bytes"] if kind == "revisit" else len(payload)
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%s" % (length, payload)
    lines = ["WARC/1.1", f"WARC-Date: {date}"]
    for name, header in HEADERS.items():
        if record[name] is not None:  # a line break in a value would end the header
            values = record[name].split(" ") if name == "concurrent_to" else [record[name]]
            lines += [f"{header}: {value.replace(chr(13), '%0D').replace(chr(10), '%0A')}" for value in values]
    if kind == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += [f"WARC-Payload-Digest: sha1:{digest.decode()}",
              f"Content-Type: {CONTENT_TYPES.get(kind, 'application/http; msgtype=response')}",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress(data) + packer.flush()


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> DataFrame:
    """Write each partition's records to ``<n>.warc.gz``, compressed record by record.

    Records have the columns that ``responses`` returns; ``concurrent_to`` may hold several ids,
    separated by spaces. Line breaks in an address are written as %0D and %0A, and all else as it
    is. Returns one row per file: file, n_records, kinds (the types of its records) and linking
    (the types of those that name others). ``level`` is gzip's: pages take about 3 %
    more room at 3 than at 6, and half the time.
    """
    ship_package(records.sparkSession)
    checkpoint_root(records.sparkSession)
    folder = absolute_uri(folder)

    def run(batches):
        number, count, kinds, linking = TaskContext.get().partitionId(), 0, set(), set()
        with new_file(folder, f"{number:06d}.warc.gz") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    for record in batch.slice(at, SLICE_ROWS).to_pylist():
                        out.write(gzip_member(serialize(record, date), level))
                        kinds.add(record["record_type"])
                        linking.update([record["record_type"]] if record["concurrent_to"] else [])
                        count += 1
        yield pa.RecordBatch.from_pydict({"file": [number], "n_records": [count], "kinds": [sorted(kinds)], "linking": [sorted(linking)]},
                                         pa.schema({"file": pa.int64(), "n_records": pa.int64(), "kinds": pa.list_(pa.string()),
                                                    "linking": pa.list_(pa.string())}))

    return records.mapInArrow(run, "file long, n_records long, kinds array<string>, linking array<string>").checkpoint()


def parse_records(file):
    """Records of an open, uncompressed archive, one after the other, by their stated lengths."""
    names = {header.lower(): name for name, header in HEADERS.items()}
    while line := file.readline():
        if not line.strip():
            continue
        record, length, digest = dict.fromkeys(HEADERS), 0, None
        while (line := file.readline()).strip():
            header, _, value = line.decode().rstrip("\r\n").partition(":")
            value = value.strip(" \t")
            if name := names.get(header.lower()):
                again = name == "concurrent_to" and record[name]
                record[name] = f"{record[name]} {value}" if again else value
            elif header.lower() == "content-length":
                length = int(value)
            elif header.lower() == "warc-payload-digest":
                digest = value.removeprefix("sha1:")
        payload = file.read(length)
        if record["record_type"] in CAPTURES:
            head, _, payload = payload.partition(b"\r\n\r\n")
            record["payload_bytes"] = next((int(x[15:]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")),
                                           len(payload))
        if record["record_type"] != "revisit":
            record["payload_bytes"], digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield record | {"payload": None if record["record_type"] == "revisit" else payload, "payload_digest": digest}


def read_archives(files: DataFrame, folder: str, kinds: tuple[str, ...] = CAPTURES + COMPANIONS) -> DataFrame:
    """All records of these kinds in the listed archives; files that hold none of them are not opened.

    Digests are of the payloads as read; a revisit's is its header's.
    """
    folder = absolute_uri(folder)
    files = files.where(F.arrays_overlap("kinds", F.array(*map(F.lit, kinds)))).select("file")
    schema = pa.schema({**dict.fromkeys(HEADERS, pa.string()), "payload": pa.binary(), "payload_bytes": pa.int64(),
                        "payload_digest": pa.string()})

    def run(batches):
        for batch in batches:
            for number in batch.column("file").to_pylist():
                stream = io.BufferedReader(pa.CompressedInputStream(open_file(folder, f"{number:06d}.warc.gz"), "gzip"), 1 << 20)
                waiting, held = [], 0
                for record in parse_records(stream):
                    if record["record_type"] not in kinds:
                        continue
                    waiting.append(record)
                    held += 1_000 + len(record["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(waiting, schema)
                        waiting, held = [], 0
                yield pa.RecordBatch.from_pylist(waiting, schema)

    return one_partition_each(files, "file", files.count()).mapInArrow(run, RECORD_SCHEMA)


def assemble_transactions(files: DataFrame, folder: str) -> DataFrame:
    """One nested row per capture in the listed archives, wherever its other records are.

    It holds the response or revisit, with the request and metadata concurrent to it, whichever
    of the records names the other. A capture without one of them has null there; of several,
    that with the smallest id and payload is taken. Requests and metadata that belong to no
    capture make no row.
    """
    captures = read_archives(files, folder, CAPTURES)
    captures = captures.select("record_id", F.struct(*HEADERS, "payload", "payload_bytes", "payload_digest").alias("response"))
    whole = F.struct("record_id", "target_uri", "payload")
    ids = F.split(F.coalesce("concurrent_to", F.lit("")), " ")
    naming = files.where(F.arrays_overlap("linking", F.array(*map(F.lit, CAPTURES))))
    captures_name = naming.count() > 0
    companions = read_archives(files, folder, COMPANIONS).select(
        "record_type", whole.alias("whole"), F.explode(F.array_union(ids, F.array("record_id")) if captures_name else ids).alias("of"))
    if captures_name:
        named = (read_archives(naming, folder, CAPTURES).where("concurrent_to is not null")
                 .select(F.col("record_id").alias("capture"), F.explode(ids).alias("of")).distinct())
        companions = companions.join(named, "of", "left").withColumn("of", F.coalesce("capture", "of"))
    companions = companions.groupBy(F.col("of").alias("record_id")).agg(
        *[F.min(F.when(F.col("record_type") == kind, F.col("whole"))).alias(kind) for kind in COMPANIONS])
    captures = captures.join(companions, "record_id", "left")
    return captures.select("record_id", "request", "response", "metadata")
