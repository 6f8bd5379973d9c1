import gzip
import io

from pyspark.sql import functions as F

from restock.llm.warc import assemble_transactions, parse_records, read_archives, responses, write_archives

URL = "http://example.org/a?b=%41\r\nWARC-Type: resource"
#: Made-up captures: equal, empty and null bodies, one that looks like a record, repeated rows and a missing id.
CAPTURES = [(3, URL, "same"), (1, None, "same"), (2, URL, None), (4, URL, ""), (5, URL, "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\nß"),
            (5, URL, "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\nß"), (None, URL, "same"), (6, URL, "long " * 300_000)]


def records(spark, rows=CAPTURES):
    pages = spark.createDataFrame(rows, "id long, url string, body string")
    return responses(pages, F.concat(F.lit("<urn:p:"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">")))


def test_round_trip(spark, tmp_path):
    request = records(spark, [(9, URL, "GET")]).select(
        F.lit("request").alias("record_type"), F.lit("<urn:q>").alias("record_id"), "target_uri", F.lit("<urn:p:1>").alias("concurrent_to"),
        "refers_to", "payload", "payload_bytes", "digest")
    files = write_archives(records(spark).union(request).union(request), str(tmp_path))
    got = assemble_transactions(files, str(tmp_path)).collect()
    flat = sorted((r.record_id, r.response.record_type, r.response.refers_to or "", r.response.payload_bytes,
                   None if r.response.payload is None else r.response.payload.decode(), r.request is not None) for r in got)
    odd = CAPTURES[4][2]
    assert flat == [
        ("<urn:p:1>", "response", "", 4, "same", True), ("<urn:p:2>", "response", "", 0, "", False),
        ("<urn:p:3>", "revisit", "<urn:p:1>", 4, None, False), ("<urn:p:4>", "revisit", "<urn:p:2>", 0, None, False),
        ("<urn:p:5>", "response", "", len(odd.encode()), odd, False), ("<urn:p:5>", "response", "", len(odd.encode()), odd, False),
        ("<urn:p:6>", "response", "", 1_500_000, CAPTURES[7][2], False), ("<urn:p:none>", "revisit", "<urn:p:1>", 4, None, False)]
    assert {r.response.target_uri for r in got} == {URL.replace("\r\n", "%0D%0A"), None}
    digests = {r.record_id: r.response.payload_digest for r in got}
    assert digests["<urn:p:3>"] == digests["<urn:p:1>"] and digests["<urn:p:2>"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_files_are_plain_warc(spark, tmp_path):
    write_archives(records(spark, [(1, URL, "x")]), str(tmp_path))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in sorted(tmp_path.glob("*.warc.gz")))
    assert text.startswith(b"WARC/1.1\r\nWARC-Date: ") and text.endswith(b"\r\n\r\nx\r\n\r\n")
    assert [r["payload"] for r in parse_records(io.BytesIO(text))] == [b"x"]


def test_headers_as_other_writers_have_them(spark, tmp_path):
    address = "http://example.org/a%20b?c=%250A"
    write_archives(records(spark, [(1, address, "x")]), str(tmp_path))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in sorted(tmp_path.glob("*.warc.gz")))
    assert f"WARC-Target-URI: {address}\r\n".encode() in text
    text = text.replace(b"WARC-Target-URI: ", b"WARC-Concurrent-To:<urn:a>\r\nwarc-concurrent-to:  <urn:b>\r\nWARC-Target-URI:")
    [record] = parse_records(io.BytesIO(text))
    assert (record["target_uri"], record["concurrent_to"]) == (address, "<urn:a> <urn:b>")


def test_either_side_may_name_the_other(spark, tmp_path):
    def record(kind, name, concurrent_to):
        return kind, name, URL, concurrent_to, None, name.encode(), len(name), None

    rows = [record("response", "<r:1>", "<q:1> <m:1>"), record("request", "<q:1>", None), record("metadata", "<m:1>", None),
            record("response", "<r:2>", None), record("request", "<q:2>", "<r:2> <m:2>"), record("metadata", "<m:2>", "<r:2>"),
            record("response", "<r:3>", "<q:3>"), record("request", "<q:3>", "<r:3>"), record("metadata", "<m:3>", "<q:3>"),
            record("response", "<r:4>", None), record("request", "<q:4>", None)]
    files = write_archives(spark.createDataFrame(rows, records(spark).schema), str(tmp_path))
    got = {r.record_id: (r.request and r.request.record_id, r.metadata and r.metadata.record_id)
           for r in assemble_transactions(files, str(tmp_path)).collect()}
    assert got == {"<r:1>": ("<q:1>", "<m:1>"), "<r:2>": ("<q:2>", "<m:2>"), "<r:3>": ("<q:3>", "<m:3>"), "<r:4>": (None, None)}


def test_no_rows(spark, tmp_path):
    empty = records(spark, [])
    assert assemble_transactions(write_archives(empty, str(tmp_path)), str(tmp_path)).count() == 0


def test_records_of_one_kind(spark, tmp_path):
    mixed = records(spark, [(1, URL, "x"), (2, URL, "x"), (3, URL, "y")]).coalesce(1)
    files = write_archives(mixed, str(tmp_path))
    assert [r.kinds for r in files.collect()] == [["response", "revisit"]]
    assert [r.record_id for r in read_archives(files, str(tmp_path), ("revisit",)).collect()] == ["<urn:p:2>"]
    assert read_archives(files, str(tmp_path), ("request",)).count() == 0
    assert read_archives(files, str(tmp_path)).count() == 3
