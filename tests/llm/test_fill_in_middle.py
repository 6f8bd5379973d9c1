import hashlib
import re

from restock.llm.fill_in_middle import fill_in_middle, rearranged_documents, restored, unit_ends

from .rows import none, odd


def expected(doc_id, text):
    """By slicing and joining strings."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(key[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_match_plain_slicing(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = rearranged_documents(spark, sf0001).collect()
    assert len(got) == len(texts) and {r.form for r in got} == {"psm", "spm", "plain"}
    for r in got:
        *facts, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (*facts, sha(output), sha(texts[r.doc_id] or ""))


def test_awkward_texts_come_back(spark):
    texts = ["a", "<", "<P", "S><", "😀é<M", "a<P>b", ">" * 9, "<S" * 40, "né€d 12", "x" * 3_000_000, "<" * 7 + "P" * 5, None, ""]
    rows = [(i * 100 + j, t) for i, t in enumerate(texts) for j in range(3 if t and len(t) > 99 else 25)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    for r, (doc_id, text) in zip(made.withColumn("back", restored(made.output, made.form)).orderBy("doc_id").collect(), rows):
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(doc_id, text)
        assert r.back == (text or "") and r.output_sha256 == sha(r.output)


def test_odd_rows(spark):
    got = fill_in_middle(odd(spark)).collect()
    want = [(r.doc_id, *expected(r.doc_id, r.text)) for r in odd(spark).collect()]
    assert sorted((tuple(r)[:-1] for r in got), key=str) == sorted(want, key=str)
    assert fill_in_middle(none(spark)).count() == 0


def test_units_end_where_letters_stop():
    assert unit_ends("ab, Zé9").tolist() == [2, 3, 4, 5, 6, 7]
    assert unit_ends("").tolist() == []
