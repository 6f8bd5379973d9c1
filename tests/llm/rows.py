"""Small made-up documents for the tests."""

DOCS = "doc_id long, text string, lang string, source string, score double, shard int"

#: Nulls, empty and blank texts, repeated rows, copies and a very long text, beside columns that operations add too.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog", "en", "a", 0.5, 1),
    (2, "The quick  brown fox\njumps over the lazy dog ", "en", "b", None, None),
    (2, "The quick  brown fox\njumps over the lazy dog ", "en", "b", None, None),
    (3, None, None, None, None, None),
    (4, "", "de", "a", 1.0, 2),
    (5, " \t\n", None, "a", 1.0, 2),
    (None, "Straße und Übermut für alle 12345", "de", None, None, 3),
    (7, "word " * 50_000, "en", "a", None, 4),
    (8, "!!! 123", "en", "c", None, 4),
]


def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def none(spark):
    return spark.createDataFrame([], DOCS)
