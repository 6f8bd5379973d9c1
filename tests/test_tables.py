from pyspark.sql import functions as F
from restock.sources.tables import even_ranges, load_tables


def test_ranges_hold_equal_shares_of_a_skewed_key(spark):
    rows = (spark.range(20_000).select(F.pow("id", F.lit(3)).cast("long").alias("folio"))  # ever wider gaps
            .union(spark.range(3_000).select(F.lit(7).cast("long"))).union(spark.range(50).select(F.lit(None).cast("long"))))
    conditions = even_ranges(rows, "folio", 16)
    sizes = [rows.where(c).count() for c in conditions]
    assert sum(sizes) == rows.count() and len(sizes) >= 13
    assert sorted(sizes)[-2] < 2_000 and max(sizes) < 5_000  # one range holds the repeated key
    assert even_ranges(rows.limit(0), "folio", 16) == ["1 = 1"]
