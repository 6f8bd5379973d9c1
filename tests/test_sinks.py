"""Writers: per-branch exports, extracts, the model store and parameterized reads."""

from pyspark.sql import functions as F
from restock.sources.tables import parameterized_query

# Names with commas, quotes, accents, double and trailing spaces, made up for the test.
ROWS = [
    (2, "007", 'ALGODÓN "PLUS", 2%  ', 3.0, "2023-01-02", 1.5),
    (2, "7", " GASA  ESTÉRIL ", 1.0, "2023-01-01", None),
    (3, "A1", None, 12.5, "2023-01-03", 12.5),
    (3, "a1", "", 2.0, "2023-01-03", 2.0),
]
SCHEMA = "branch_id bigint, product_code string, product_name string, units_sold double, sale_date string, units_moved double"


def _daily(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("sale_date", F.to_date("sale_date")) \
        .select("branch_id", "product_code", "product_name", "units_sold", "sale_date", "units_moved")


def test_parameterized_query_binds_values(spark):
    df = _daily(spark)
    out = parameterized_query(spark, "SELECT product_code FROM {d} WHERE branch_id = :b AND units_sold > :u",
                              {"b": 2, "u": 2.0}, d=df)
    assert [r.product_code for r in out.collect()] == ["007"]
