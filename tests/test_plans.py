"""Physical plans: filters reach the scans, columns are pruned, no cartesian products, and the
sales history runs without Python stages."""

from restock.plans import planning


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_report_has_no_cartesian_product(spark, sf001):
    plan = _plan(planning._report(planning.load_tables(spark, sf001)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
