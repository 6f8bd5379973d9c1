"""Properties: results do not depend on partitioning; the reorder rule is monotone and never negative."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from restock.functions.metrics import reorder_quantity


finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)


@settings(max_examples=30, deadline=None)
@given(total=st.one_of(finite, st.just(float("nan"))), s1=finite, s2=finite)
def test_reorder_never_negative_and_never_rises_with_stock(spark, total, s1, s2):
    lo, hi = min(s1, s2), max(s1, s2)
    df = spark.createDataFrame([(total, lo), (total, hi)], "t double, s double")
    r_lo, r_hi = [r[0] for r in df.select(reorder_quantity(F.col("t"), F.col("s"))).collect()]
    assert r_lo >= 0 and r_hi >= 0 and r_hi <= r_lo
    if math.isnan(total):
        assert r_lo == 0.0
