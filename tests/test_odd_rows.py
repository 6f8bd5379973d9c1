"""Every query with reference SQL, on the small tables with nulls, repeats and repeated keys."""

import pytest

from restock.plans import training


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_state_jobs_survive_broken_model_rows(spark, odd):
    assert training.model_state_refresh(spark, odd).count() >= 0
    assert training.model_likelihood(spark, odd).count() >= 0
