"""Every job that has reference SQL returns exactly the rows that SQL states."""

import os

import pytest

from podium import jobs
from podium.plans.sql import available, reference_sql
from tests.compare import assert_same, duck

NAMES = available()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), reference_sql(name))
