"""Each single conform step, applied to the raw tables, equals its reference SQL."""

import os

import pytest

from taxilake.plans import steps
from taxilake.plans.sql import available, load_sql
from tests.compare import assert_same_bag

STEPS = [n for n in available() if getattr(getattr(steps, n, None), "__module__", None) == steps.__name__]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STEPS)
def test_step_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same_bag(getattr(steps, name)(spark, tables), load_sql(name), tables)
