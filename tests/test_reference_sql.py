"""Each exact job equals its reference SQL, run by DuckDB over the same feeds."""

from __future__ import annotations

import pytest
from compare import diff, duck

from shelfstar.plans import jobs
from shelfstar.plans import reference_sql as RS

NAMES = sorted(n[:-4].lower() for n in dir(RS) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, folder, name):
    feeds_dir = f"{data_root}/{folder}"
    con = duck(feeds_dir)
    only_spark, only_sql = diff(getattr(jobs, name)(spark, feeds_dir), con,
                                getattr(RS, name.upper() + "_SQL"))
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
