"""Every read-only job with check SQL agrees with DuckDB over the same tables."""

import pytest

from courtlake.plans import controls, dashboard, quality, seasonal
from courtlake.plans import sql as check_sql

from .conftest import duck
from .helpers import bag

JOBS = {
    name: fn
    for name in check_sql.names()
    for fn in [getattr(dashboard, name, None) or getattr(controls, name, None) or getattr(quality, name, None) or getattr(seasonal, name, None)]
    if fn is not None
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, small, odd, name, folder_name):
    folder = small if folder_name == "sf0.001" else odd
    got = bag(JOBS[name](spark, folder).collect())
    want = bag(duck(folder).execute(check_sql.check_sql(name)).fetchall())
    assert got == want
